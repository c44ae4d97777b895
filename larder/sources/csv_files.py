"""Read and write CSV files with headers. Columns are resolved by name, so their order may vary between files."""

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    lit,
    make_valid_utf8,
    nanvl,
    raise_error,
    regexp_replace,
    sha2,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from larder.functions.text import is_null_token, trim_padding
from larder.operators.naming import normalize_names
from larder.runtime.concurrency import map_concurrently
from larder.schemas import SCHEMAS
from larder.sources import filesystem
from larder.sources.tables import STAR_TABLES, Star

# UTF-8 with a header, quotes escaped by doubling, and leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Setting the split size and the file open cost to 1 TB forces one task per file.
_ONE_TASK_PER_FILE = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files in the dialect that ``read_csv`` expects."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, normalising column names and converting null tokens to null.

    With a ``schema``, every file must contain its columns, and extra columns are ignored; a value that
    cannot be cast fails the job. Without one, all columns are read, and each is inferred as the narrowest of
    bigint, double and string that fits its values. A row whose field count differs from its header's
    fails the job with the file name, regardless of which columns are selected.

    A file with multiline quoted fields is not splittable. Set ``line_breaks`` to False if there are none, so that
    large files can be split across tasks.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV input at {path}.")
    paths_by_header = _group_paths_by_header(spark, path)
    if not paths_by_header:
        raise ValueError(f"{path} holds no CSV file with a header.")

    raw_dfs = [
        _read_files_with_header(spark, paths, header, schema, line_breaks)
        for header, paths in paths_by_header.items()
    ]
    raw_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), raw_dfs)
    return raw_df.select(*map(_cast_field, schema or _infer_schema(raw_df)))


def write_star_csv(star: Star, folder: str) -> None:
    """Write the demand fact table and its dimensions to one CSV directory each, named after the table."""
    named_tables = zip(STAR_TABLES, star)
    map_concurrently(
        star.demand.sparkSession,
        lambda item: write_csv(item[1], f"{folder}/{item[0]}"),
        named_tables,
        len(star),
    )


def read_star_csv(
    spark: SparkSession, demand_path: str, meals_path: str, centers_path: str
) -> Star:
    """Read the demand fact table and its dimensions from CSV using their declared schemas."""
    inputs = zip(
        (demand_path, meals_path, centers_path), (SCHEMAS[name] for name in STAR_TABLES)
    )
    return Star(
        *map_concurrently(
            spark, lambda item: read_csv(spark, *item), inputs, len(STAR_TABLES)
        )
    )


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``*.csv`` files in a directory as rows of the ``demand_files`` table.

    ``file_id`` is a hash of the file's relative path and the ``sha256`` of its content. It is stable across reads,
    however the directory is addressed; a corrected file delivered under the same name gets a new ID.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]",
    )
    prefix_pattern = (
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{0,{filesystem.depth(spark, folder)}}}/"
    )
    file_name = regexp_replace("path", prefix_pattern, "")
    return files_df.withColumns(
        {"file_name": file_name, "sha256": sha2("content", 256)}
    ).select(
        xxhash64("file_name", "sha256").alias("file_id"),
        "file_name",
        F.col("modificationTime").alias("received_at"),
        make_valid_utf8(F.col("content").cast("string")).alias("content"),
        "sha256",
    )


def _aggregate_first_lines(spark: SparkSession, path: str, agg_expr: Column):
    """Evaluate ``agg_expr`` over the ``file_path`` and ``value`` of each file's first non-blank line.

    The local limit stops each task after one line, and the observation captures those lines before the global limit.
    """
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **_ONE_TASK_PER_FILE}.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    lines_df = session.read.text(path).where(
        (F.col("_metadata.file_block_start") == 0) & (trim("value") != "")
    )
    observation = Observation()
    observed_df = lines_df.select("_metadata.file_path", "value").observe(
        observation, agg_expr.alias("summary")
    )
    observed_df.limit(1).write.format("noop").mode("append").save()
    return observation.get["summary"]


def _group_paths_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line. Spark's reader would otherwise apply one file's header to all files."""
    headers = _aggregate_first_lines(spark, path, collect_set("value"))
    if len(headers) <= 1:
        return dict.fromkeys(headers, [path])
    paths = defaultdict(list)
    for header, file_path in sorted(
        _aggregate_first_lines(spark, path, collect_set(array("value", "file_path")))
    ):
        paths[header].append(_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file_path)))
    return paths


def _read_files_with_header(
    spark: SparkSession,
    paths: list[str],
    header: str,
    schema: StructType | None,
    line_breaks: bool,
) -> DataFrame:
    """Read the required columns as strings from files that share a header."""
    (raw_names,) = csv.reader([header.removeprefix(_BYTE_ORDER_MARK)])
    names = normalize_names(raw_names)
    required_names = schema.names if schema else names
    if missing_names := [name for name in required_names if name not in names]:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing_names)}.")

    # Spark only validates the field count when column pruning is off. All-numeric files have no multiline fields.
    all_numeric = (
        schema
        and len(names) == len(schema)
        and StringType() not in (f.dataType for f in schema)
    )
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "multiLine": line_breaks and not all_numeric,
    }
    string_schema = StructType([StructField(name, StringType()) for name in raw_names])
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, **strict_options)
        .schema(string_schema)
        .csv(paths)
    )
    return raw_df.toDF(*names).select(*map(_quoted_col, required_names))


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _cast_field(field: StructField) -> Column:
    col = _quoted_col(field.name)
    dtype = field.dataType
    if isinstance(dtype, StringType):
        return when(~is_null_token(col), col).alias(field.name)

    value = (
        nanvl(col.try_cast(dtype), lit(None))
        if isinstance(dtype, DoubleType)
        else col.try_cast(dtype)
    )
    # Some tools write 12 as 12.0 when an integer column contains nulls.
    integer_value = regexp_replace(col, r"\.0+\s*\z", "").try_cast(dtype)
    error_message = concat(
        lit(f"{field.name} should be {dtype.simpleString()}, but is: "), col
    )
    fallback = when(
        ~is_null_token(trim_padding(col)),
        coalesce(integer_value, raise_error(error_message)),
    )
    return coalesce(value, fallback).alias(field.name)


def _is_castable(col: Column, dtype: DataType) -> Column:
    """Check whether strings can be cast to ``dtype``. Failed casts cost Spark an exception, so pre-filter by regex."""
    cast_succeeds = col.try_cast(dtype).isNotNull()
    if isinstance(dtype, LongType):
        return ~col.rlike("[.A-Za-z]") & cast_succeeds
    return (
        col.rlike("(?i)[0-9]|inf|nan") & cast_succeeds
        if isinstance(dtype, DoubleType)
        else cast_succeeds
    )


def _infer_schema(raw_df: DataFrame) -> StructType:
    candidate_types = (LongType(), DoubleType(), StringType())

    def infer_type_index(col: Column) -> Column:
        castable_indices = (
            when(_is_castable(col, dtype), index)
            for index, dtype in enumerate(candidate_types)
        )
        return when(~is_null_token(trim_padding(col)), coalesce(*castable_indices))

    type_indices = raw_df.agg(
        *(F.max(infer_type_index(_quoted_col(name))) for name in raw_df.columns)
    ).first()
    types = (
        DoubleType() if index is None else candidate_types[index]
        for index in type_indices
    )
    return StructType(
        [StructField(name, dtype) for name, dtype in zip(raw_df.columns, types)]
    )
