"""Validate and parse the demand exports sent by centers, loaded as one row per file.

Exports are unquoted CSV with LF or CRLF line endings. The first line, excluding any byte-order mark, is
the header. Each file has its own header, so columns are resolved by name per file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import LongType

from larder.functions.text import (
    DECIMAL_PATTERN,
    clean_name,
    is_null_token,
    parse_number,
    trim_padding,
)
from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import skew_aware_join
from larder.schemas import DEMAND_COLUMNS, SCHEMAS

_HEADER = r"(?s)\A\x{FEFF}?+(.*?)(?:\r?\n|\z)"
_LINE_END = r"\r?\n"
_PADDED_COMMA = r"(?:(?<![ \t])[ \t]++)?,[ \t]*+"

# Files above this size are split into blocks of lines, which are parsed in parallel across the cluster.
LARGE_FILE_BYTES = 512 * 1024
LINES_PER_BLOCK = 2000

# Candidate types for schema inference, ordered from narrowest to widest.
_TYPES = ["bigint", "double", "string"]


def _with_header(files: DataFrame) -> DataFrame:
    """Append the header's ``raw_names``, normalized ``names`` and ``status``. Names are null for an empty header."""
    names = col("names")
    status = (
        when(names.isNull(), "empty")
        .when(size(array_distinct(names)) < size(names), "name_collision")
        .when(
            size(array_except(lit(list(DEMAND_COLUMNS)), names)) > 0, "missing_columns"
        )
        .otherwise("ok")
    )
    return (
        files.withColumn("header", regexp_extract("content", _HEADER, 1))
        .withColumn("raw_names", when(col("header") != "", split("header", ",")))
        .withColumn("names", transform("raw_names", clean_name))
        .withColumn("status", status)
    )


def _explode_lines(files: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode files into one row per header or non-empty data line, with ``line_no`` and ``text``.

    ``passthrough_cols`` are included in the output and may reference columns added by ``_with_header``.
    Only large files are shuffled.
    """
    content = coalesce("content", lit(""))
    is_large = octet_length(content) > LARGE_FILE_BYTES
    small_files, large_files = (
        _with_header(files.where(condition)).select(
            *passthrough_cols, split(content, _LINE_END).alias("lines")
        )
        for condition in (~is_large, is_large)
    )
    col_names = small_files.columns[:-1]

    block_starts = sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK))
    line_blocks = transform(
        block_starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK)
    )
    blocks = large_files.select(
        *col_names, posexplode_outer(line_blocks).alias("block", "lines")
    ).repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id", "block"
    )
    return (
        small_files.withColumn("block", lit(0))
        .unionByName(blocks)
        .select(*col_names, "block", posexplode_outer("lines").alias("offset", "text"))
        .select(
            *col_names,
            (col("block") * LINES_PER_BLOCK + col("offset") + 1).alias("line_no"),
            "text",
        )
        .where((col("line_no") == 1) | (col("text") != ""))
    )


def header_fields(files: DataFrame) -> DataFrame:
    """Return one row per header field, with its raw name, normalized name and a name collision flag.

    Sorting each header's fields by normalized name makes duplicates adjacent, which avoids a shuffle.
    """

    def to_field_struct(name: Column, index: Column) -> Column:
        raw_name = get("raw_names", index)
        return struct(
            name.alias("clean_name"),
            (index + 1).alias("field_no"),
            raw_name.alias("raw_name"),
        )

    def has_same_name_at(offset: int) -> Column:
        return get("fields", col("index") + offset)["clean_name"].eqNullSafe(
            col("field.clean_name")
        )

    return (
        _with_header(files)
        .select(
            "file_id", sort_array(transform("names", to_field_struct)).alias("fields")
        )
        .select("*", posexplode_outer("fields").alias("index", "field"))
        .where(col("index").isNotNull())
        .select(
            "file_id",
            "field.field_no",
            "field.raw_name",
            "field.clean_name",
            (has_same_name_at(-1) | has_same_name_at(1)).alias("collides"),
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return one row per header field with the narrowest type that fits all its values, or null if it has none.

    Lines with the wrong field count are skipped. The header is kept as a row of null cells that is not
    counted, so files without data still list their fields.
    """
    cells = (
        _explode_lines(files, "file_id", "raw_names")
        .where(_n_fields(col("text")) == size("raw_names"))
        .select("*", posexplode(_fields(col("text"))).alias("index", "field"))
        .select(
            "file_id",
            (col("index") + 1).alias("field_no"),
            get("raw_names", "index").alias("raw_name"),
            when(col("line_no") > 1, col("field")).alias("cell"),
        )
    )
    cell = col("cell")
    type_index = (
        when(parse_number(cell, LongType()).isNotNull(), _TYPES.index("bigint"))
        .when(cell.rlike(DECIMAL_PATTERN), _TYPES.index("double"))
        .when(~is_null_token(cell), _TYPES.index("string"))
    )
    return cells.groupBy("file_id", "field_no", "raw_name").agg(
        get(lit(_TYPES), F.max(type_index)).alias("inferred_type"),
        count_if(~is_null_token(cell)).alias("n_values"),
        count_if(is_null_token(cell)).alias("n_missing"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's header ``status``, data line count, malformed line count and the file it duplicates, if any.

    A line is malformed if its field count differs from the header's. File contents are read once and
    never shuffled; duplicates are detected by SHA-256 digest.
    """
    is_empty = col("status") == "empty"
    data_lines = F.filter(
        split("content", _LINE_END), lambda line, index: (index > 0) & (line != "")
    )
    malformed_lines = F.filter("body", lambda line: _n_fields(line) != size("names"))
    file_stats = (
        _with_header(files)
        .withColumn("body", when(is_empty, array()).otherwise(data_lines))
        .select(
            "file_id",
            "status",
            size("body").cast("long").alias("n_lines"),
            size(malformed_lines).cast("long").alias("n_ragged"),
            when(~is_empty, unhex(sha2("content", 256))).alias("digest"),
        )
    )
    summaries = materialize_parquet(file_stats, "file-summaries")
    duplicates = (
        summaries.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("n_sent"))
        .where(col("n_sent") > 1)
    )
    return skew_aware_join(
        summaries,
        materialize_parquet(duplicates, "sent-again"),
        ["digest"],
        "n_sent",
        "left",
    ).select(
        "file_id",
        "status",
        "n_lines",
        "n_ragged",
        nullif("original", "file_id").alias("copy_of"),
    )


def with_checksum(files: DataFrame) -> DataFrame:
    """Add a null ``sha256`` column if it is missing. Files read from a table have unique IDs without a checksum."""
    return (
        files
        if "sha256" in files.columns
        else files.withColumn("sha256", lit(None).cast("string"))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse all files in a single pass, returning one row per header or non-empty data line.

    ``outcome`` identifies the row type:

    - 'header': records the file's arrival, with its ``sha256`` if known and a ``reason`` if the whole file is rejected.
    - 'accepted': a valid line with the nine typed demand columns.
    - 'rejected': an invalid line with its ``text`` and a ``reason``. Includes every data line of a rejected file.

    Materialize or cache the result before filtering it. Otherwise, predicate pushdown duplicates the
    parsing expressions in the filter.
    """
    field_indexes = array(
        *((array_position("names", name) - 1).cast("int") for name in DEMAND_COLUMNS)
    )
    metadata_cols = ["file_id", "file_name", "received_at"]
    lines = _explode_lines(
        with_checksum(files),
        *metadata_cols,
        "sha256",
        "status",
        size("names").alias("n_names"),
        field_indexes.alias("indexes"),
    ).withColumn("fields", when(col("status") == "ok", _fields(col("text"))))

    raw_cols, typed_cols = {}, {}
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("line_no") == 1, None)
        .when(size("fields") != col("n_names"), "wrong_field_count")
    )
    for index, field in enumerate(SCHEMAS["demand"]):
        raw_col = f"{field.name}_text"
        raw_cols[raw_col] = get("fields", get("indexes", index))
        typed_cols[field.name] = parse_number(col(raw_col), field.dataType)
        is_unparseable = col(field.name).isNull() & ~is_null_token(col(raw_col))
        reason = reason.when(is_unparseable, f"bad_{field.name}")
    reason = reason.when(col("id").isNull(), "missing_id")

    outcome = when(col("line_no") == 1, "header").when(
        col("reason").isNull(), "accepted"
    )
    is_accepted = col("outcome") == "accepted"
    return (
        lines.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .withColumn("outcome", outcome.otherwise("rejected"))
        .select(
            *metadata_cols,
            "line_no",
            *(when(is_accepted, col(name)).alias(name) for name in DEMAND_COLUMNS),
            when(~is_accepted, col("text")).alias("text"),
            "reason",
            when(col("line_no") == 1, col("sha256")).alias("sha256"),
            "outcome",
        )
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted, typed rows with their arrival time, source file and line number."""
    accepted = parsed.where(col("outcome") == "accepted")
    return accepted.select("received_at", "file_id", "line_no", *DEMAND_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines and the headers of rejected files, with their raw text and rejection reason."""
    rejected = parsed.where((col("outcome") != "accepted") & col("reason").isNotNull())
    return rejected.select("file_id", "file_name", "line_no", "reason", "text")


def rejection_summary(parsed: DataFrame) -> DataFrame:
    """Return the rejected data line count and first affected line number per file and ``reason``."""
    line_no = col("line_no")
    summary = parsed.groupBy("file_id", "file_name", "reason").agg(
        count_if(line_no > 1).alias("n_lines"),
        F.min(when(col("reason").isNotNull(), line_no)).alias("first_line_no"),
    )
    # Filter on an aggregate, because a filter on ``reason`` would be pushed down into the parsing step.
    return summary.where(col("first_line_no").isNotNull())


def _fields(line: Column) -> Column:
    """Split a line into trimmed fields. Most lines have no padding and skip the padding regex."""
    is_padded = line.contains(" ") | line.contains("\t")
    return when(is_padded, split(trim_padding(line), _PADDED_COMMA)).otherwise(
        split(line, ",")
    )


def _n_fields(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1
