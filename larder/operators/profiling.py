"""Read-only data quality profiling: shapes, missing values, duplicates and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import NumericType

from larder.functions.numeric import finite_or_null, is_missing
from larder.operators.quantiles import column_quantiles

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including IDs and codes."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute named aggregates for multiple columns in one scan, returning a row per group and ``column_name``.

    The unpivot happens after aggregation, which avoids exploding the input rows.
    """
    records = [
        struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        for column, agg_exprs in aggregates.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*records).alias("_records"))
        .select(*by, inline("_records"))
    )


def shape_record(n_rows: Column, columns: Sequence[str]) -> list[Column]:
    """Build the expressions for a table's shape: ``n_rows``, ``n_columns`` and sorted ``column_names``."""
    return [
        n_rows.alias("n_rows"),
        lit(len(columns)).alias("n_columns"),
        lit(sorted(columns)).alias("column_names"),
    ]


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and column names."""
    return df.agg(*shape_record(count("*"), df.columns))


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total rows and null or NaN values per group for each non-grouping column."""
    aggregates = {
        field.name: {"n_rows": count("*"), "n_missing": count_if(is_missing(field))}
        for field in df.schema
        if field.name not in by
    }
    return aggregate_per_column(df, aggregates, by)


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_duplicates``, which excludes first occurrences.

    Rows are compared on ``columns`` (all columns by default), with nulls treated as equal.
    """
    group_counts = df.groupBy(*(columns or df.columns)).agg(count("*").alias("_copies"))
    n_rows = coalesce(F.sum("_copies"), lit(0))
    return group_counts.agg(
        n_rows.alias("n_rows"), (n_rows - count("*")).alias("n_duplicates")
    )


def feed_duplicates(feed: DataFrame, key: str, *timestamp_cols: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_duplicates`` and ``n_same_content`` (ignoring key and timestamps).

    Duplicates are counted by ``key`` alone, so rows that share a key must be identical.
    """
    key_dups = duplicate_count(feed, [key])
    content_dups = duplicate_count(feed.drop(key, *timestamp_cols)).withColumnRenamed(
        "n_duplicates", "n_same_content"
    )
    combined_df = key_dups.unionByName(content_dups, allowMissingColumns=True)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def describe(df: DataFrame) -> DataFrame:
    """Return a row per column with missing and non-missing counts, plus ``STATISTICS`` for numeric columns.

    Statistics cover finite values only, and use the sample standard deviation and exact quartiles.
    """
    numeric_exprs = {
        name: finite_or_null(col(name).cast("double")) for name in numeric_columns(df)
    }
    null_double = lit(None).cast("double")
    agg_fns = {
        "mean_value": avg,
        "std_value": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }

    aggregates = {}
    for field in df.schema:
        n_missing, numeric_expr = count_if(is_missing(field)), numeric_exprs.get(
            field.name
        )
        aggregates[field.name] = {
            "n_missing": n_missing,
            "n_values": count("*") - n_missing,
            **{
                name: null_double if numeric_expr is None else agg_fn(numeric_expr)
                for name, agg_fn in agg_fns.items()
            },
        }
    summary = aggregate_per_column(df, aggregates)

    if numeric_exprs:
        summary = summary.join(
            column_quantiles(df, list(numeric_exprs), QUARTILES), "column_name", "left"
        )
    else:
        summary = summary.withColumns(dict.fromkeys(QUARTILES, null_double))
    return summary.select("column_name", "n_missing", "n_values", *STATISTICS)


def content_fingerprint(df: DataFrame) -> str:
    """Return a short checksum of a DataFrame's rows and column names, independent of row order."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20, 0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
