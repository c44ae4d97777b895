"""Single-pass, constant-memory estimates from mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from larder.functions.numeric import finite_or_null, is_missing
from larder.functions.waste import is_high_waste
from larder.operators.profiling import aggregate_per_column

# The rank error of a KLL sketch of size k has a standard deviation of about 1 / k. Sketches are sized
# so that this many standard deviations fit within the caller's error tolerance.
_SAFETY_FACTOR = 8

# HyperLogLog with 2^15 registers has a relative standard error of 0.6%.
_LOG_REGISTERS = 15

# Every input partition yields a sketch per group. They are merged in this many shards first, so that
# no single task has to merge them all.
_MERGE_SHARDS = 256


def _shard() -> Column:
    return (spark_partition_id() % _MERGE_SHARDS).alias("_shard")


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a quantile ``estimate`` and the exact ``n_values`` for each group, ``column_name`` and ``pct``.

    The estimate is one of the group's own finite values, within ``rank_error`` of the target rank. It
    is null if there are no values.
    """
    sketch_size = math.ceil(_SAFETY_FACTOR / rank_error)
    values = (finite_or_null(col(name).cast("double")).alias(name) for name in columns)
    shards = (
        df.select(*by, _shard(), *values)
        .groupBy(*by, "_shard")
        .agg(
            *(kll_sketch_agg_double(name, sketch_size).alias(name) for name in columns)
        )
    )
    merged = aggregate_per_column(
        shards,
        {name: {"sketch": kll_merge_agg_double(name, sketch_size)} for name in columns},
        by,
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = when(
        col("n_values") > 0, kll_sketch_get_quantile_double("sketch", ranks)
    )
    return (
        merged.withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .withColumn("estimates", estimates)
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select(
            *by,
            "column_name",
            "pct",
            "n_values",
            get("estimates", "index").alias("estimate")
        )
    )


def approx_threshold(demand: DataFrame, column: str = "num_orders") -> DataFrame:
    """Return one row with the approximate median as the waste threshold and the exact resulting class sizes."""
    median = approx_quantiles(demand, [column], [50]).first()["estimate"]
    is_high = is_high_waste(col(column), median)
    return demand.agg(
        lit(median).cast(demand.schema[column].dataType).alias("threshold"),
        count(column).alias("n_values"),
        count_if(is_high).alias("n_high"),
        count_if(~is_high).alias("n_low"),
    )


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and the approximate distinct count of each column."""

    def count_and_sketch(value: Column) -> Column:
        return struct(
            count(value).alias("n"),
            hll_sketch_agg(value, _LOG_REGISTERS).alias("sketch"),
        )

    # Hashing first lets the sketch accept any data type, including empty strings, and makes -0.0 equal 0.0.
    hashes = (
        when(~is_missing(field), xxhash64(field.name)).alias(field.name)
        for field in df.schema
    )
    shards = (
        df.select(_shard(), *hashes)
        .groupBy("_shard")
        .agg(*(count_and_sketch(col(name)).alias(name) for name in df.columns))
    )
    aggregates = {
        name: {
            "n_values": coalesce(F.sum(col(name)["n"]), lit(0)),
            "n_distinct": hll_sketch_estimate(hll_union_agg(col(name)["sketch"])),
        }
        for name in df.columns
    }
    return aggregate_per_column(shards, aggregates)
