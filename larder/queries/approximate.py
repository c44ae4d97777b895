"""Approximate queries that run in a single scan with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.operators.joins import join_dimension, enrich
from larder.operators.profiling import numeric_columns
from larder.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    approx_threshold,
)
from larder.sources.tables import read_star, read_table


def approx_median_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median waste threshold within 0.1% rank error, with exact counts of the resulting classes."""
    return approx_threshold(read_table(spark, data_dir, "demand"))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column of joined demand, within 0.1% rank error."""
    joined = join_dimension(
        read_table(spark, data_dir, "demand"),
        read_table(spark, data_dir, "center_info"),
        "center_id",
    )
    return approx_quantiles(joined, numeric_columns(joined), [25, 50, 75])


def approx_pair_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median order count per centre and meal, within 1% rank error."""
    group_keys = ["center_id", "meal_id"]
    non_null_demand = read_table(spark, data_dir, "demand").dropna(
        subset=[*group_keys, "num_orders"]
    )
    medians = approx_quantiles(
        non_null_demand, ["num_orders"], [50], rank_error=0.01, by=group_keys
    )
    return medians.select(
        *group_keys, "n_values", col("estimate").cast("int").alias("median_estimate")
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each joined column, to size the encoding and detect duplicate ids."""
    return approx_distinct(enrich(*read_star(spark, data_dir)))
