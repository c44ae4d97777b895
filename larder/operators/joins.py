"""Joins between the demand fact table and its dimension tables.

No join hints are used. Spark broadcasts a dimension if its file size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it uses a shuffle join with adaptive skew handling.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)


def join_dimension(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left join a dimension's attributes. Rows with a null or unmatched join key get null attributes."""
    attributes = [name for name in dimension.columns if name != join_key]
    return facts.join(dimension, join_key, "left").select(*facts.columns, *attributes)


def enrich(demand: DataFrame, meals: DataFrame, centers: DataFrame) -> DataFrame:
    """Enrich demand with meal and centre attributes."""
    return join_dimension(
        join_dimension(demand, meals, "meal_id"), centers, "center_id"
    )


def orphan_keys(demand: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise demand for each foreign key value, including null, that has no match in its dimension.

    ``dimensions`` maps each join key to its dimension table. All keys are checked in one scan of demand.
    """
    orphan_exprs = []
    for join_key, dimension in dimensions.items():
        demand = demand.join(
            dimension.select(join_key, lit(True).alias(f"_has_{join_key}")),
            join_key,
            "left",
        )
        key_struct = struct(
            lit(join_key).alias("key_column"), col(join_key).alias("key_value")
        )
        orphan_exprs.append(when(col(f"_has_{join_key}").isNull(), key_struct))
    return (
        demand.where(coalesce(*orphan_exprs).isNotNull())
        .withColumn("_orphan", explode(array(*orphan_exprs)))
        .where(col("_orphan").isNotNull())
        .groupBy("_orphan.key_column", "_orphan.key_value")
        .agg(
            count("*").alias("n_rows"),
            F.sum("num_orders").alias("total_orders"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
    )
