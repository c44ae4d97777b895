"""Connected components of a graph stored as an edge list DataFrame."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import skew_aware_join
from larder.runtime.small_data import is_broadcastable

_EDGES_PER_FILE = 2_000_000


def _order_endpoints(src: Column | str, dst: Column | str) -> tuple[Column, Column]:
    return greatest(src, dst).alias("high"), least(src, dst).alias("low")


def _with_parents(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Append the parent of each edge endpoint, defined as the minimum of the node and its neighbours."""
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    parents_df = endpoints_df.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
    if is_broadcastable(parents_df, 2 * n_edges):
        for endpoint in ("high", "low"):
            edges_df = edges_df.join(
                broadcast(
                    parents_df.drop("degree").toDF(endpoint, f"{endpoint}_parent")
                ),
                endpoint,
            )
        return edges_df
    parents_df = materialize_parquet(parents_df, "parents")
    for endpoint in ("high", "low"):
        edges_df = skew_aware_join(
            edges_df,
            parents_df.toDF(endpoint, f"{endpoint}_parent", "degree"),
            [endpoint],
            "degree",
        )
    return edges_df


def component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots get no row of their own. Each iteration links every node to its grandparent and rewires its other edges
    to their endpoints' parents, until each component is a star (Liu and Tarjan, 2019). Paths shrink geometrically,
    the edge count never grows, and no step collects a node's adjacency list.
    """
    edges_df = (
        pairs_df.select(*_order_endpoints(*pairs_df.columns))
        .where(col("high") != col("low"))
        .distinct()
    )
    edges_df = materialize_parquet(edges_df, "links")
    n_edges = n_changed = edges_df.count()
    while n_changed:
        is_parent_edge = col("low") == col("high_parent")
        is_changed = ~is_parent_edge | (col("low") != col("low_parent"))
        new_endpoint = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        n_files = max(
            math.ceil(n_edges / _EDGES_PER_FILE),
            pairs_df.sparkSession.sparkContext.defaultParallelism,
        )
        edges_df = materialize_parquet(
            _with_parents(edges_df, n_edges)
            .select(
                *_order_endpoints(new_endpoint, "low_parent"), is_changed.alias("moved")
            )
            .where(col("high") != col("low"))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .coalesce(n_files),
            "links",
        )
        prev_n_edges = n_edges
        n_edges, n_changed = edges_df.agg(count("*"), count_if("moved")).first()
        n_changed += prev_n_edges - n_edges
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))
