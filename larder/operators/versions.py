"""Reduce versioned records to one row per key.

Both reductions use aggregations rather than window functions, so skewed keys are partially aggregated
in each input partition before the shuffle. Both can be reapplied to their own output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from larder.operators.sampling import split_duplicate_candidates
from larder.schemas import DEMAND_COLUMNS

# Updates are ordered by the sender's change timestamp, then by arrival order.
UPDATE_ORDER = ("changed_at", "update_id")

# Delivered lines are ordered by file arrival, then by line number.
DELIVERY_ORDER = ("received_at", "file_id", "line_no")

VERSIONED_DEMAND_COLUMNS = (*DEMAND_COLUMNS, "update_id", "changed_at")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls are oldest), totalling ``summed`` columns over all versions."""
    value_columns = [name for name in df.columns if name not in (*keys, *summed)]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return latest.select(*keys, "_latest.*", *summed).select(*df.columns)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    totals = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*totals).select(*df.columns)


def build_initial_versions(demand: DataFrame) -> DataFrame:
    """Deduplicate demand and add null version columns, so that any update takes precedence."""
    return demand.distinct().withColumns(
        {"update_id": lit(None).cast("long"), "changed_at": lit(None).cast("timestamp")}
    )


def filter_keyed_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null ``id``, in the column order of versioned demand."""
    return updates.where(col("id").isNotNull()).select(*VERSIONED_DEMAND_COLUMNS)


def corrected_demand(demand: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each offering, including late-arriving offerings.

    Rows of a large table are not shuffled if their id is found to have no duplicates or updates.
    """
    updates = filter_keyed_updates(updates)
    latest = latest_per_key(updates, ["id"], UPDATE_ORDER).select(*DEMAND_COLUMNS)
    unique_df, candidates_df = split_duplicate_candidates(
        demand, ["id"], demand.select("id").union(updates.select("id"))
    )
    unchanged_df = candidates_df.dropDuplicates(["id"]).join(latest, "id", "left_anti")
    return unchanged_df.unionByName(unique_df).unionByName(latest)
