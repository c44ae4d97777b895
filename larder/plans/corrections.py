"""Keep stored demand current by upserting corrections and late-arriving offerings."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.operators.versions import (
    UPDATE_ORDER,
    filter_keyed_updates,
    build_initial_versions,
)
from larder.sources.stored import KeyedTable


def open_demand_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table that holds the latest version of each offering and its update metadata, if any."""
    return KeyedTable.keeping_latest(spark, f"{folder}/demand", ["id"], UPDATE_ORDER)


def open_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the quarantine table for updates with a null ``id``, deduplicated by ``update_id``."""
    return KeyedTable.keeping_latest(
        spark, f"{folder}/quarantine", ["update_id"], ["changed_at"]
    )


def split_update_batches(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split updates into contiguous ranges of ``update_id``, the sequence number assigned on arrival."""
    update_id = col("update_id")
    min_id, max_id = updates.agg(F.min(update_id), F.max(update_id)).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * batch // n_batches
            for batch in range(n_batches + 1)
        }
    )
    return [
        updates.where(update_id.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def merge_updates(
    demand: DataFrame, batches: Iterable[DataFrame], folder: str
) -> DataFrame:
    """Upsert batches of updates into the table in ``folder``, and return that table.

    The first run initialises the table from ``demand``. The latest version of an offering is always
    kept, so batches may arrive out of order and an interrupted run can safely be retried.
    """
    spark = demand.sparkSession
    table = open_demand_table(spark, folder)
    quarantine = open_quarantine_table(spark, folder)
    if not table.exists():
        table.replace(build_initial_versions(demand))
    for batch in batches:
        quarantine.upsert(batch.where(col("id").isNull()))
        table.upsert(filter_keyed_updates(batch))
    return table.read()
