"""Publish labelled demand and apply corrections to the stored labels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct, when

from larder.functions.waste import is_high_waste
from larder.operators.joins import enrich
from larder.operators.labels import median_threshold, waste_label
from larder.operators.naming import normalize_columns
from larder.operators.versions import (
    UPDATE_ORDER,
    filter_keyed_updates,
    latest_per_key,
    build_initial_versions,
)
from larder.runtime.scratch import materialize_parquet
from larder.runtime.small_data import create_local_dataframe
from larder.schemas import LABEL
from larder.sources.stored import KeyedTable, publish_tables, read_published
from larder.sources.tables import Star


def build_threshold_table(spark: SparkSession, threshold: float | None) -> DataFrame:
    """Return the threshold as a single-row DataFrame."""
    return create_local_dataframe(spark, [(threshold,)], "threshold double")


def read_threshold(spark: SparkSession, folder: str) -> float | None:
    """Read the latest threshold published in ``folder``."""
    return read_published(spark, folder, "threshold").first()["threshold"]


def publish_labeled_demand(star: Star, folder: str) -> DataFrame:
    """Publish joined, labelled demand together with its threshold, and return the published demand table."""
    demand, meals, centers = map(normalize_columns, star)
    threshold = median_threshold(demand)
    tables = {
        "labeled_demand": waste_label(enrich(demand, meals, centers), threshold),
        "threshold": build_threshold_table(demand.sparkSession, threshold),
    }
    return publish_tables(folder, tables)["labeled_demand"]


def open_label_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the keyed table that holds each offering's label, order count and source update."""
    return KeyedTable.keeping_latest(spark, f"{folder}/labels", ["id"], ["revision"])


def _announce(
    spark: SparkSession, folder: str, revision: int, threshold: float | None
) -> None:
    """Publish a label revision's threshold and number, marking its changes as reported."""
    tables = {
        "threshold": build_threshold_table(spark, threshold),
        "revision": create_local_dataframe(spark, [(revision,)], "n long"),
    }
    publish_tables(folder, tables)


def read_label_changes(spark: SparkSession, folder: str, revision: int) -> DataFrame:
    """Read the change log that ``refresh_labels`` wrote for ``revision``."""
    return read_published(spark, f"{folder}/revisions/{revision}", "changes")


def initialize_labels(demand: DataFrame, folder: str) -> None:
    """Initialise the label table from demand and publish its threshold."""
    spark = demand.sparkSession
    threshold = median_threshold(demand)
    table = open_label_table(spark, folder)
    labels = waste_label(
        build_initial_versions(demand.select("id", "num_orders")), threshold
    )
    revision = table.next_version()
    table.replace(labels.withColumn("revision", lit(revision)))
    _announce(spark, folder, revision, threshold)


def refresh_labels(updates: DataFrame, folder: str) -> DataFrame:
    """Apply corrections to the label table, recompute the median threshold and return the label changes.

    The result has one row per new or relabelled offering. Its ``cause`` is 'new' for a new offering,
    'orders' if its order count changed, or 'threshold' if only the median changed. Only changed rows
    are upserted.

    The change log and threshold are written under the revision before the label table is updated. If a run fails
    after the upsert, the next run also returns its unreported changes.
    """
    spark = updates.sparkSession
    table = open_label_table(spark, folder)
    version = struct(*UPDATE_ORDER, "num_orders")
    latest_updates = latest_per_key(
        filter_keyed_updates(updates).select("id", *UPDATE_ORDER, "num_orders"),
        ["id"],
        UPDATE_ORDER,
    )
    merged = materialize_parquet(
        table.read()
        .select("id", col(LABEL).alias("old_label"), version.alias("old"))
        .join(latest_updates.select("id", version.alias("update")), "id", "full")
        .select("id", "old_label", "old", greatest("old", "update").alias("new")),
        "corrected-orders",
    )

    threshold = median_threshold(merged.select("new.num_orders"))
    relabeled = merged.withColumn(
        "new_label", is_high_waste(col("new.num_orders"), threshold).cast("int")
    )
    label_changed = ~col("old_label").eqNullSafe(col("new_label"))
    cause = (
        when(col("old_label").isNull(), "new")
        .when(col("old.num_orders").eqNullSafe(col("new.num_orders")), "threshold")
        .otherwise("orders")
    )
    revision = table.next_version()
    revision_tables = {
        "changes": relabeled.where(label_changed).select(
            "id", "old_label", "new_label", cause.alias("cause")
        ),
        "threshold": build_threshold_table(spark, threshold),
    }
    publish_tables(f"{folder}/revisions/{revision}", revision_tables)
    table.upsert(
        relabeled.where(label_changed | ~col("old").eqNullSafe(col("new"))).select(
            "id",
            "new.num_orders",
            "new.update_id",
            "new.changed_at",
            col("new_label").alias(LABEL),
            lit(revision).alias("revision"),
        )
    )

    unreported_revisions = range(
        read_published(spark, folder, "revision").first()[0] + 1, revision + 1
    )
    _announce(spark, folder, revision, threshold)
    return reduce(
        DataFrame.union,
        (read_label_changes(spark, folder, rev) for rev in unreported_revisions),
    )
