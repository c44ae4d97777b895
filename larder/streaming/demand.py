"""Streaming jobs for delivered files, corrections and demand. Each returns its output table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.operators.deliveries import accepted_lines, parse_files, quarantined_lines
from larder.operators.joins import join_dimension
from larder.operators.labels import median_threshold, waste_label
from larder.operators.versions import DELIVERY_ORDER, UPDATE_ORDER, filter_keyed_updates
from larder.plans.labeling import read_threshold, build_threshold_table
from larder.runtime.scratch import persisted
from larder.schemas import LABEL
from larder.sources.stored import (
    KeyedTable,
    StoredTable,
    VersionedFolder,
    publish_tables,
)
from larder.streaming.runner import deduplicate_stream, run_stream


def follow_files(
    files: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest delivered line per id into ``offerings``; append rejected lines to ``quarantine``."""
    spark = files.sparkSession
    offerings = KeyedTable.keeping_latest(
        spark, f"{folder}/offerings", ["id"], DELIVERY_ORDER
    )
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(parse_files(batch_df)) as parsed_df:
            quarantine.append(quarantined_lines(parsed_df), batch_id)
            offerings.upsert(accepted_lines(parsed_df), batch_id)

    run_stream(files, folder, write_batch, interval)
    return offerings.read()


def follow_updates(
    updates: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest update per id into ``offerings``, counting its versions in ``n_versions``.

    Updates with a null id are appended to ``quarantine``.
    """
    spark = updates.sparkSession
    offerings = KeyedTable.keeping_latest(
        spark, f"{folder}/offerings", ["id"], UPDATE_ORDER, ["n_versions"]
    )
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_df.where(col("id").isNull()), batch_id)
        offerings.upsert(
            filter_keyed_updates(batch_df).withColumn("n_versions", lit(1)), batch_id
        )

    run_stream(deduplicate_stream(updates, "update_id"), folder, write_batch, interval)
    return offerings.read()


def run_weekly_waste_stream(
    demand: DataFrame,
    history: DataFrame,
    meals: DataFrame,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running totals of offerings, high-waste rows and orders per week and cuisine in ``weekly_waste``.

    The first run saves the median of ``history`` as the label threshold. Later runs reuse it, so that
    counts are comparable across runs.
    """
    spark = demand.sparkSession
    if not VersionedFolder(spark, folder).exists():
        publish_tables(
            folder,
            {"threshold": build_threshold_table(spark, median_threshold(history))},
        )
    threshold = read_threshold(spark, folder)
    weekly_waste = KeyedTable.adding_up(
        spark, f"{folder}/weekly_waste", ["week", "cuisine"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = join_dimension(
            waste_label(batch_df, threshold), meals, "meal_id"
        ).select(
            "week",
            "cuisine",
            lit(1).alias("n_offerings"),
            col(LABEL).alias("high_waste_rows"),
            col("num_orders").alias("total_orders"),
        )
        weekly_waste.upsert(increments_df, batch_id)

    run_stream(
        deduplicate_stream(demand.select("id", "week", "meal_id", "num_orders"), "id"),
        folder,
        write_batch,
        interval,
    )
    return weekly_waste.read()
