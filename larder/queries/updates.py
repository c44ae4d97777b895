"""Queries that apply corrections and late-arriving offerings to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.plans.consolidation import consolidate_demand
from larder.plans.corrections import merge_updates, split_update_batches
from larder.plans.labeling import refresh_labels, initialize_labels
from larder.queries import shared_sql as sql
from larder.runtime.scratch import scratch_path
from larder.schemas import DEMAND_COLUMNS
from larder.sources.tables import read_table, table_path


def merge_demand_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand table, upsert each batch of updates in arrival order, and return the merged table."""
    batches = split_update_batches(
        read_table(spark, data_dir, "demand_updates"), n_batches=2
    )
    return merge_updates(
        read_table(spark, data_dir, "demand"),
        batches,
        scratch_path(spark, "current-demand"),
    )


MERGE_DEMAND_UPDATES_SQL = f"""
WITH {sql.LATEST_UPDATES}
SELECT * FROM latest_updates
UNION ALL SELECT DISTINCT *, NULL, NULL FROM demand ANTI JOIN latest_updates USING (id)
"""


def relabel_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial labels, recompute the threshold and labels after the updates, and return the label changes."""
    work_dir = scratch_path(spark, "labels")
    initialize_labels(read_table(spark, data_dir, "demand"), work_dir)
    return refresh_labels(read_table(spark, data_dir, "demand_updates"), work_dir)


RELABEL_AFTER_UPDATES_SQL = f"""
WITH {sql.LABELED},
corrected AS ({MERGE_DEMAND_UPDATES_SQL}),
relabeled AS (
    SELECT id, num_orders,
           coalesce(num_orders <= (SELECT median(num_orders) FROM corrected), false)::INT AS new_label
    FROM corrected)
SELECT DISTINCT id, waste_label AS old_label, new_label,
       CASE WHEN waste_label IS NULL THEN 'new'
            WHEN labeled.num_orders IS DISTINCT FROM relabeled.num_orders THEN 'orders'
            ELSE 'threshold' END AS cause
FROM relabeled LEFT JOIN labeled USING (id) WHERE waste_label IS DISTINCT FROM new_label
"""


def consolidate_demand_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored demand, demand files and updates into one current, labelled row per offering."""
    table_names = (
        "demand",
        "demand_files",
        "demand_updates",
        "meal_info",
        "center_info",
    )
    paths = (table_path(data_dir, name) for name in table_names)
    return consolidate_demand(spark, *paths, output=scratch_path(spark, "consolidated"))


CONSOLIDATE_DEMAND_SOURCES_SQL = f"""
WITH {sql.ACCEPTED_LINES}, {sql.LATEST_UPDATES},
latest_lines AS (
    SELECT {", ".join(DEMAND_COLUMNS)} FROM accepted_lines
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1),
offerings AS (
    SELECT {", ".join(DEMAND_COLUMNS)}, 'update' AS source FROM latest_updates
    UNION ALL SELECT *, 'file' FROM latest_lines ANTI JOIN latest_updates USING (id)
    UNION ALL
    SELECT DISTINCT *, 'demand' FROM demand ANTI JOIN latest_updates USING (id) ANTI JOIN latest_lines USING (id))
SELECT {", ".join(sql.JOINED_COLUMNS)},
       coalesce(num_orders <= (SELECT median(num_orders) FROM offerings), false)::INT AS waste_label, source
FROM offerings LEFT JOIN meal_info USING (meal_id) LEFT JOIN center_info USING (center_id)
"""
