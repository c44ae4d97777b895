"""Data quality queries for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.operators.features import stage_shapes
from larder.operators.joins import enrich, orphan_keys
from larder.operators.profiling import feed_duplicates, null_counts
from larder.plans.reports import publish_profile
from larder.queries import shared_sql as sql
from larder.runtime.scratch import scratch_path
from larder.sources.tables import read_star, read_table

# Each feed's id and timestamp columns, which are excluded when comparing row content.
_FEED_METADATA_COLUMNS = {
    "demand": ["id"],
    "demand_updates": ["update_id", "changed_at"],
    "score_requests": ["request_id", "submitted_at"],
    "score_log": ["score_id", "scored_at"],
}


def profile_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return missing-value counts and summary statistics for each column of joined demand."""
    return publish_profile(
        enrich(*read_star(spark, data_dir)),
        scratch_path(spark, "quality"),
        identity=["id"],
    )


_CELLS = "cells AS ({} UNION ALL {})".format(
    sql.render_for_each(
        [name for name in sql.JOINED_COLUMNS if name not in sql.TEXT_COLUMNS],
        """SELECT center_id, '{name}' AS column_name, coalesce(isnan({name}::DOUBLE), true) AS missing,
                  CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS value FROM joined""",
    ),
    sql.render_for_each(
        sql.TEXT_COLUMNS, "SELECT center_id, '{name}', {name} IS NULL, NULL FROM joined"
    ),
)
PROFILE_DEMAND_SQL = f"""
WITH {sql.LABELED}, {_CELLS}
SELECT column_name, count(*) FILTER (missing) AS n_missing, count(*) FILTER (NOT missing) AS n_values,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM (SELECT unnest({list(sql.JOINED_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""


def null_counts_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per centre and column, to find the centres that send incomplete data."""
    return null_counts(enrich(*read_star(spark, data_dir)), by=["center_id"])


NULL_COUNTS_BY_CENTER_SQL = f"""
WITH {sql.LABELED}, {_CELLS}
SELECT center_id, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing
FROM cells WHERE column_name <> 'center_id' GROUP BY center_id, column_name
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns at each pipeline stage, from the inputs to the training and test sets."""
    return stage_shapes(*read_star(spark, data_dir))


TABLE_SHAPES_SQL = f"""
WITH {sql.TRAINING},
names AS (
    SELECT [{sql.DEMAND_COLUMN_LITERALS}] AS facts, ['category', 'cuisine'] AS meal,
           ['city_code', 'region_code', 'center_type', 'op_area'] AS center,
           facts[2:8] || meal || center || ['discount_ratio'] AS features),
sizes AS (SELECT count(*) AS usable, (count(*) + 4) // 5 AS test FROM training),
stages (stage, n_rows, column_names) AS (
    SELECT 'demand', (SELECT count(*) FROM demand), facts FROM names
    UNION ALL SELECT 'meal_info', (SELECT count(*) FROM meal_info), ['meal_id'] || meal FROM names
    UNION ALL SELECT 'center_info', (SELECT count(*) FROM center_info), ['center_id'] || center FROM names
    UNION ALL SELECT 'joined', (SELECT count(*) FROM joined), facts || meal || center FROM names
    UNION ALL SELECT 'usable', (SELECT usable FROM sizes), features FROM names
    UNION ALL SELECT 'train', (SELECT usable - test FROM sizes), features FROM names
    UNION ALL SELECT 'test', (SELECT test FROM sizes), features FROM names)
SELECT stage, n_rows, len(column_names)::INT AS n_columns, list_sort(column_names) AS column_names FROM stages
"""


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each feed, both across all columns and ignoring id and timestamp columns."""
    counts = (
        feed_duplicates(read_table(spark, data_dir, name), *columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in _FEED_METADATA_COLUMNS.items()
    )
    return reduce(DataFrame.union, counts)


DUPLICATE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_duplicates,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({", ".join(columns)}) FROM {name}))
               AS n_same_content
    FROM {name}""" for name, columns in _FEED_METADATA_COLUMNS.items())


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meal and centre keys in demand with no matching dimension row, with their row and order totals."""
    demand, meals, centers = read_star(spark, data_dir)
    return orphan_keys(demand, {"meal_id": meals, "center_id": centers})


UNMATCHED_KEYS_SQL = sql.render_for_each(
    ["meal", "center"],
    """
    SELECT '{name}_id' AS key_column, {name}_id AS key_value, count(*) AS n_rows,
           sum(num_orders)::BIGINT AS total_orders, min(week) AS first_week, max(week) AS last_week
    FROM demand ANTI JOIN {name}_info USING ({name}_id) GROUP BY {name}_id""",
)
