"""Rebuild the training table from all demand sources: the stored table, delivered files and corrections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from larder.operators.deliveries import accepted_lines, parse_files, quarantined_lines
from larder.operators.joins import enrich
from larder.operators.labels import median_threshold, waste_label
from larder.operators.versions import latest_per_key
from larder.plans.labeling import build_threshold_table
from larder.runtime.scratch import materialize_parquet
from larder.schemas import CENTER_ATTRIBUTES, DEMAND_COLUMNS, LABEL, MEAL_ATTRIBUTES
from larder.sources.inputs import read_input, read_inputs
from larder.sources.stored import publish_tables

# Sources in increasing order of precedence.
SOURCES = ("demand", "file", "update")

_VERSION_ORDER = {
    "_source": "int",
    "_at": "timestamp",
    "_number": "long",
    "_line": "int",
}


def current_offerings(
    demand: DataFrame, lines: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one full record per offering with its ``source``: latest update, else latest delivered line, else demand.

    All versions share the same ordering columns, so a single aggregation selects the latest.
    """

    def build_versions(df: DataFrame, source: str, *order: str) -> DataFrame:
        exprs = [lit(SOURCES.index(source)), *map(col, order)] + [lit(None)] * len(
            _VERSION_ORDER
        )
        order_columns = (
            expr.cast(dtype).alias(name)
            for expr, (name, dtype) in zip(exprs, _VERSION_ORDER.items())
        )
        return df.where(col("id").isNotNull()).select(*DEMAND_COLUMNS, *order_columns)

    tables = (
        build_versions(demand, "demand"),
        build_versions(lines, "file", "received_at", "file_id", "line_no"),
        build_versions(updates, "update", "changed_at", "update_id"),
    )
    latest = latest_per_key(
        reduce(DataFrame.union, tables), ["id"], list(_VERSION_ORDER)
    )
    return latest.select(
        *DEMAND_COLUMNS, get(lit(list(SOURCES)), "_source").alias("source")
    )


def consolidate_demand(
    spark: SparkSession,
    demand_path: str,
    files_path: str,
    updates_path: str,
    meals_path: str,
    centers_path: str,
    output: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Publish the ``current_offerings`` with their attributes and label, replacing any previous output.

    ``files_path`` is a Parquet table with one row per delivered file. Also writes the ``threshold`` table, and
    ``rejected_lines`` and ``rejected_updates`` with rejection reasons. Returns ``labeled_demand`` as written.
    """
    demand, meals, centers = read_inputs(
        spark, demand_path, meals_path, centers_path, input_format
    )
    updates = read_input(spark, updates_path, "demand_updates", input_format)
    parsed = materialize_parquet(
        parse_files(read_input(spark, files_path, "demand_files")), "parsed-files"
    )
    current = materialize_parquet(
        current_offerings(demand, accepted_lines(parsed), updates), "current-offerings"
    )

    threshold = median_threshold(current)
    labeled = waste_label(enrich(current, meals, centers), threshold)
    tables = {
        "labeled_demand": labeled.select(
            *DEMAND_COLUMNS, *MEAL_ATTRIBUTES, *CENTER_ATTRIBUTES, LABEL, "source"
        ),
        "threshold": build_threshold_table(spark, threshold),
        "rejected_lines": quarantined_lines(parsed),
        "rejected_updates": updates.where(col("id").isNull())
        .distinct()
        .withColumn("reason", lit("missing_id")),
    }
    return publish_tables(output, tables)["labeled_demand"]
