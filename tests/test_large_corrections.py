"""Tests for applying corrections to a table too large for a full shuffle."""

from pyspark.sql.functions import col, when

from larder.operators import sampling
from larder.operators.versions import corrected_demand
from larder.sources.tables import read_table
from tests.comparison import assert_same_table


def test_deduplication_processes_only_duplicated_or_updated_offerings(
    spark, awkward_dir, monkeypatch
):
    edge_case_df, updates_df = (
        read_table(spark, awkward_dir, name) for name in ("demand", "demand_updates")
    )
    filler_df = spark.range(10**6, 10**6 + 502).select(
        when(col("id") > 10**6 + 1, col("id")).alias("id")
    )
    demand_df = edge_case_df.unionByName(filler_df, allowMissingColumns=True)
    expected = corrected_demand(demand_df, updates_df)
    row_counts = []
    drop_duplicates = type(demand_df).dropDuplicates

    def spy_drop_duplicates(df, columns):
        row_counts.append(df.count())
        return drop_duplicates(df, columns)

    monkeypatch.setattr(sampling, "_DIGESTS_PER_TASK", 300)
    monkeypatch.setattr(type(demand_df), "dropDuplicates", spy_drop_duplicates)
    assert_same_table(corrected_demand(demand_df, updates_df), expected)
    assert 0 < sum(row_counts) <= edge_case_df.count() + 2
