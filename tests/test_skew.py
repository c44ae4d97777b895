"""Test broadcast size checks and the fallback plans for tables too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from larder.operators import request_form
from larder.queries import features, files, requests
from larder.runtime import skew, small_data
from larder.runtime.small_data import is_broadcastable
from tests.comparison import assert_same_table, to_sorted_rows, run_sql


def test_wide_rows_exceed_broadcast_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(small_data, "BROADCAST_BYTE_LIMIT", 10_000)
    text = repeat(lit("x"), 2000)
    assert is_broadcastable(
        spark.range(4).select(text.alias("a"), lit(None).cast("string").alias("b"))
    )
    assert not is_broadcastable(spark.range(1000), 1000)
    for wide_col in (
        text,
        struct(text),
        array(struct(text)),
        sequence(lit(1), lit(250)),
    ):
        assert not is_broadcastable(spark.range(6).select(wide_col.alias("a")), 6)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_plain_join_and_keeps_hot_and_null_keys_distributed(
    spark, monkeypatch, how
):
    monkeypatch.setattr(small_data, "BROADCAST_ROW_LIMIT", 10)
    monkeypatch.setattr(skew, "_HOT_ONE_IN", 10)
    id_col = col("id")
    skewed_df = spark.range(0, 3000, 1, 6).withColumn(
        "key", when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    )
    lookup_df = (
        skewed_df.where("key < 2000")
        .groupBy("key")
        .count()
        .withColumn("value", col("key") * 2)
    )

    joined_df = skew.skew_aware_join(skewed_df, lookup_df, ["key"], "count", how)
    assert_same_table(joined_df, skewed_df.join(lookup_df.drop("count"), "key", how))
    assert (
        joined_df.groupBy(spark_partition_id(), "key")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 167
    )


@pytest.mark.parametrize("row_limit", [0, 10])
def test_row_discriminator_distinguishes_duplicate_keys_regardless_of_partitioning(
    frame, monkeypatch, row_limit
):
    monkeypatch.setattr(small_data, "BROADCAST_ROW_LIMIT", row_limit)
    df = frame(
        "id int, _part string",
        [(1, "a"), (2, "b"), (2, "c"), (None, None), (None, None), *[(3, "d")] * 50],
    )
    tagged = to_sorted_rows(skew.with_row_discriminator(df, "id", ["_part"], "tag"))
    assert [row[:2] for row in tagged] == to_sorted_rows(df) and (1, "a", 0) in tagged
    assert len({(key, tag) for key, _, tag in tagged}) == 55
    assert tagged == to_sorted_rows(
        skew.with_row_discriminator(df.repartition(3), "id", ["_part"], "tag")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (files.audit_demand_files, files.AUDIT_DEMAND_FILES_SQL),
        (requests.request_demand_history, requests.REQUEST_DEMAND_HISTORY_SQL),
        (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
        (requests.prepare_requests, requests.PREPARE_REQUESTS_SQL),
        (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    ],
    ids=["audit", "history", "validate", "prepare", "assemble"],
)
def test_query_matches_sql_without_broadcasts_or_inlined_choices(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(small_data, "BROADCAST_BYTE_LIMIT", 0)
    monkeypatch.setattr(request_form, "_MAX_LISTED_CHOICES", 1)
    assert_same_table(query(spark, awkward_dir), run_sql(awkward_dir, statement))
