"""Tests for bitmap membership lookups against plain set membership."""

import pytest
from pyspark.sql.functions import col, lit

from larder.llm.membership import with_membership
from larder.runtime import small_data
from tests.comparison import to_sorted_rows
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, with_conflicting_columns

IDS = {
    "long": [None, -(2**63), 2**63 - 1, *range(-70, 200)],
    "string": [None, "", "a", "A", "64", "65"],
}


@pytest.mark.parametrize("may_broadcast", [True, False])
@pytest.mark.parametrize("id_type", IDS)
def test_membership_flag_matches_member_keys(
    frame, monkeypatch, id_type, may_broadcast
):
    monkeypatch.setattr(
        small_data, "BROADCAST_ROW_LIMIT", 10**6 if may_broadcast else 0
    )
    keys = [(doc_id, tag) for doc_id in IDS[id_type] for tag in (0, -5)]
    df = with_conflicting_columns(frame(f"doc_id {id_type}, copy long", keys))
    for members in (keys[::3] * 2, []):
        actual = to_sorted_rows(
            with_membership(
                df, "copy", frame(f"doc_id {id_type}, tag long", members), "is_member"
            )
        )
        assert len(actual) == len(keys)
        assert set(actual) == {
            (*key, *CONFLICTING_COLUMN_NAMES, key in members) for key in keys
        }


@pytest.mark.parametrize(("n_docs", "is_broadcast"), [(640, True), (641, False)])
def test_broadcast_limit_counts_64_dense_ids_as_one_row(
    spark, monkeypatch, n_docs, is_broadcast
):
    monkeypatch.setattr(small_data, "BROADCAST_ROW_LIMIT", 10)
    df = spark.range(n_docs).select(col("id").alias("doc_id"), lit(0).alias("tag"))
    flagged_df = with_membership(df, "tag", df, "is_member")
    assert (
        "strategy=broadcast" in flagged_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
