"""Test that samples, splits and folds are exactly sized, unbiased and independent of row order and partitioning."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, when, xxhash64

from larder.operators import sampling
from larder.queries import demand, features
from tests.comparison import to_sorted_rows, run_sql

class_sizes = st.dictionaries(st.integers(0, 4), st.integers(1, 10**13), min_size=1)


def test_holdout_sizes_are_allocated_by_largest_remainder():
    assert sampling.compute_holdout_sizes({0: 61, 1: 40}, 0.2) == {0: 13, 1: 8}
    assert sampling.compute_holdout_sizes({1: 2, 0: 2}, 0.2) == {0: 1, 1: 0}
    assert sampling.compute_holdout_sizes({}, 0.2) == {}


@given(class_sizes)
def test_holdout_total_rounds_up_and_preserves_class_proportions(sizes):
    holdout_sizes = sampling.compute_holdout_sizes(sizes, 0.2)
    n_rows = sum(sizes.values())
    n_test = sum(holdout_sizes.values())
    assert n_test == (n_rows + 4) // 5
    assert all(
        abs(holdout_sizes[label] * n_rows - size * n_test) < n_rows
        for label, size in sizes.items()
    )


@given(class_sizes, st.integers(1, 7))
def test_folds_differ_by_at_most_one_row(sizes, k):
    fold_sizes = sampling.compute_fold_sizes(sizes, k)
    assert {label: sum(counts) for label, counts in fold_sizes.items()} == sizes
    for counts in [
        *fold_sizes.values(),
        [sum(fold) for fold in zip(*fold_sizes.values())],
    ]:
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize("band_misses_at_first", [False, True])
def test_folds_are_contiguous_in_sampling_hash_order(
    frame, monkeypatch, band_misses_at_first
):
    if band_misses_at_first:
        monkeypatch.setattr(sampling, "_BAND_MARGIN", 0.01)
    rows = [(i % 90, int(i % 90 >= 50)) for i in range(101)]
    assigned_rows = sampling.assign_stratified_folds(
        frame("id long, waste_label int", rows)
    ).collect()

    assert sorted(row[:2] for row in assigned_rows) == sorted(rows)
    ordered_folds = [
        row["fold"]
        for row in sorted(
            assigned_rows, key=lambda row: (row["waste_label"], row["ticket"])
        )
    ]
    low = [None] * 13 + [0] * 16 + [1] * 16 + [2] * 16
    high = [None] * 8 + [0] * 11 + [1] * 11 + [2] * 10
    assert ordered_folds == low + high


def test_stratified_split_is_unbiased_with_many_duplicates(spark):
    df = spark.range(75_000).select(greatest(col("id") - 24_999, lit(0)).alias("id"))
    df = df.withColumn("waste_label", (col("id") % 2).cast("int"))
    split = sampling.stratified_split(df).toPandas()

    assert split.id.value_counts().to_dict() == {
        0: 25_000,
        **dict.fromkeys(range(1, 50_001), 1),
    }
    is_test = split.split_name == "test"
    assert is_test.sum() == 15_000
    for test_fraction in is_test.groupby((split.id + 9_999) // 10_000).mean():
        assert test_fraction == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize(
    ("labels", "folds"), [([], []), ([1], [None]), ([0, 1, 1], [0, 1, None])]
)
def test_classes_smaller_than_the_number_of_folds(frame, labels, folds):
    folds_df = sampling.assign_stratified_folds(
        frame("id long, waste_label int", enumerate(labels))
    )
    assert Counter(row["fold"] for row in folds_df.collect()) == Counter(folds)


def test_stratified_split_rejects_null_labels(frame):
    with pytest.raises(ValueError, match="null"):
        sampling.stratified_split(
            frame("id long, waste_label int", [(1, 0), (2, None)])
        )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(frame):
    rows = [(i // 2, i // 2 % 2) for i in range(400)]
    df = frame("id long, waste_label int", rows)
    shuffled_df = frame("id long, waste_label int", rows[::-1]).repartition(7)

    assert to_sorted_rows(sampling.assign_stratified_folds(df)) == to_sorted_rows(
        sampling.assign_stratified_folds(shuffled_df)
    )
    sample = to_sorted_rows(sampling.sample_rows(df, 50))
    assert sample == to_sorted_rows(sampling.sample_rows(shuffled_df, 50))
    assert sample != to_sorted_rows(sampling.sample_rows(df, 50, seed=1))


def test_sample_has_exact_size_and_is_uniform(spark):
    df = spark.range(60_000).select(greatest(col("id") - 19_999, lit(0)).alias("id"))
    id_counts = Counter(row["id"] for row in sampling.sample_rows(df).collect())

    assert id_counts.total() == 5000
    assert id_counts.pop(0) == pytest.approx(5000 / 3, abs=4 * math.sqrt(5000 * 2 / 9))
    assert set(id_counts.values()) == {1}
    assert sum(id_counts) / len(id_counts) == pytest.approx(20_000, rel=0.04)


def test_hash_collisions_do_not_oversample_rows(frame):
    # Spark's hash skips nulls, so these two rows collide.
    counts = Counter(
        to_sorted_rows(
            sampling.sample_rows(
                frame("a int, b int", [(1, None)] * 30 + [(None, 1)] * 10), 39
            )
        )
    )
    assert counts in ({(1, None): 29, (None, 1): 10}, {(1, None): 30, (None, 1): 9})


def test_stratified_sample_preserves_class_balance(spark):
    df = spark.range(1000).withColumn("waste_label", (col("id") < 305).cast("int"))
    sample = to_sorted_rows(sampling.stratified_sample(df, 101))
    assert len(set(sample)) == 101 and sum(label for _, label in sample) == 31


def test_price_sample_returns_all_rows_of_small_table(spark, awkward_dir):
    labeled = run_sql(awkward_dir, demand.BUILD_LABELED_DEMAND_SQL)
    expected = labeled.select(["id", "base_price", "checkout_price", "waste_label"])
    assert repr(to_sorted_rows(demand.price_sample(spark, awkward_dir))) == repr(
        to_sorted_rows(expected)
    )


def test_split_and_fold_queries_hold_out_the_same_rows(spark, awkward_dir):
    labels = to_sorted_rows(
        run_sql(awkward_dir, demand.BUILD_LABELED_DEMAND_SQL).select(
            ["id", "waste_label"]
        )
    )
    split = to_sorted_rows(features.stratified_split(spark, awkward_dir))
    folds = to_sorted_rows(features.stratified_folds(spark, awkward_dir))

    assert [row[:2] for row in split] == [row[:2] for row in folds] == labels
    test_rows = [row[:2] for row in split if row[2] == "test"]
    assert test_rows == [row[:2] for row in folds if row[2] is None]
    expected_sizes = sampling.compute_holdout_sizes(
        Counter(label for _, label in labels), 0.2
    )
    assert Counter(label for _, label in test_rows) == expected_sizes


@pytest.mark.parametrize("n_masks, most_grouped", [(2**19, 400), (1, 2200)])
def test_sampling_hash_assignment_groups_only_candidate_duplicates(
    spark, monkeypatch, n_masks, most_grouped
):
    df = spark.range(2200).select((col("id") % 2000).alias("id"))
    df = df.withColumn("note", when(col("id") % 3 > 0, "x"))
    number_copies = sampling._number_copies
    grouped_counts = []
    expected = number_copies(df).select(
        "id", "note", xxhash64(lit(sampling.SEED), "id", "note", "_copy")
    )

    def number_copies_spy(candidates_df):
        grouped_counts.append(candidates_df.count())
        return number_copies(candidates_df)

    monkeypatch.setattr(sampling, "_DIGESTS_PER_TASK", 500)
    monkeypatch.setattr(sampling, "_N_MASKS", n_masks)
    monkeypatch.setattr(sampling, "_number_copies", number_copies_spy)
    assert Counter(sampling.with_tickets(df).collect()) == Counter(expected.collect())
    assert 400 <= sum(grouped_counts) <= most_grouped


def test_keys_break_sampling_hash_ties_without_per_row_struct(frame, monkeypatch):
    monkeypatch.setattr(
        sampling,
        "with_tickets",
        lambda df, *_: df.withColumn("ticket", lit(7).cast("long")),
    )
    labeled_df = frame(
        "id long, waste_label int", [(key, 0) for key in (None, 1, 2, 3, 4, 5)]
    )
    folds_df = sampling.assign_stratified_folds(labeled_df, test_size=0)
    assert dict(folds_df.select("id", "fold").collect()) == {
        None: 0,
        1: 0,
        2: 1,
        3: 1,
        4: 2,
        5: 2,
    }
    assert "struct(" not in folds_df._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_detection_by_null_or_repeated_key_preserves_sampling_hashes(
    frame, monkeypatch
):
    edge_cases = [
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (2, "b"),
        (2, None),
        (2, None),
    ]
    df = frame(
        "id long, note string", [*((key, "a") for key in range(200)), *edge_cases]
    )
    expected = Counter(sampling.with_tickets(df).collect())
    monkeypatch.setattr(sampling, "_DIGESTS_PER_TASK", 100)
    assert Counter(sampling.with_tickets(df, key="id").collect()) == expected


def test_digests_are_shuffled_in_blocks_with_hot_digest_duplicates_capped(spark):
    id_col = col("id")
    digest = when(id_col < 4, lit([-(2**63), 2**63 - 1])[(id_col % 2).cast("int")])
    digest = digest.when(id_col < 5004, xxhash64(id_col % 4900)).otherwise(0)
    digests = spark.range(0, 30_000, 1, 7).select(digest.alias("digest"))
    expected = sorted(
        value for value, count in Counter(digests.collect()).items() if count > 1
    )

    blocks_df = sampling._range_partition_digests(digests, 4)
    n_blocks, n_bytes = blocks_df.agg(F.count("*"), F.sum(length("digests"))).first()
    assert n_blocks == 7 * 4 and n_bytes <= 8 * (5004 + 7 * 2)
    assert (
        sorted(sampling._find_duplicate_digests(blocks_df).collect()) == expected
        and len(expected) == 103
    )
