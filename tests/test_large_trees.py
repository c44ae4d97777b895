"""Tests for decision trees and deep forests on packed rows, checked against Spark ML."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import col, lit

from larder.ml import forest, training
from larder.ml.classifiers import decision_tree, random_forest, untuned_classifiers
from larder.ml.prediction import get_blocks, n_votes, predict
from larder.ml.training import TrainingSet
from larder.ml.validation import Split, holdout_outcomes
from larder.operators.labels import labeled_demand
from larder.schemas import CATEGORICAL_FEATURES
from larder.sources.tables import read_star
from tests.comparison import assert_same_table


def forbid_vector_fit(monkeypatch) -> None:
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda *_: pytest.fail("The rows were fitted as vectors."),
    )


def test_deep_forest_on_packed_rows_memorizes_training_data(
    spark, learnable_dir, monkeypatch
):
    forbid_vector_fit(monkeypatch)
    train = Split.of(labeled_demand(*read_star(spark, learnable_dir))).training_set()
    model = train.fit(random_forest(max_bins=train.n_rows))
    assert sum(map(n_votes, get_blocks(model))) == 100
    result = predict(model, train.rows).toPandas()
    assert (result.prediction == result.waste_label).mean() > 0.99


def test_deep_forest_trains_on_large_dataset_without_downsampling(spark):
    inputs = {name: col("id") % 2 for name in (*CATEGORICAL_FEATURES, "waste_label")}
    inputs |= dict.fromkeys(
        ("week", "checkout_price", "base_price", "op_area"), lit(1.0)
    )
    train = TrainingSet.of_all(spark.range(500_000).withColumns(inputs))
    assert {train.n_fitted(classifier) for classifier in untuned_classifiers()} == {
        500_000
    }
    for block in get_blocks(train.fit(random_forest(2))):
        assert block.arrays["counts"][0].sum() == pytest.approx(500_000, rel=0.01)


def test_tree_and_deep_forest_share_packed_rows(spark, learnable_dir, monkeypatch):
    forbid_vector_fit(monkeypatch)
    split = Split.of(labeled_demand(*read_star(spark, learnable_dir)))
    packed_rdds = []
    packed = forest.packed
    classifiers = [decision_tree(3), random_forest(2, 13)]
    tree_outcomes, forest_outcomes = (
        holdout_outcomes(split, [classifier]) for classifier in classifiers
    )

    @contextmanager
    def spy_packed(*args, **kwargs):
        with packed(*args, **kwargs) as packs:
            packed_rdds.append(packs)
            yield packs

    monkeypatch.setattr(forest, "packed", spy_packed)
    assert_same_table(
        holdout_outcomes(split, classifiers), tree_outcomes.union(forest_outcomes)
    )
    assert [packs.is_cached for packs in packed_rdds] == [False]


def test_fit_pipelines_computes_cut_points_once_per_max_bins(
    spark, learnable_dir, monkeypatch
):
    forbid_vector_fit(monkeypatch)
    train = TrainingSet.of_all(labeled_demand(*read_star(spark, learnable_dir)))
    cut_points = forest._cut_points
    max_bins_seen = []

    def spy_cut_points(df, n_rows, preprocessing, max_bins):
        max_bins_seen.append(max_bins)
        return cut_points(df, n_rows, preprocessing, max_bins)

    monkeypatch.setattr(forest, "_cut_points", spy_cut_points)
    coarse_tree = replace(decision_tree(2, max_bins=4), name="Coarse Tree")
    models = training.fit_pipelines(
        train, [decision_tree(2), random_forest(2, 13), coarse_tree]
    )
    assert sorted(max_bins_seen) == [4, 128]
    assert max(map(len, get_blocks(models["Coarse Tree"])[0].settings["cuts"])) == 3
