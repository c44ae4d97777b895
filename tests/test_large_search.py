"""Tests for the random forest hyperparameter search on packed rows, which reuses work across candidates."""

import threading

import pytest

from larder.ml import training
from larder.ml.forest import ForestModel
from larder.ml.validation import Split
from larder.operators.labels import labeled_demand
from larder.operators.metrics import f1
from larder.sources.tables import read_star


@pytest.fixture(scope="module")
def labeled(spark, learnable_dir):
    return labeled_demand(*read_star(spark, learnable_dir))


@pytest.fixture
def depths_grown(monkeypatch) -> list[int]:
    """Treat every training set as large and record the maximum depth of each fitted forest."""
    depths, fit_trees = [], training.fit_trees

    def spy_fit_trees(df, n_rows, preprocessing, estimators):
        depths.append(estimators[0].getMaxDepth())
        return fit_trees(df, n_rows, preprocessing, estimators)

    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(training, "_concurrency", lambda df, n_rows: 1)
    monkeypatch.setattr(training, "fit_trees", spy_fit_trees)
    return depths


def test_folds_under_one_million_rows_per_core_are_fitted_concurrently(spark, labeled):
    split = Split.of(labeled)
    n_cores = spark.sparkContext.defaultParallelism
    start_barrier = threading.Barrier(3)
    for fold in split.folds:
        split.training_set(fold).n_rows = 300_000 * n_cores

    def fake_fit(fold: int) -> int:
        if n_cores > 1:
            start_barrier.wait(timeout=30)
        return fold

    assert split.run_fits(fake_fit, [(2,), (0,), (1,)]) == [2, 0, 1]
    assert training._concurrency(split.rows, 2_000_000 * n_cores) == 1
