"""Test classifiers against brute-force reference implementations and on holdout data."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, lit, spark_partition_id, when
from larder.ml.backtest import weekly_backtest
from larder.ml.classifiers import decision_tree, logistic_regression, random_forest
from larder.ml.prediction import truncate_forest, predict
from larder.ml.preprocessing import get_slots
from larder.ml.training import TrainingSet, fit_pipelines
from larder.ml.validation import Split
from larder.operators.labels import labeled_demand
from larder.queries import models
from larder.schemas import CATEGORICAL_FEATURES
from larder.sources.tables import read_star
from tests import brute_force
from tests.comparison import assert_same_table, run_queries_concurrently


@pytest.fixture(scope="module")
def rows(learnable_dir) -> pd.DataFrame:
    return brute_force.training_rows(learnable_dir)


@pytest.fixture(scope="module")
def split(spark, learnable_dir) -> Split:
    return Split.of(labeled_demand(*read_star(spark, learnable_dir)))


@pytest.fixture(scope="module")
def result_of(spark, learnable_dir):
    """Return a function that fetches a model query's result on the learnable dataset."""
    queries = (
        models.random_forest_holdout,
        models.logistic_regression_holdout,
        models.logistic_coefficients,
        models.explain_request_risk,
        models.forest_feature_importance,
        models.decision_tree_holdout,
        models.decision_tree_rules,
    )
    results = run_queries_concurrently(spark, learnable_dir, queries)
    return lambda query: results[query.__name__].result().to_pandas()


def check_holdout_and_add_features(
    result: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    """Assert the invariants shared by all holdout results and join each row to its features."""
    assert sorted(zip(result.id, result.waste_label)) == sorted(
        zip(rows.id, rows.waste_label)
    )
    assert result.is_test.sum() == (len(rows) + 4) // 5
    assert result.p_high.between(0, 1).all()
    assert (result.prediction == (result.p_high > 0.5)).all()
    assert (result.groupby("id").p_high.nunique() == 1).all()
    assert (result.prediction == result.waste_label)[result.is_test].mean() > 0.8
    return result.drop(columns="waste_label").merge(rows.drop_duplicates("id"), on="id")


def test_preprocessing_is_fitted_on_training_rows_only(split, rows):
    train = split.training_set(0)
    folds = split.rows.select("id", "fold").toPandas()
    by_id = rows.drop_duplicates("id").set_index("id")
    preprocessing = PipelineModel(train.preprocessing)
    encoded = (
        preprocessing.transform(split.rows)
        .select("id", vector_to_array("features").alias("x"))
        .toPandas()
    )

    expected = brute_force.encode(
        by_id.loc[encoded.id], by_id.loc[folds.id[folds.fold > 0]]
    )
    assert [slot.feature for slot in get_slots(preprocessing)] == list(expected.columns)
    np.testing.assert_allclose(np.stack(encoded.x), expected, atol=1e-9)


def test_logistic_probabilities_match_exact_optimum(result_of, rows):
    result = check_holdout_and_add_features(
        result_of(models.logistic_regression_holdout), rows
    )
    train = result[~result.is_test]
    weights = brute_force.logistic_optimum(
        brute_force.encode(train, train), train.waste_label
    )
    expected = brute_force.sigmoid(
        brute_force.encode(result, train).assign(intercept=1.0) @ weights
    )
    assert np.abs(result.p_high - expected).max() < 0.005


def test_logistic_coefficients_minimise_the_objective(result_of, rows):
    result = result_of(models.logistic_coefficients).set_index("feature")
    features = brute_force.encode(rows, rows)
    optimum = brute_force.logistic_optimum(features, rows.waste_label)

    assert sorted(result.index) == sorted(optimum.index)
    np.testing.assert_allclose(result.odds_ratio, np.exp(result.coefficient))
    loss = brute_force.logistic_objective(
        features, rows.waste_label, result.coefficient
    )
    assert loss == pytest.approx(
        brute_force.logistic_objective(features, rows.waste_label, optimum), rel=1e-4
    )


def test_contributions_sum_to_log_odds_of_exact_optimum(result_of, rows, learnable_dir):
    result = result_of(models.explain_request_risk)
    contributions = result.pivot(
        index="request_id", columns="column_name", values="contribution"
    )
    p_high, (intercept,) = result.groupby("request_id").p_high.max(), set(
        result.intercept
    )
    np.testing.assert_allclose(
        brute_force.sigmoid(intercept + contributions.sum(axis=1)), p_high, atol=1e-12
    )

    requests = brute_force.usable(
        brute_force.read(learnable_dir, "score_requests")
    ).drop_duplicates("request_id")
    weights = brute_force.logistic_optimum(
        brute_force.encode(rows, rows), rows.waste_label
    )
    expected = (
        brute_force.encode(requests.set_index("request_id").sort_index(), rows).assign(
            intercept=1.0
        )
        * weights
    )
    assert contributions.shape == (len(requests), 14)
    assert np.abs(p_high - brute_force.sigmoid(expected.sum(axis=1))).max() < 0.005
    np.testing.assert_allclose(
        contributions.checkout_price, expected.checkout_price, atol=0.05
    )
    assert (contributions.loc[122, list(CATEGORICAL_FEATURES)] == 0).all()


def test_tree_probability_equals_high_waste_rate_per_leaf(result_of, rows):
    result = check_holdout_and_add_features(
        result_of(models.decision_tree_holdout), rows
    )
    leaves = result[~result.is_test].groupby("p_high").waste_label.agg(["mean", "size"])
    np.testing.assert_allclose(leaves.index, leaves["mean"])
    assert leaves["size"].min() >= 10


def test_applying_tree_rules_reproduces_node_counts(result_of, rows):
    rules = sorted(result_of(models.decision_tree_rules).itertuples(index=False))
    features = brute_force.encode(rows, rows, standardize=False)

    node_masks = {1: pd.Series(True, rows.index)}
    for node_id, feature, threshold, n_rows, n_high in rules:
        mask = node_masks.pop(node_id)
        assert (n_rows, n_high) == (mask.sum(), rows.waste_label[mask].sum())
        assert n_rows >= 10
        if feature is not None:
            node_masks[2 * node_id] = mask & (features[feature] <= threshold)
            node_masks[2 * node_id + 1] = mask & (features[feature] > threshold)
    assert len(rules) > 3 and not node_masks


def test_deep_forest_generalises(result_of, rows):
    check_holdout_and_add_features(result_of(models.random_forest_holdout), rows)


def test_deep_forest_with_one_bin_per_row_memorises_training_data(split):
    train = split.training_set()
    result = train.fit_predict(
        random_forest(max_bins=train.n_rows), train.rows
    ).toPandas()
    assert (result.prediction == result.waste_label).mean() > 0.99


def test_deep_forest_fitted_on_capped_sample_scores_all_rows_without_shuffle(
    split, monkeypatch
):
    train = split.training_set()
    forest = random_forest(16, max_fit_rows=200)
    assert (train.n_fitted(forest), train.n_fitted(decision_tree())) == (
        200,
        train.n_rows,
    )
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, df):
        partition_sizes.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    predictions = train.fit_predict(forest, split.rows)
    assert {(sum(sizes), len(sizes)) for sizes in partition_sizes} == {(200, 2)}
    assert not re.search(
        "Exchange|Join", predictions._jdf.queryExecution().executedPlan().toString()
    )
    result = predictions.toPandas()
    assert len(result) == split.rows.count()
    assert (result.prediction == result.waste_label)[result.fold.isna()].mean() > 0.8


def test_forest_block_layout_is_independent_of_row_count(spark):
    def get_block_layout(n_rows: int) -> list[tuple]:
        return [
            (block().getNumTrees(), block().getSeed())
            for block in random_forest().blocks(n_rows)
        ]

    assert get_block_layout(10) == get_block_layout(10**12)


def test_category_limit_is_configurable(split):
    with pytest.raises(ValueError, match="at most 5 categories"):
        TrainingSet(split.rows, max_slots=5)


def test_blockwise_predictions_match_full_forest_and_first_block_matches_smaller_forest(
    split,
):
    train = split.training_set()
    test = split.test_rows()
    forest = random_forest(7, 4, 5, smaller_sizes=[5])
    model = train.fit(forest)
    assert_same_table(train.fit_predict(forest, test), predict(model, test))

    shuffled = TrainingSet(train.rows.repartition(5))
    assert_same_table(
        predict(truncate_forest(model, 5), test),
        predict(shuffled.fit(random_forest(5, 4, 5)), test),
    )


def test_forest_is_deterministic_when_cached_partitions_are_lost_during_training(
    spark, split
):
    train = split.training_set()
    forest = random_forest(5, 6)
    baseline_model = train.fit(forest)

    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(train.fit, forest)
        while not wait([fit_future], timeout=0.2).done:
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
    assert_same_table(
        predict(fit_future.result(), split.test_rows()),
        predict(baseline_model, split.test_rows()),
    )


def test_training_handles_single_class_and_all_null_categories(split):
    null_categories = {
        name: when(lit(False), col(name)) for name in CATEGORICAL_FEATURES
    }
    train = TrainingSet(
        split.rows.where("waste_label = 0").withColumns(null_categories)
    )
    fitted = fit_pipelines(
        train, [logistic_regression(), decision_tree(), random_forest(3, 3)]
    )
    for model in fitted.values():
        assert predict(model, split.test_rows()).select(
            "p_high"
        ).distinct().collect() == [(0.0,)]


def test_training_without_usable_rows_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable rows"):
        models.decision_tree_rules(spark, empty_dir)


def test_prices_have_highest_forest_feature_importance(result_of, rows):
    top_features = result_of(models.forest_feature_importance)
    assert list(top_features.place) == list(range(1, 21))
    assert (
        top_features.importance.is_monotonic_decreasing
        and top_features.importance.sum() <= 1
    )
    assert top_features.feature.is_unique and set(top_features.feature) <= set(
        brute_force.encode(rows, rows).columns
    )
    assert set(top_features.feature[:2]) == {"checkout_price", "base_price"}


def test_backtest_does_not_leak_future_weeks_into_training(spark, learnable_dir):
    star = read_star(spark, learnable_dir)
    forest = random_forest(10, 5, 5)
    baseline = weekly_backtest(star, forest).toPandas().set_index("week").sort_index()

    demand = brute_force.read(learnable_dir, "demand")
    labeled = brute_force.training_rows(
        learnable_dir, demand.num_orders[demand.week <= 116].median()
    )
    expected = (
        labeled[labeled.week > 116].groupby("week").waste_label.agg(["size", "sum"])
    )
    assert list(baseline.index) == list(expected.index)
    assert (
        baseline[["n_rows", "n_high"]].to_numpy().tolist()
        == expected.to_numpy().tolist()
    )
    assert (baseline.tp + baseline.tn).sum() > 0.75 * baseline.n_rows.sum()

    zeroed_orders = when(col("week") > 116, 0).otherwise(col("num_orders"))
    altered = weekly_backtest(
        star._replace(demand=star.demand.withColumn("num_orders", zeroed_orders)),
        forest,
    )
    altered = altered.toPandas().set_index("week").sort_index()
    assert (altered.tp + altered.fp).equals(baseline.tp + baseline.fp)
