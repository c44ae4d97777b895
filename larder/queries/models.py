"""Queries that train, compare, tune and explain classifiers."""

from pyspark.sql import DataFrame, SparkSession

from larder.ml import explain
from larder.ml.backtest import weekly_backtest
from larder.ml.classifiers import (
    decision_tree,
    logistic_regression,
    random_forest,
    scoring_forest,
    untuned_classifiers,
)
from larder.ml.training import TrainingSet
from larder.ml.tuning import grid_search
from larder.ml.validation import Split, holdout_outcomes, scorecard
from larder.operators.features import usable_requests
from larder.operators.labels import labeled_demand
from larder.operators.metrics import confusion_matrix
from larder.plans import training
from larder.plans.search import ForestSearch
from larder.runtime.scratch import scratch_path
from larder.sources.csv_files import write_star_csv
from larder.sources.tables import STAR_TABLES, read_star, read_table, table_path


def _load_labeled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_demand(*read_star(spark, data_dir))


def _publish_tuning_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    split = Split.of(_load_labeled_demand(spark, data_dir))
    return training.publish_tuning(
        split, grid_search(split), scratch_path(spark, "tuning")
    )


def train_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end-to-end training: profile the data, compare three classifiers, tune a forest and save it with reports."""
    paths = (table_path(data_dir, name) for name in STAR_TABLES)
    return training.train_and_publish(
        spark, *paths, output=scratch_path(spark, "training")
    )


def logistic_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression baseline's predictions on the training and holdout sets."""
    folder = scratch_path(spark, "logistic-holdout")
    return training.predict_holdout(
        read_star(spark, data_dir), logistic_regression(), folder
    )


def decision_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-limited decision tree's predictions on the training and holdout sets."""
    folder = scratch_path(spark, "tree-holdout")
    return training.predict_holdout(read_star(spark, data_dir), decision_tree(), folder)


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned random forest's predictions on the training and holdout sets."""
    folder = scratch_path(spark, "forest-holdout")
    return training.predict_holdout(read_star(spark, data_dir), random_forest(), folder)


def holdout_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the three untuned classifiers on the same holdout set."""
    outcomes = holdout_outcomes(
        Split.of(_load_labeled_demand(spark, data_dir)), untuned_classifiers()
    )
    return confusion_matrix(outcomes, ["model_name"])


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 for the three untuned classifiers on the same three stratified folds."""
    split = Split.of(_load_labeled_demand(spark, data_dir))
    return training.publish_cross_validation(
        split, untuned_classifiers(), scratch_path(spark, "folds")
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each untuned classifier's holdout metrics and the mean and standard deviation of its cross-validated F1."""
    return scorecard(
        Split.of(_load_labeled_demand(spark, data_dir)), untuned_classifiers()
    )


def fit_models_from_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV, read them back with schema inference, then fit and evaluate three models."""
    folder = scratch_path(spark, "untyped-csv")
    write_star_csv(read_star(spark, data_dir), folder)
    return training.fit_from_untyped_csv(
        spark, *(f"{folder}/{name}" for name in STAR_TABLES)
    ).report


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the random forest by cross-validated F1, then refit and evaluate the best candidate."""
    return _publish_tuning_reports(spark, data_dir)["candidates"]


def tuned_forest_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned forest's holdout precision, recall, F1 and support per class, with accuracy and averages."""
    return _publish_tuning_reports(spark, data_dir)["class_report"]


def tuned_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned forest's top twenty encoded features by importance, with the forest's size and depth."""
    return _publish_tuning_reports(spark, data_dir)["importances"]


def resume_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run part of the grid search, then resume it in a new instance using only the persisted state."""
    folder = scratch_path(spark, "search")
    initial_search = ForestSearch(spark, folder)
    initial_search.start(_load_labeled_demand(spark, data_dir))
    initial_search.resume(max_fits=3)

    resumed_search = ForestSearch(spark, folder)
    resumed_search.resume()
    return resumed_search.scores()


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty encoded features by importance for a random forest fitted on the training set."""
    model = (
        Split.of(_load_labeled_demand(spark, data_dir))
        .training_set()
        .fit(scoring_forest())
    )
    return explain.feature_importance(spark, model)


def importance_by_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a random forest's feature importances by source column."""
    model = TrainingSet.of_all(_load_labeled_demand(spark, data_dir)).fit(
        scoring_forest()
    )
    return explain.importance_by_column(spark, model)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all usable demand and return its coefficients, to explain waste risk."""
    return training.publish_coefficients(
        _load_labeled_demand(spark, data_dir), scratch_path(spark, "coefficients")
    )


def explain_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's contribution to each request's log-odds under the logistic regression model."""
    model = TrainingSet.of_all(_load_labeled_demand(spark, data_dir)).fit(
        logistic_regression()
    )
    return explain.contributions(
        model,
        usable_requests(read_table(spark, data_dir, "score_requests")),
        ["request_id"],
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all usable demand and return its rules in original units, with row counts per node."""
    model = TrainingSet.of_all(
        _load_labeled_demand(spark, data_dir), standardize=False
    ).fit(decision_tree())
    return explain.tree_rules(spark, model)


def later_weeks_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest by training on the earlier weeks and evaluating on each later week."""
    return weekly_backtest(read_star(spark, data_dir), scoring_forest())
