"""Queries that train a random forest and use it for scoring."""

from pyspark.sql import DataFrame, SparkSession

from larder.ml.persistence import save_model
from larder.ml.scenarios import compare_scenarios, planning_grid
from larder.operators.request_form import RequestForm
from larder.operators.versions import corrected_demand
from larder.plans.end_to_end import files_to_scores
from larder.plans.scoring import (
    score_form_requests,
    refresh_scores,
    save_and_verify,
    score_requests,
    train_scoring_model,
)
from larder.runtime.scratch import scratch_path, materialize_parquet
from larder.sources.tables import read_dimensions, read_star, read_table, table_path


def score_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then validate, score and recommend an action for each request."""
    star = read_star(spark, data_dir)
    work_dir = scratch_path(spark, "scoring")
    save_model(spark, train_scoring_model(star), f"{work_dir}/model")
    form = RequestForm.from_dimensions(star.meals, star.centers)
    requests_path = table_path(data_dir, "score_requests")
    return score_requests(
        spark, f"{work_dir}/model", requests_path, f"{work_dir}/scored", form
    )


def answer_request_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, fill missing inputs, and return each request's risk class and percentages."""
    star = read_star(spark, data_dir)
    work_dir = scratch_path(spark, "answers")
    save_model(spark, train_scoring_model(star), f"{work_dir}/model")
    form = RequestForm.from_dimensions(star.meals, star.centers)
    return score_form_requests(
        spark,
        f"{work_dir}/model",
        table_path(data_dir, "score_requests"),
        f"{work_dir}/answered",
        form,
    )


def files_to_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline that ingests raw demand files, tunes a random forest and scores each request."""
    return files_to_scores(
        read_table(spark, data_dir, "demand_files"),
        *read_dimensions(spark, data_dir),
        requests_path=table_path(data_dir, "score_requests"),
        folder=scratch_path(spark, "files-to-scores"),
    )


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each usable request with a random forest before and after a save/load round trip."""
    model = train_scoring_model(read_star(spark, data_dir))
    return save_and_verify(
        model,
        scratch_path(spark, "model"),
        read_table(spark, data_dir, "score_requests"),
    )


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model and its scores, retrain on corrected demand, rescore, and report which predicted classes change."""
    star = read_star(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    work_dir = scratch_path(spark, "retraining")
    refresh_scores(star, requests, work_dir)
    corrected = corrected_demand(
        star.demand, read_table(spark, data_dir, "demand_updates")
    )
    return refresh_scores(
        star._replace(demand=materialize_parquet(corrected, "corrected-demand")),
        requests,
        work_dir,
    )


def score_all_meal_center_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stock planning grid by scoring every meal-centre pair for the latest week at its typical price."""
    star = read_star(spark, data_dir)
    return planning_grid(train_scoring_model(star), *star)


def promotion_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each request under discount and promotion scenarios to find which lowers its risk most."""
    model = train_scoring_model(read_star(spark, data_dir))
    return compare_scenarios(model, read_table(spark, data_dir, "score_requests"))
