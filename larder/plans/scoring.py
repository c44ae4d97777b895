"""Batch-score requests with a saved model and refresh the scores after retraining."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from larder.functions.text import format_percentage
from larder.functions.waste import predicted_class
from larder.ml.classifiers import Classifier, scoring_forest
from larder.ml.persistence import load_model, save_model
from larder.ml.prediction import predict_proba
from larder.ml.training import TrainingSet
from larder.operators.features import usable_requests
from larder.operators.joins import enrich
from larder.operators.labels import labeled_demand, median_threshold, waste_label
from larder.operators.presentation import (
    input_summary,
    probability_breakdown,
    recommend_action,
    risk_class,
)
from larder.operators.request_form import (
    RequestForm,
    prepare_requests,
    validate_requests,
)
from larder.runtime.scratch import materialize_parquet
from larder.schemas import INPUT_COLUMNS
from larder.sources.inputs import read_input
from larder.sources.stored import KeyedTable, publish_tables
from larder.sources.tables import Star


def train_scoring_model(
    star: Star, classifier: Classifier | None = None
) -> PipelineModel:
    """Fit a model on all usable demand rows. Defaults to the depth-limited random forest."""
    return TrainingSet.of_all(labeled_demand(*star)).fit(classifier or scoring_forest())


def score_requests(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output: str,
    form: RequestForm,
    input_format: str = "parquet",
) -> DataFrame:
    """Validate and score all requests with the saved model, overwriting any previous output.

    Publishes ``scores``, with one row per request and null scores for invalid requests, and
    ``invalid_requests`` with their rule violations. Attributes are used as submitted, with no dimension lookup.
    Returns the published scores.
    """
    model = load_model(spark, model_path)
    validated = validate_requests(
        read_input(spark, requests_path, "score_requests", input_format), form
    )
    invalid = validated.where(~col("is_valid")).drop("is_valid").distinct()

    deduplicated = validated.select("request_id", "is_valid", *INPUT_COLUMNS).distinct()
    masked_probabilities = {
        name: when(col("is_valid"), col(name)) for name in ("p_low", "p_high")
    }
    scores = recommend_action(
        risk_class(predict_proba(model, deduplicated).withColumns(masked_probabilities))
    )
    tables = {
        "scores": scores.select(
            "request_id", "is_valid", "p_low", "p_high", "risk_class", "advice"
        ),
        "invalid_requests": invalid,
    }
    return publish_tables(output, tables)["scores"]


def score_form_requests(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output: str,
    form: RequestForm,
    input_format: str = "parquet",
) -> DataFrame:
    """Fill missing values with the form's defaults and score the requests with the saved model.

    Every request that is usable after filling is scored, even if it violates the form's limits. Overwrites any
    previous output with ``answers`` (one row per request and class), ``actions`` (recommendations), ``summaries``
    (inputs after filling) and ``broken_limits`` (violations across all requests). Returns the published ``answers``.
    """
    model = load_model(spark, model_path)
    requests = read_input(spark, requests_path, "score_requests", input_format).select(
        "request_id", *INPUT_COLUMNS
    )
    validated = validate_requests(prepare_requests(requests.distinct(), form), form)
    scored = materialize_parquet(predict_proba(model, validated), "answered-forms")

    classified = risk_class(scored.where(col("p_high").isNotNull()))
    class_probs = probability_breakdown(
        classified, ["request_id", "n_defaulted", "risk_class"]
    )
    formatted_pct = format_percentage(col("probability")).alias("shown_pct")
    tables = {
        "answers": class_probs.select(
            "request_id",
            "class_name",
            "n_defaulted",
            "probability",
            formatted_pct,
            "risk_class",
        ),
        "actions": recommend_action(classified).select(
            "request_id", "risk_class", "advice"
        ),
        "summaries": input_summary(classified),
        "broken_limits": scored.where(~col("is_valid")).select(
            "request_id", "violations", col("p_high").isNotNull().alias("is_answered")
        ),
    }
    return publish_tables(output, tables)["answers"]


def save_and_verify(
    model: PipelineModel, model_path: str, requests: DataFrame
) -> DataFrame:
    """Save and reload a model, then score usable requests with the original (``p_high``) and copy (``p_reloaded``)."""
    spark = requests.sparkSession
    save_model(spark, model, model_path)
    reloaded_scores = predict_proba(
        load_model(spark, model_path), usable_requests(requests)
    )
    combined_scores = predict_proba(
        model, reloaded_scores.drop("p_low").withColumnRenamed("p_high", "p_reloaded")
    )
    prediction = predicted_class(col("p_reloaded")).alias("prediction")
    return combined_scores.select("request_id", "p_high", "p_reloaded", prediction)


def refresh_scores(
    star: Star, requests: DataFrame, folder: str, classifier: Classifier | None = None
) -> DataFrame:
    """Retrain on demand, overwrite the ``model`` in ``folder`` and upsert its ``scores`` by ``request_id``.

    Previously scored requests keep their previous probability and threshold alongside the new values,
    with a ``class_changed`` flag. Returns the stored table.
    """
    spark = requests.sparkSession
    threshold = median_threshold(star.demand)
    model = TrainingSet.of_all(waste_label(enrich(*star), threshold)).fit(
        classifier or scoring_forest()
    )
    save_model(spark, model, f"{folder}/model")

    table = KeyedTable.keeping_latest(
        spark, f"{folder}/scores", ["request_id"], ["revision"]
    )
    scores = predict_proba(model, usable_requests(requests))
    previous_columns = {"p_old": "p_high", "old_threshold": "new_threshold"}
    if table.exists():
        previous_scores = table.read().select(
            "request_id",
            *(col(src).alias(dst) for dst, src in previous_columns.items()),
        )
        scores = scores.join(previous_scores, "request_id", "left")
    else:
        scores = scores.withColumns(
            dict.fromkeys(previous_columns, lit(None).cast("double"))
        )

    table.upsert(
        scores.select(
            "request_id",
            "p_old",
            "p_high",
            (predicted_class(col("p_old")) != predicted_class(col("p_high"))).alias(
                "class_changed"
            ),
            "old_threshold",
            lit(threshold).cast("double").alias("new_threshold"),
            lit(table.next_version()).alias("revision"),
        )
    )
    return table.read().drop("revision")
