"""Streaming jobs for scoring requests. Each returns its output table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.functions.dates import utc_date
from larder.ml.persistence import load_model
from larder.ml.prediction import predict_proba
from larder.operators.features import flag_usable
from larder.operators.presentation import risk_class
from larder.operators.request_form import (
    RequestForm,
    validate_requests,
    count_violations,
)
from larder.sources.stored import KeyedTable, StoredTable
from larder.streaming.runner import deduplicate_stream, run_stream


def follow_scores(
    requests: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> DataFrame:
    """Append each usable request's risk score to ``scores`` exactly once; append the rest to ``quarantine``."""
    spark = requests.sparkSession
    model = load_model(spark, model_path)
    scores = StoredTable(spark, f"{folder}/scores")
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_usable(batch_df)
        quarantine.append(
            flagged_df.where(~col("is_usable")).select(*batch_df.columns), batch_id
        )
        scored_df = risk_class(predict_proba(model, flagged_df.where("is_usable")))
        scores.append(
            scored_df.select("request_id", "submitted_at", "p_high", "risk_class"),
            batch_id,
        )

    run_stream(
        deduplicate_stream(requests, "request_id"), folder, write_batch, interval
    )
    return scores.read()


def follow_violations(
    requests: DataFrame, form: RequestForm, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain counts of validation failures per UTC date and input column in ``violations``.

    Invalid requests are appended to ``quarantine`` along with the rules they violate.
    """
    spark = requests.sparkSession
    violation_counts = KeyedTable.adding_up(
        spark, f"{folder}/violations", ["request_date", "column_name"]
    )
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            validate_requests(batch_df, form).where(~col("is_valid")).drop("is_valid"),
            batch_id,
        )
        dated_df = batch_df.withColumn("request_date", utc_date(col("submitted_at")))
        violation_counts.upsert(
            count_violations(dated_df, form, ["request_date"]), batch_id
        )

    run_stream(
        deduplicate_stream(requests, "request_id"), folder, write_batch, interval
    )
    return violation_counts.read()
