"""Monitor models for performance degradation as their scores and outcomes are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.dates import utc_date
from larder.operators.metrics import OUTCOMES, accuracy, f1, confusion_counts
from larder.operators.score_log import is_evaluable, logged_prediction
from larder.operators.versions import sum_per_key
from larder.sources.stored import KeyedTable
from larder.streaming.runner import deduplicate_stream, run_stream

_MODEL_DATE_KEYS = ["model_name", "score_date"]


def open_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of confusion counts per model and UTC date. Accuracy and F1 are recomputed on every merge."""

    def merge(counts_df: DataFrame) -> DataFrame:
        return sum_per_key(
            counts_df.select(*_MODEL_DATE_KEYS, *OUTCOMES), _MODEL_DATE_KEYS
        ).select("*", accuracy(), f1())

    return KeyedTable(spark, f"{folder}/metrics", _MODEL_DATE_KEYS, merge)


def follow_metrics(
    log: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update and return the daily ``metrics`` for each model."""
    metrics = open_metrics_table(log.sparkSession, folder)
    score_date = utc_date(col("scored_at")).alias("score_date")
    evaluable_df = log.where(is_evaluable()).select(
        "score_id", "model_name", score_date, "actual", logged_prediction()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics.upsert(
            confusion_counts(batch_df, _MODEL_DATE_KEYS, actual="actual"), batch_id
        )

    run_stream(
        deduplicate_stream(evaluable_df, "score_id"), folder, write_batch, interval
    )
    return metrics.read()
