"""Queries that replay a full table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from larder.ml.persistence import save_model
from larder.operators.request_form import RequestForm
from larder.plans.scoring import train_scoring_model
from larder.queries import shared_sql as sql
from larder.runtime.scratch import scratch_path
from larder.schemas import DEMAND_COLUMNS
from larder.sources.tables import read_dimensions, read_star, read_table
from larder.streaming.demand import (
    follow_files,
    follow_updates,
    run_weekly_waste_stream,
)
from larder.streaming.feeds import replay_table
from larder.streaming.monitoring import follow_metrics
from larder.streaming.requests import follow_scores, follow_violations


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream demand files into a typed table, deduplicated by offering ID."""
    work_dir = scratch_path(spark, "files")
    offerings = follow_files(
        replay_table(spark, data_dir, "demand_files", work_dir), work_dir
    )
    return offerings.select(*DEMAND_COLUMNS, "file_id")


STREAM_INGEST_FILES_SQL = f"""
WITH {sql.ACCEPTED_LINES}
SELECT {", ".join(DEMAND_COLUMNS)}, file_id FROM accepted_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
"""


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates, keeping the latest version of each corrected or late-arriving offering."""
    work_dir = scratch_path(spark, "updates")
    return follow_updates(
        replay_table(spark, data_dir, "demand_updates", work_dir), work_dir
    )


STREAM_MERGE_UPDATES_SQL = f"""
WITH {sql.LATEST_UPDATES}
SELECT * FROM latest_updates
JOIN (SELECT id, count(DISTINCT update_id) AS n_versions FROM demand_updates GROUP BY id) USING (id)
"""


def stream_weekly_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streaming demand using a fixed threshold and maintain weekly counts per cuisine."""
    history, meals = (
        read_table(spark, data_dir, name) for name in ("demand", "meal_info")
    )
    work_dir = scratch_path(spark, "weekly-waste")
    return run_weekly_waste_stream(
        replay_table(spark, data_dir, "demand", work_dir), history, meals, work_dir
    )


STREAM_WEEKLY_WASTE_SQL = f"""
WITH {sql.LABELED}
SELECT week, cuisine, count(*) AS n_offerings, sum(waste_label)::BIGINT AS high_waste_rows,
       sum(num_orders)::BIGINT AS total_orders
FROM (SELECT DISTINCT * FROM labeled) GROUP BY ALL
"""


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and F1 from the score log stream to monitor model degradation."""
    work_dir = scratch_path(spark, "metrics")
    return follow_metrics(
        replay_table(spark, data_dir, "score_log", work_dir), work_dir
    )


STREAM_MODEL_METRICS_SQL = f"""
WITH {sql.EVALUABLE_SCORES}
SELECT *, {sql.ACCURACY}, {sql.F1}
FROM (SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {sql.OUTCOME_COUNTS}
      FROM judged GROUP BY ALL)
"""


def stream_request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streaming requests, quarantine invalid ones and count form rule violations per day."""
    form = RequestForm.from_dimensions(*read_dimensions(spark, data_dir))
    work_dir = scratch_path(spark, "violations")
    return follow_violations(
        replay_table(spark, data_dir, "score_requests", work_dir), form, work_dir
    )


STREAM_REQUEST_VIOLATIONS_SQL = f"""
WITH {sql.VALIDATED_INPUTS}
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS request_date, column_name, count(*) AS n_requests,
       count(*) FILTER (broken) AS n_violations
FROM checked_inputs GROUP BY ALL
"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use the saved model to score each incoming request once."""
    work_dir = scratch_path(spark, "live-scores")
    save_model(
        spark, train_scoring_model(read_star(spark, data_dir)), f"{work_dir}/model"
    )
    return follow_scores(
        replay_table(spark, data_dir, "score_requests", work_dir),
        f"{work_dir}/model",
        work_dir,
    )
