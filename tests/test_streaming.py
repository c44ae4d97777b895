"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from larder.operators.presentation import risk_class
from larder.operators.request_form import RequestForm
from larder.queries import requests as request_queries
from larder.queries import streams
from larder.schemas import DEMAND_COLUMNS
from larder.sources.stored import StoredTable
from larder.sources.tables import read_dimensions, read_table
from larder.streaming.demand import (
    follow_files,
    follow_updates,
    run_weekly_waste_stream,
)
from larder.streaming.feeds import replay_table, read_folder_stream
from larder.streaming.monitoring import follow_metrics
from larder.streaming.requests import follow_violations
from larder.streaming.runner import run_stream
from tests import made_up
from tests.comparison import assert_same_table, to_sorted_rows, run_sql


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a helper that runs a job over shuffled rows in two batches, with a failure and restart in between.

    The failure is injected after the first batch is written to the table ``fail_after_table``, but before
    Spark commits the batch to the checkpoint. The restart therefore replays it.
    """

    def run_with_restart(table_name, rows, job, fail_after_table):
        rows = random.Random(5).sample(rows, len(rows))
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "job")
        original_append = StoredTable.append

        def append_then_fail(table, *args):
            original_append(table, *args)
            if table.path == f"{output_dir}/{fail_after_table}":
                raise ConnectionError("crash made up for the test")

        made_up.write_table(
            input_dir / "first.parquet", table_name, rows[: len(rows) // 2]
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash made up"
        ):
            patch.setattr(StoredTable, "append", append_then_fail)
            job(read_folder_stream(spark, str(input_dir), table_name), output_dir)

        made_up.write_table(
            input_dir / "second.parquet", table_name, rows[len(rows) // 2 :]
        )
        return job(
            read_folder_stream(spark, str(input_dir), table_name), output_dir
        ), StoredTable(spark, f"{output_dir}/quarantine")

    return run_with_restart


@pytest.fixture(scope="module")
def tables():
    return made_up.make_edge_case_tables()


def test_file_stream_matches_batch_without_quarantine_duplicates(
    interrupted, tables, awkward_dir
):
    offerings_df, quarantine = interrupted(
        "demand_files", tables["demand_files"], follow_files, "quarantine"
    )
    expected = run_sql(awkward_dir, streams.STREAM_INGEST_FILES_SQL)
    assert_same_table(offerings_df.select(*DEMAND_COLUMNS, "file_id"), expected)
    line_keys = to_sorted_rows(quarantine.read().select("file_id", "line_no"))
    assert line_keys and len(line_keys) == len(set(line_keys))


def test_update_stream_matches_batch(spark, interrupted, tables, awkward_dir, tmp_path):
    offerings_df, quarantine = interrupted(
        "demand_updates", tables["demand_updates"], follow_updates, "offerings"
    )
    assert_same_table(
        offerings_df, run_sql(awkward_dir, streams.STREAM_MERGE_UPDATES_SQL)
    )
    null_id_updates = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM demand_updates WHERE id IS NULL"
    )
    assert_same_table(quarantine.read(), null_id_updates)

    for operator_id in (0, 1):
        state_df = spark.read.load(
            f"{tmp_path}/job/checkpoint", format="statestore", operatorId=operator_id
        )
        assert set(state_df.select("key.*").columns) <= {"update_id", "_salt"}


def test_weekly_waste_stream_reuses_initial_threshold_after_restart(
    spark, interrupted, tables, awkward_dir
):
    demand_df, meals_df = (
        read_table(spark, awkward_dir, name) for name in ("demand", "meal_info")
    )
    history_dfs = iter([demand_df, demand_df.where("num_orders < 0")])

    def run_job(stream_df, output_dir):
        return run_weekly_waste_stream(
            stream_df, next(history_dfs), meals_df, output_dir
        )

    weekly_waste_df, _ = interrupted(
        "demand", tables["demand"], run_job, "weekly_waste"
    )
    assert_same_table(
        weekly_waste_df, run_sql(awkward_dir, streams.STREAM_WEEKLY_WASTE_SQL)
    )


def test_model_metrics_stream_matches_batch(interrupted, tables, awkward_dir, tmp_path):
    metrics_df, _ = interrupted(
        "score_log", tables["score_log"], follow_metrics, "metrics"
    )
    assert_same_table(
        metrics_df, run_sql(awkward_dir, streams.STREAM_MODEL_METRICS_SQL)
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )


def test_request_violations_stream_matches_batch(
    spark, interrupted, tables, awkward_dir
):
    form = RequestForm.from_dimensions(*read_dimensions(spark, awkward_dir))

    def run_job(stream_df, output_dir):
        return follow_violations(stream_df, form, output_dir)

    counts_df, quarantine = interrupted(
        "score_requests", tables["score_requests"], run_job, "quarantine"
    )
    assert_same_table(
        counts_df, run_sql(awkward_dir, streams.STREAM_REQUEST_VIOLATIONS_SQL)
    )
    invalid_requests_sql = f"SELECT request_id, violations FROM ({request_queries.VALIDATE_REQUESTS_SQL}) WHERE NOT is_valid"
    assert_same_table(
        quarantine.read().select("request_id", "violations"),
        run_sql(awkward_dir, invalid_requests_sql),
    )


@pytest.mark.parametrize("n_files", [1, 5])
def test_replay_table_delivers_rows_exactly_once_in_multiple_batches(
    spark, tables, tmp_path, n_files
):
    rows = tables["score_log"]
    for file_index in range(n_files):
        made_up.write_table(
            tmp_path / "score_log.parquet" / f"{file_index}.parquet",
            "score_log",
            rows[file_index::n_files],
        )

    batch_sizes = []
    output_dir = str(tmp_path / "job")
    for _ in range(2):
        stream_df = replay_table(spark, str(tmp_path), "score_log", output_dir)
        run_stream(
            stream_df,
            output_dir,
            lambda batch_df, batch_id: batch_sizes.append(batch_df.count()),
        )
    assert len(batch_sizes) > 1 and sum(batch_sizes) == len(rows)
