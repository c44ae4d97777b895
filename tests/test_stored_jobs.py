"""What the batch jobs leave in storage, and what happens when they are run again."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from larder.cli import main
from larder.operators.versions import corrected_demand
from larder.plans import corrections, labeling
from larder.queries import demand as demand_queries
from larder.queries.files import REJECTED_LINES_BY_FILE_SQL
from larder.queries.updates import (
    CONSOLIDATE_DEMAND_SOURCES_SQL,
    MERGE_DEMAND_UPDATES_SQL,
    RELABEL_AFTER_UPDATES_SQL,
)
from larder.sources.stored import read_published
from larder.sources.tables import Star, read_star, read_table, table_path
from tests.comparison import assert_same_table, to_sorted_rows, run_sql


@pytest.fixture
def demand(spark, awkward_dir):
    return read_table(spark, awkward_dir, "demand")


@pytest.fixture
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "demand_updates")


def test_a_merge_that_stops_stays_readable_and_a_rerun_in_any_order_completes_it(
    spark, awkward_dir, demand, updates, tmp_path
):
    folder = str(tmp_path)
    first, second, third = corrections.split_update_batches(updates, 3)
    before_stop = corrections.merge_updates(demand, [third], folder).toArrow()

    broken = second.withColumn(
        "week", when(col("id").isNull(), col("week")).otherwise(raise_error("stop"))
    )
    with pytest.raises(SparkRuntimeException):
        corrections.merge_updates(demand, [broken], folder)
    assert_same_table(corrections.open_demand_table(spark, folder).read(), before_stop)

    merged = corrections.merge_updates(demand, [third, second, first], folder)
    assert_same_table(merged, run_sql(awkward_dir, MERGE_DEMAND_UPDATES_SQL))
    without_id = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM demand_updates WHERE id IS NULL"
    )
    assert_same_table(
        corrections.open_quarantine_table(spark, folder).read(), without_id
    )


def test_corrected_demand_equals_the_merged_table(awkward_dir, demand, updates):
    expected = run_sql(awkward_dir, MERGE_DEMAND_UPDATES_SQL).select(demand.columns)
    assert_same_table(corrected_demand(demand, updates), expected)


def test_labels_refreshed_in_steps_equal_labels_made_afresh(
    spark, awkward_dir, demand, updates, tmp_path
):
    folder = str(tmp_path)
    labeling.initialize_labels(demand, folder)
    earlier, later = corrections.split_update_batches(updates, 2)
    labeling.refresh_labels(later, folder)
    labeling.refresh_labels(earlier, folder)
    assert labeling.refresh_labels(updates, folder).isEmpty()

    merged = run_sql(awkward_dir, MERGE_DEMAND_UPDATES_SQL).to_pandas()
    threshold = merged.num_orders.median()
    assert labeling.read_threshold(spark, folder) == threshold
    stored = labeling.open_label_table(spark, folder).read().select("id", "waste_label")
    assert to_sorted_rows(stored) == sorted(
        zip(merged.id, merged.num_orders <= threshold)
    )


@pytest.mark.parametrize("failing_step", ["KeyedTable.upsert", "_announce"])
def test_a_refresh_that_stops_loses_no_change(
    awkward_dir, demand, updates, tmp_path, monkeypatch, failing_step
):
    def crash(*args):
        raise ConnectionError("crash made up for the test")

    labeling.initialize_labels(demand, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(f"{labeling.__name__}.{failing_step}", crash)
        labeling.refresh_labels(updates, str(tmp_path))
    assert_same_table(
        labeling.refresh_labels(updates, str(tmp_path)),
        run_sql(awkward_dir, RELABEL_AFTER_UPDATES_SQL),
    )


def test_consolidating_again_gives_the_same_table_with_its_threshold_and_quarantine(
    spark, awkward_dir, tmp_path
):
    tables = {
        "deliveries": "demand_files",
        "updates": "demand_updates",
        "meals": "meal_info",
        "centers": "center_info",
    }
    tables["demand"] = "demand"
    options = [
        f"--{option}={table_path(awkward_dir, name)}" for option, name in tables.items()
    ]
    for _ in range(2):
        assert main(["consolidate", f"--output={tmp_path}", *options]) == 0

    folder = str(tmp_path)
    expected = run_sql(awkward_dir, CONSOLIDATE_DEMAND_SOURCES_SQL)
    assert_same_table(read_published(spark, folder, "labeled_demand"), expected)
    assert set(expected["source"].to_pylist()) == {"demand", "file", "update"}
    assert (
        labeling.read_threshold(spark, folder)
        == expected.to_pandas().num_orders.median()
    )
    without_id = run_sql(
        awkward_dir,
        "SELECT DISTINCT *, 'missing_id' AS reason FROM demand_updates WHERE id IS NULL",
    )
    assert_same_table(read_published(spark, folder, "rejected_updates"), without_id)
    rejected = run_sql(awkward_dir, REJECTED_LINES_BY_FILE_SQL).select(
        ["file_id", "reason"]
    )
    assert_same_table(
        read_published(spark, folder, "rejected_lines")
        .select("file_id", "reason")
        .distinct(),
        rejected,
    )


def test_labelled_demand_is_stored_with_its_threshold_under_clean_names(
    spark, awkward_dir, tmp_path
):
    folder = str(tmp_path)
    star = read_star(spark, awkward_dir)
    labeling.publish_labeled_demand(star._replace(demand=star.demand.limit(3)), folder)
    untidy = Star(
        *(
            table.toDF(*(f" {c.replace('_', ' ').title()}" for c in table.columns))
            for table in star
        )
    )
    labeling.publish_labeled_demand(untidy, folder)

    expected = run_sql(awkward_dir, demand_queries.BUILD_LABELED_DEMAND_SQL)
    assert_same_table(read_published(spark, folder, "labeled_demand"), expected)
    assert (
        labeling.read_threshold(spark, folder)
        == expected.to_pandas().num_orders.median()
    )
