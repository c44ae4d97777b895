"""Test CSV and Parquet reads and atomic table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import collect_list, lit, raise_error, spark_partition_id

from larder.runtime.scratch import ensure_checkpoint_dir
from larder.runtime.small_data import collect_bounded
from larder.schemas import SCHEMAS
from larder.sources import csv_files, filesystem
from larder.sources.csv_files import read_csv
from larder.sources.stored import (
    KeyedTable,
    StoredTable,
    publish_tables,
    read_published,
)
from tests.comparison import to_sorted_rows
from tests.made_up import HEADER

MEAL_SCHEMA = SCHEMAS["meal_info"]


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        'meal_id,category,cuisine\n1,"Pies, ""hot""\nor cold",NA\n'
    )
    (tmp_path / "b.csv").write_text(
        "Cuisine,Note, Meal ID ,Category\r\n Coastal ,x, 2.0 ,\r\n", "utf-8-sig"
    )
    assert to_sorted_rows(read_csv(spark, str(tmp_path), MEAL_SCHEMA)) == [
        (1, 'Pies, "hot"\nor cold', None),
        (2, None, " Coastal "),
    ]


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "areas.csv").write_text(
        "Center ID,Op Area,Type,No. 1\n10,2,A,NA\nNA,3.5,7,\n"
    )
    df = read_csv(spark, str(tmp_path / "areas.csv"))
    assert df.dtypes == [
        ("center_id", "bigint"),
        ("op_area", "double"),
        ("type", "string"),
        ("no._1", "double"),
    ]
    assert to_sorted_rows(df) == [(None, 3.5, "7", None), (10, 2.0, "A", None)]


def test_missing_or_invalid_csv_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv(spark, str(tmp_path / "absent"), MEAL_SCHEMA)

    (tmp_path / "short.csv").write_text("meal_id,category\n1,Pies\n")
    with pytest.raises(ValueError, match="lacks the columns cuisine"):
        read_csv(spark, str(tmp_path / "short.csv"), MEAL_SCHEMA)

    (tmp_path / "typo.csv").write_text("meal_id,category,cuisine\none,Pies,Coastal\n")
    with pytest.raises(
        SparkRuntimeException, match="meal_id should be bigint, but is: one"
    ):
        read_csv(spark, str(tmp_path / "typo.csv"), MEAL_SCHEMA).collect()


@pytest.mark.parametrize("schema", [SCHEMAS["demand"], None])
@pytest.mark.parametrize("line", ["2,1,55,1885,136,83,152,29,0,0,177", "2,1,55"])
def test_malformed_row_raises_with_file_name_despite_column_pruning(
    spark, tmp_path, schema, line
):
    # The decimal commas and the truncated line are synthetic test data.
    (tmp_path / "ragged.csv").write_text(
        f"{HEADER}\n1,1,55,1885,136.83,152.29,0,0,177\n{line}\n"
    )
    with pytest.raises(Exception, match=r"(?s)ragged\.csv.*MALFORMED"):
        read_csv(spark, str(tmp_path), schema).select("id").collect()


def test_header_detection_takes_one_line_per_file(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"{i}.csv").write_text("\n" * (i % 2) + "meal_id\n" + "1\n" * 5000)
    assert (
        csv_files._aggregate_first_lines(spark, str(tmp_path), collect_list("value"))
        == ["meal_id"] * 12
    )


def test_large_csv_with_strings_is_splittable_when_multiline_is_disabled(
    spark, tmp_path
):
    (tmp_path / "meals.csv").write_text(
        "meal_id,category,cuisine\n" + f'1,"{"Pies, " * 200}",Coastal\n' * 8000
    )
    df = read_csv(spark, str(tmp_path), MEAL_SCHEMA, line_breaks=False)
    partition_sizes = [
        row["count"]
        for row in df.groupBy(spark_partition_id(), "cuisine").count().collect()
    ]
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 8000


def inject_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.where(raise_error(lit("stopped halfway")).isNull())


def test_published_tables_are_replaced_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    publish_tables(output_dir, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(SparkRuntimeException):
        publish_tables(
            output_dir, {"a": spark.range(2), "b": inject_failure(spark.range(2))}
        )
    assert read_published(spark, output_dir, "a").count() == 1

    publish_tables(output_dir, {"a": spark.range(3), "b": spark.range(3)})
    assert [read_published(spark, output_dir, name).count() for name in "ab"] == [3, 3]


def test_append_is_idempotent_per_version_and_unrelated_files_are_preserved(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.append(spark.range(1), version=0)
    with pytest.raises(SparkRuntimeException):
        table.append(inject_failure(spark.range(1, 2)), version=1)
    for version in (0, 1, 1):
        table.append(spark.range(1, 2), version)
    assert to_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]

    table.replace(spark.range(5, 6))
    assert to_sorted_rows(table.read()) == [(5,)]
    assert len(table.unused_paths()) == 3
    assert (tmp_path / "notes.txt").exists()


def test_writer_lists_table_directory_only_once(spark, tmp_path, monkeypatch):
    list_calls, list_names = [], filesystem.list_names
    monkeypatch.setattr(
        filesystem,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    table = StoredTable(spark, str(tmp_path), max_parts=2)
    for version in range(6):
        table.append(spark.range(version, version + 1), version)
    assert len(list_calls) == 1
    assert to_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == list(
        zip(range(6))
    )


def test_totals_survive_compaction_and_replayed_versions(spark, frame, tmp_path):
    table = KeyedTable.adding_up(spark, str(tmp_path), ["key"])
    table.max_parts = 2
    for version in (0, 1, 2, 2, 3, 1, 4):
        table.upsert(
            frame(
                "key string, n long", [(None, 1), (None, 1), (f"only {version}", None)]
            ),
            version,
        )
        assert len(table.live_parts()) <= 2

    expected = [(None, 10), *((f"only {version}", None) for version in range(5))]
    assert to_sorted_rows(table.read()) == expected
    table.compact()
    (part,) = table.live_parts()
    assert to_sorted_rows(spark.read.parquet(part.path)) == expected


def test_small_upsert_does_not_rewrite_or_shuffle_large_table(spark, frame, tmp_path):
    table = KeyedTable.keeping_latest(spark, str(tmp_path), ["id"], ["revision"])
    table.replace(spark.range(20_000).withColumn("revision", lit(1)))
    (base_part,) = table.live_parts()
    table.upsert(frame("id long, revision int", [(0, 0), (1, 2), (1, 3), (-1, 0)]))

    assert table.live_parts()[0] == base_part
    merged_df = table.read()
    assert "LeftAnti" in merged_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_rows(merged_df) == [
        (-1, 0),
        (0, 1),
        (1, 3),
        *((i, 1) for i in range(2, 20_000)),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def make_session_without_checkpoints(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_checkpoint_dir_uses_shared_storage_without_local_fallback_on_cluster():
    session, checkpoint_dirs = make_session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert [ensure_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///scratch"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session_without_checkpoints("yarn", {})[0])
    assert Path(
        ensure_checkpoint_dir(make_session_without_checkpoints("local[2]", {})[0])
    ).is_dir()
