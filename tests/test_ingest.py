"""Tests for file ingestion: quarantine, idempotent reruns, directory handling and large files."""

import random
import shutil

from pyspark.sql.functions import lit

from larder.operators import deliveries
from larder.plans.ingest import DemandArchive, ingest_files
from larder.queries import files as file_queries
from larder.sources.csv_files import read_delivered_files
from larder.sources.tables import read_table
from tests.comparison import (
    assert_same_table,
    to_sorted_rows,
    run_queries_concurrently,
    run_sql,
)
from tests.made_up import BOM, HEADER, as_csv, at, write_tables


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    # The corruption in these files is synthetic.
    inbox = tmp_path / "inbox"
    (inbox / "week 1").mkdir(parents=True)
    lines = [
        HEADER,
        "1,2,3,4,5,6,0,0,9",
        "",
        "2,2,3",
        "3,2,3,4,five,6,0,0,9",
        "NA,2,3,4,5,6,0,0,9",
    ]
    (inbox / "week 1" / "mixed.csv").write_text(BOM + "\r\n".join(lines), "utf-8")
    (inbox / "partial.csv").write_bytes(b"id,week\n7,\xff\n")
    (inbox / "notes.txt").write_text("not a delivery")

    archive = DemandArchive(spark, str(tmp_path / "archive"))
    archive.load(read_delivered_files(spark, str(inbox)))

    assert to_sorted_rows(archive.offerings()) == [(1, 2, 3, 4, 5.0, 6.0, 0, 0, 9)]
    assert to_sorted_rows(
        archive.quarantined().select("line_no", "reason", "text")
    ) == [
        (1, "missing_columns", "id,week"),
        (2, "missing_columns", "7,\N{REPLACEMENT CHARACTER}"),
        (4, "wrong_field_count", lines[3]),
        (5, "bad_checkout_price", lines[4]),
        (6, "missing_id", lines[5]),
    ]


def test_only_new_or_changed_files_add_rows(spark, tmp_path):
    inbox = tmp_path / "inbox"
    archive_dir = str(tmp_path / "archive")
    inbox.mkdir()

    def run_ingest() -> list[int]:
        accepted_df = ingest_files(read_delivered_files(spark, str(inbox)), archive_dir)
        return sorted(row["num_orders"] for row in accepted_df.collect())

    (inbox / "a.csv").write_text(f"{HEADER}\n1,2,3,4,5,6,0,0,9\n")
    (inbox / "refused.csv").write_text("id;week\n")
    assert run_ingest() == run_ingest() == [9]

    (inbox / "a.csv").write_text(f"{HEADER}\n1,2,3,4,5,6,0,0,11\n")
    assert run_ingest() == [9, 11]
    archive = DemandArchive(spark, archive_dir)
    assert [row["num_orders"] for row in archive.offerings().collect()] == [11]
    assert archive.quarantined().count() == 1


def test_files_are_identified_by_name_and_content_not_source_path_or_id_alone(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox_copy = tmp_path / "other place" / "in+box"
    archive_dir = str(tmp_path / "archive")
    (inbox / "week 1").mkdir(parents=True)
    (inbox / "week 1" / "a.csv").write_text(f"{HEADER}\n1,2,3,4,5,6,0,0,9\n")
    shutil.copytree(inbox, inbox_copy)
    for source_path in (inbox, inbox_copy, f"file://{inbox}/"):
        files_df = read_delivered_files(spark, str(source_path))
        assert files_df.first().file_name == "week 1/a.csv"
        assert ingest_files(files_df, archive_dir).count() == 1

    (inbox_copy / "week 1" / "a.csv").write_text(f"{HEADER}\n1,2,3,4,5,6,0,0,11\n")
    colliding_df = read_delivered_files(spark, str(inbox_copy)).withColumn(
        "file_id", lit(files_df.first().file_id)
    )
    assert ingest_files(colliding_df, archive_dir).count() == 2


def test_splitting_files_into_blocks_preserves_results(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 150)
    monkeypatch.setattr(deliveries, "LINES_PER_BLOCK", 2)
    files_df = read_table(spark, awkward_dir, "demand_files")

    accepted_df = deliveries.accepted_lines(deliveries.parse_files(files_df)).drop(
        "received_at"
    )
    assert_same_table(
        accepted_df, run_sql(awkward_dir, file_queries.INGEST_DEMAND_FILES_SQL)
    )
    assert_same_table(
        deliveries.infer_column_types(files_df),
        run_sql(awkward_dir, file_queries.INFER_FILE_TYPES_SQL),
    )


def test_file_queries_match_reference_sql_on_fuzzed_files(spark, tmp_path):
    # The corruption is synthetic: noise is inserted at random positions or overwrites existing characters.
    rng = random.Random(2)
    noise = [
        *' \t,\r\n-.0"#\0',
        "",
        "\r\n",
        " , ",
        "NA",
        BOM,
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]
    files = []
    for file_id in range(600):
        content = as_csv(
            [(rng.randrange(50), 2, 10, 1000, 9.5, None, 0, 1, 7) for _ in range(5)]
        )
        for _ in range(rng.randrange(6)):
            offset = rng.choice(
                [0, len(HEADER), len(content), *rng.sample(range(len(content)), 9)]
            )
            content = (
                content[:offset]
                + rng.choice(noise)
                + content[offset + rng.randrange(2) :]
            )
        files.append((file_id, "damaged.csv", at(rng.randrange(3)), content))
    data_dir = write_tables(tmp_path, {"demand_files": files})

    sql_by_query = {
        file_queries.normalize_headers: file_queries.NORMALIZE_HEADERS_SQL,
        file_queries.infer_file_types: file_queries.INFER_FILE_TYPES_SQL,
        file_queries.audit_demand_files: file_queries.AUDIT_DEMAND_FILES_SQL,
        file_queries.ingest_demand_files: file_queries.INGEST_DEMAND_FILES_SQL,
        file_queries.rejected_lines_by_file: file_queries.REJECTED_LINES_BY_FILE_SQL,
    }
    futures = run_queries_concurrently(spark, data_dir, sql_by_query)
    for query, sql in sql_by_query.items():
        assert_same_table(futures[query.__name__].result(), run_sql(data_dir, sql))
