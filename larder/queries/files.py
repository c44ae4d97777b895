"""Queries over CSV files: demand files delivered by the centres, and exports of the three input tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.deliveries import (
    audit_files,
    header_fields,
    infer_column_types,
    parse_files,
    rejection_summary,
)
from larder.operators.joins import enrich
from larder.plans.ingest import ingest_files
from larder.queries import shared_sql as sql
from larder.runtime.scratch import scratch_path
from larder.sources.csv_files import read_star_csv, write_star_csv
from larder.sources.tables import STAR_TABLES, read_star, read_table


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's raw and normalised column names, flagging collisions after normalisation."""
    return header_fields(read_table(spark, data_dir, "demand_files"))


NORMALIZE_HEADERS_SQL = f"""
WITH {sql.FILE_FIELDS}
SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides FROM header_fields
"""


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its values, to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "demand_files"))


INFER_FILE_TYPES_SQL = f"""
WITH {sql.FILE_FIELDS},
judged_cells AS (SELECT *, CASE WHEN cell NOT IN {sql.NULL_TOKENS} THEN cell END AS value FROM cells)
SELECT file_id, field_no::INT AS field_no, raw_name,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+'))
                 AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(cell) - count(value) AS n_missing
FROM header_fields LEFT JOIN judged_cells USING (file_id, field_no)
GROUP BY file_id, field_no, raw_name
"""


def audit_demand_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delivered files for invalid headers, lines with the wrong field count and duplicate deliveries."""
    return audit_files(read_table(spark, data_dir, "demand_files"))


AUDIT_DEMAND_FILES_SQL = f"""
WITH {sql.FILE_STATUS},
sizes AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (ragged) AS n_ragged FROM body GROUP BY file_id)
SELECT file_id, coalesce(file_status.status, 'empty') AS status,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_ragged, 0) AS n_ragged,
       CASE WHEN file_status.status IS NOT NULL
            THEN nullif(min(file_id) OVER (PARTITION BY content), file_id) END AS copy_of
FROM demand_files LEFT JOIN file_status USING (file_id) LEFT JOIN sizes USING (file_id)
"""


def ingest_demand_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into one typed table, quarantining invalid files and lines."""
    return ingest_files(
        read_table(spark, data_dir, "demand_files"), scratch_path(spark, "archive")
    )


INGEST_DEMAND_FILES_SQL = (
    f"WITH {sql.ACCEPTED_LINES} SELECT * EXCLUDE (received_at) FROM accepted_lines"
)


def rejected_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that ingestion would reject per file and reason, with the first affected line number."""
    return rejection_summary(parse_files(read_table(spark, data_dir, "demand_files")))


REJECTED_LINES_BY_FILE_SQL = f"""
WITH {sql.ACCEPTED_LINES},
faults AS (
    SELECT file_id, line_no,
           'bad_' || arg_min(name, list_position([{sql.DEMAND_COLUMN_LITERALS}], name)) FILTER (NOT readable) AS bad_field,
           bool_or(name = 'id' AND value IS NULL) AS lacks_id
    FROM bound_cells GROUP BY ALL),
verdicts AS (
    SELECT file_id, line_no,
           CASE WHEN status IS DISTINCT FROM 'ok' THEN coalesce(status, 'empty')
                WHEN ragged THEN 'wrong_field_count'
                WHEN bad_field IS NOT NULL THEN bad_field
                WHEN lacks_id THEN 'missing_id' END AS reason
    FROM (SELECT file_id, 1 AS line_no FROM demand_files
          UNION SELECT file_id, line_no FROM file_lines WHERE line <> '')
    LEFT JOIN file_status USING (file_id)
    LEFT JOIN body USING (file_id, line_no) LEFT JOIN faults USING (file_id, line_no))
SELECT file_id, file_name, reason, count(*) FILTER (line_no > 1) AS n_lines, min(line_no) AS first_line_no
FROM verdicts JOIN demand_files USING (file_id) WHERE reason IS NOT NULL GROUP BY ALL
"""


def load_csv_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export demand and its dimensions as CSV, then read them back by header name and join them."""
    folder = scratch_path(spark, "csv-inputs")
    write_star_csv(read_star(spark, data_dir), folder)
    return enrich(*read_star_csv(spark, *(f"{folder}/{name}" for name in STAR_TABLES)))


_NULL_IF_MISSING = f"CASE WHEN {{name}}::VARCHAR NOT IN {sql.NULL_TOKENS} THEN {{name}} END AS {{name}}"
LOAD_CSV_INPUTS_SQL = f"""
WITH {sql.LABELED} SELECT {sql.render_for_each(sql.JOINED_COLUMNS, _NULL_IF_MISSING, ", ")} FROM joined
"""
