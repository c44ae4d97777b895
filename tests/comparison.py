"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession,
    data_dir: str,
    queries: Iterable[Callable[[SparkSession, str], DataFrame]],
) -> dict[str, Future]:
    """Return a future of each query's Arrow table, by name. Tiny queries are latency-bound, so concurrency helps."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query.__name__: pool.submit(
                lambda run=query: run(spark, data_dir).toArrow()
            )
            for query in queries
        }


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
