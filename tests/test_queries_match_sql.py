"""Test that every query with a reference SQL statement matches DuckDB's result."""

import sys

import pytest

from larder.cli import get_named_queries
from tests.comparison import assert_same_table, run_queries_concurrently, run_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries_concurrently(
        spark, data_dir, (QUERIES[name] for name in STATEMENTS)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(results[name].result(), run_sql(data_dir, STATEMENTS[name]))
