"""Check that every query with a DuckDB reference statement returns exactly the same result."""

from pathlib import Path

import pytest

import feedloom.queries
from feedloom.queries.directory import get_all_queries
from tests.ahead import running
from tests.compare import assert_tables_equal, run_reference_query

QUERIES_WITH_SQL = [
    name
    for name in get_all_queries()
    if any(Path(feedloom.queries.__file__).parent.glob(f"*/{name}.sql"))
]


@pytest.fixture(scope="module")
def results(request, spark, each_dir):
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    with running(
        spark, [test.callspec.params["name"] for test in selected_tests], each_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, each_dir, name):
    assert_tables_equal(results[name].result(), run_reference_query(each_dir, name))
