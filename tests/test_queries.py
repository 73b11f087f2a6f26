"""Tests that compare each query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from ledgermill.queries.catalog import QUERIES, get_query_sql
from tests.comparison import assert_same_rows, run_sql
from tests.together import submit_for_selected_tests

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
APPROXIMATE_QUERIES = [name for name in QUERIES if not get_query_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    yield from submit_for_selected_tests(request, run_query, "name", "tables")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(results, data_dirs, tables, name):
    assert_same_rows(
        results[name, tables].result(), run_sql(get_query_sql(name), data_dirs[tables])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_dir, name):
    assert run_sql(get_query_sql(name), awkward_dir).num_rows > 0


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_approximate_query_returns_no_rows_on_empty_tables(results, tables, name):
    assert results[name, tables].result().num_rows == 0
