"""Compare every query that has an exact expected result with its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, connect_duckdb
from tillhouse.registry import all_queries
from tillhouse.statements import duckdb_statement, has_statement

QUERIES = all_queries()


@pytest.fixture(scope="module")
def extracts(data_root, odd_extract):
    return {"odd": odd_extract, "sf0.001": f"{data_root}/sf0.001"}


@pytest.fixture(scope="module")
def results(spark, extracts, request):
    """Yield a future per selected case, run concurrently as each query has many short actions."""

    def run_query(name, extract):
        return QUERIES[name](spark, extracts[extract]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(case["name"], case["extract"]) for case in selected]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_duckdb_reference(results, extracts, name, extract):
    expected = (
        connect_duckdb(extracts[extract]).sql(duckdb_statement(name)).to_arrow_table()
    )
    assert_same_table(results[name, extract].result(), expected)
