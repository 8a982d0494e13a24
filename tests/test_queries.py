"""Compare every query with its reference SQL on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, connect_duckdb
from tickloom.registry import discover_queries
from tickloom.statements import build_statement

QUERIES = discover_queries()
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries by name. They run concurrently because small inputs leave most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        name: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
        for name, query in QUERIES.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, results, data_dir):
    result = results[name].result()
    statement = build_statement(QUERIES[name])
    if statement:
        assert_tables_equal(
            result, connect_duckdb(data_dir).sql(statement).to_arrow_table()
        )
