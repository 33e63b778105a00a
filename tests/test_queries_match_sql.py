"""Tests that each catalog query with DuckDB reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, get_query_sql_params, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently, as one query on small tables leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, statement", get_query_sql_params())
def test_query_matches_reference_sql(results, data_dir, query, statement):
    expected = run_sql(data_dir, statement)
    assert expected.num_rows > 0
    assert_same_table(results[query].result(), expected)
