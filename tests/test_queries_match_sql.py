"""Check that every query with reference SQL returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobtide.plans.publishing import NoDataError
from jobtide.queries import catalog
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.get_query_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a dict mapping each query name to a future of its (columns, rows).

    Queries run concurrently because each is too small to saturate the cores on its own.
    """

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, query) for name, query in QUERIES_WITH_SQL.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, empty_dir, name):
    if name == "dashboard_refresh" and data_dir == empty_dir:
        assert isinstance(results[name].exception(), NoDataError)
        return
    columns, rows = results[name].result()
    expected = run_sql(data_dir, catalog.get_query_sql(QUERIES_WITH_SQL[name]))
    if data_dir != empty_dir:
        assert columns == list(expected[0])
    assert_same_rows(columns, rows, expected)
