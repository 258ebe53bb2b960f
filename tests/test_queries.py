"""Test each named query against its reference SQL.

On small tables, single-threaded planning dominates run time, so each class runs its queries concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickweave.plans.catalog import QUERIES, QUERY_SQL
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    collect_rows,
    run_sql,
    spark_settings,
)


@pytest.fixture(scope="class")
def results(spark, request):
    """Map each query selected in the requesting class to a future of its columns and rows."""
    data_dir = request.getfixturevalue(request.cls.folder)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.columns, collect_rows(result)

    with spark_settings(spark, request.cls.settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


class SqlComparisonBase:
    @pytest.mark.parametrize("name", QUERY_SQL)
    def test_matches_sql(self, results, request, name):
        expected_columns, expected = run_sql(
            request.getfixturevalue(self.folder), QUERY_SQL[name]
        )
        actual_columns, actual = results[name].result()
        assert actual_columns == expected_columns
        assert_same_rows(actual, expected)


class TestShopData(SqlComparisonBase):
    folder, settings = "small_dir", {}


class TestOddRows(SqlComparisonBase):
    folder, settings = "odd_dir", LARGE_INPUT_CONF


class TestEmptyTables:
    folder, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_empty_result(self, results, name):
        _, actual = results[name].result()
        assert actual == ([(0, 0, 0, 0.0)] if name == "approx_snapshot_drift" else [])
