"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barsmith.plans.catalog import all_queries, sql_of
from tests.support import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently since each mostly blocks."""

    def compare(data_dir: str, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, sql_of(QUERIES[name])
        )

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data, name): pool.submit(compare, request.getfixturevalue(data), name)
        for data, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if sql_of(query)]
)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not sql_of(query)]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
