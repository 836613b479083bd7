"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywave.catalog import all_queries
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    configured,
    discover_queries_with_sql,
)

QUERIES = discover_queries_with_sql()

SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", LARGE_DATA_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run the selected comparisons for one scenario concurrently, since a single one leaves most cores idle."""
    dir_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(dir_fixture)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name: str) -> None:
        query, sql = QUERIES[name]
        rows = assert_matches_sql(query(spark, data_dir), data_dir, sql)
        assert rows or request.param == "empty", "two empty results prove nothing"

    with configured(spark, settings):
        pool = ThreadPoolExecutor(max_workers=7)
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(all_queries().keys() - QUERIES.keys()))
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    expected_count = name == "smoothed_usage_effects"
    assert all_queries()[name](spark, empty_dir).count() == expected_count
