"""Check that every query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gapwatch.catalogue import discover_queries, get_reference_sql
from gapwatch.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from gapwatch.sources.scratch import scratch_scope
from tests.awkward_data import write_edge_case_dataset
from tests.helpers import assert_matches_sql, configured

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
SCENARIOS = {
    "sample data": ("data_dir", {}),
    "awkward data": ("awkward_dir", {}),
    "groups and lookups count as huge": (
        "awkward_dir",
        {MAX_GROUP_ROWS: 6, MAX_BROADCAST_ROWS: 2},
    ),
    "empty tables": ("empty_dir", {}),
}


def run_queries_concurrently(spark, data_dir: str, query_names) -> dict:
    """Run queries in a thread pool and return their completed futures, keyed by query name.

    Small queries spend most of their time waiting, so they benefit from running concurrently.
    """

    def run_query(name: str):
        with scratch_scope(spark):
            return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module", params=SCENARIOS)
def situation(request, spark):
    dataset_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(dataset_fixture)
    with configured(spark, settings):
        return data_dir, run_queries_concurrently(spark, data_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_extreme_numbers(spark, tmp_path_factory):
    data_dir = write_edge_case_dataset(
        tmp_path_factory.mktemp("extreme"), with_extremes=True
    )
    return run_queries_concurrently(spark, data_dir, QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(situation, name):
    data_dir, futures = situation
    assert_matches_sql(
        futures[name].result(), data_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_extreme_values(on_extreme_numbers, name):
    assert on_extreme_numbers[name].result().num_rows > 0
