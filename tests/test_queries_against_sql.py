"""Check that every query with reference SQL returns exactly the same result as that SQL.

Stage scheduling dominates the runtime on data this small, so the comparisons run concurrently, each in its own
Spark session, and each test waits for its result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.settings import LARGE_DATA_CONF
from tillhouse.catalog import all_queries, get_reference_sql
from tillhouse.session import session_defaults

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_snapshot):
    """Yield a comparison future for each selected test in this module, keyed by query name and dataset."""
    datasets = {
        "realistic": (str(data_dir / "sf0.001"), {}),
        "awkward": (awkward_snapshot, LARGE_DATA_CONF),
    }

    def run_comparison(name, data):
        snapshot_dir, conf = datasets[data]
        session = spark.newSession()
        with session_defaults(session, conf):
            assert_matches_sql(
                QUERIES[name](session, snapshot_dir),
                get_reference_sql(QUERIES[name]),
                snapshot_dir,
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["data"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
