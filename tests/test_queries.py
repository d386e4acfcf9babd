"""Run the catalog queries on the sample feed, an edge-case feed and an empty feed.

Queries with a SQL equivalent are compared with DuckDB's result. The rest are only smoke-tested here;
their own test modules validate them against brute-force implementations or holdout data.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.catalog import QUERIES
from tests.compare import assert_same_table, run_sql
from tests.feeds import make_edge_case_feed, write_feed
from tests.statements import ORDERED_QUERIES, SQL_STATEMENTS

CASES = [("sample", name) for name in SQL_STATEMENTS]
CASES += [(feed, name) for feed in ("odd", "empty") for name in QUERIES]


@pytest.fixture(scope="module")
def feeds(data_root, tmp_path_factory):
    return {
        "sample": f"{data_root}/sf0.01",
        "odd": write_feed(tmp_path_factory.mktemp("odd"), **make_edge_case_feed()),
        "empty": write_feed(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, feeds):
    """Futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(feed, name):
        return QUERIES[name](spark, feeds[feed]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["feed"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("feed", "name"), CASES)
def test_query(feeds, results, feed, name):
    actual = results[feed, name].result()
    assert feed != "sample" or actual.num_rows > 0
    if name in SQL_STATEMENTS:
        assert_same_table(
            actual,
            run_sql(SQL_STATEMENTS[name], feeds[feed]),
            ordered=name in ORDERED_QUERIES,
        )
