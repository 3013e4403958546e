"""Test that each query matches its SQL definition or brute-force reference, if it has one."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from kerbside.catalog import get_all_queries
from kerbside.definitions import has_sql_definition
from kerbside.session import GROUP_LIMIT_SETTING
from tests import brute_force
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_tuples,
)

QUERIES = get_all_queries()
QUERIES_WITH_REFERENCE = [
    name for name in QUERIES if has_sql_definition(name) or hasattr(brute_force, name)
]

# Together, these queries cover every operator that splits a hot key or a large graph.
SPLITTING_QUERIES = [
    "haversine_distance",
    "trip_starts",
    "segment_trips",
    "trip_summaries",
    "predict_stop_times",
    "validate_stop_times",
    "stalled_vehicles",
    "peak_vehicles_per_route",
    "stop_headways",
    "network_components",
    "fewest_boardings",
]


def check(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    if has_sql_definition(name):
        assert_matches_definition(result, name, data_dir)
    elif name in QUERIES_WITH_REFERENCE:
        assert_same_rows(
            collect_sorted_tuples(result), getattr(brute_force, name)(data_dir)
        )
    else:
        result.collect()


@pytest.fixture(scope="class")
def checks(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the class's selected checks concurrently, since small Spark jobs are mostly idle."""
    selected = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, spark, name, data_dir) for name in names}
    pool.shutdown(cancel_futures=True)


class TestWithGroupsSplit:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(spark, odd_tables):
        spark.conf.set(GROUP_LIMIT_SETTING, "30")
        yield odd_tables
        spark.conf.unset(GROUP_LIMIT_SETTING)

    @pytest.mark.parametrize("name", SPLITTING_QUERIES)
    def test_query(self, checks, name):
        checks[name].result()
