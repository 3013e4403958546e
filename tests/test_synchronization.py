"""Check timetable shifts against a brute-force calculation of transfer waits."""

import bisect
import random
from collections import defaultdict
from functools import cache

import pytest

from kerbside.models import queries
from kerbside.models.synchronization import optimise_route_shifts
from kerbside.session import GROUP_LIMIT_SETTING
from tests.support import run_sql_definition, records, collect_sorted_tuples


def assert_valid_plan(
    plan: list[tuple], schedules: dict[tuple, list[int]], max_regret: float
) -> int:
    """Validate the plan's metrics and regret bound, and return the total wait time saved."""
    shifts = {route: shift for route, shift, *_ in plan}
    schedule_pairs = defaultdict(list)
    assert sorted(route for route, *_ in plan) == sorted(
        {route for _, route in schedules}
    )
    for cluster, route in schedules:
        for other in shifts.keys() - {route}:
            if (cluster, other) in schedules:
                schedule_pairs[route, other].append(
                    (schedules[cluster, route], schedules[cluster, other])
                )

    @cache
    def sum_waits(route: str, other: str, relative_shift: int) -> int:
        total = 0
        for arrivals, departures in schedule_pairs[route, other]:
            for time in (time - 60_000 * relative_shift for time in arrivals):
                index = bisect.bisect_left(departures, time + 120_000)
                total += min(
                    [
                        1_800_000,
                        *(
                            departure - time
                            for departure in departures[index : index + 1]
                        ),
                    ]
                )
        return total

    saving = regret = 0
    for route, shift, transfers, old_wait, new_wait in plan:
        other_shifts = {
            other: shifts[other]
            for from_route, other in schedule_pairs
            if from_route == route
        }
        assert transfers == sum(
            len(t) for other in other_shifts for t, _ in schedule_pairs[route, other]
        )
        assert old_wait == sum(sum_waits(route, other, 0) for other in other_shifts)
        assert new_wait == sum(
            sum_waits(route, other, offset - shift)
            for other, offset in other_shifts.items()
        )
        assert abs(shift) <= (10 if other_shifts else 0)
        costs = {
            s: sum(
                sum_waits(route, o, offset - s) + sum_waits(o, route, s - offset)
                for o, offset in other_shifts.items()
            )
            for s in range(-10, 11)
        }
        saving = saving + old_wait - new_wait
        regret = regret + costs[shift] - min(costs.values())
    assert regret <= max_regret * saving
    return saving


@pytest.mark.parametrize("tables", ["sample", "odd_tables"])
def test_waits_match_reference_and_regret_is_bounded(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters = dict(
        collect_sorted_tuples(
            run_sql_definition("stop_clusters", data_dir), "stop_tag", "cluster_id"
        )
    )
    schedules = defaultdict(set)
    for cell in records(run_sql_definition("current_cells", data_dir)):
        if cell["service_class"] == "wkd" and cell["stop_tag"] in clusters:
            schedules[clusters[cell["stop_tag"]], cell["route_tag"]].add(
                cell["epoch_time"]
            )
    plan = collect_sorted_tuples(queries.synchronize_transfers(spark, data_dir))
    assert_valid_plan(
        plan, {key: sorted(times) for key, times in schedules.items()}, 0.05
    )


def test_hub_spanning_multiple_blocks_converges_deterministically(spark, set_conf):
    set_conf(GROUP_LIMIT_SETTING, 1000)
    rng = random.Random(0)
    schedules = {("far", "alone"): [0]} | {
        ("hub", f"r{n}"): list(range(60_000 * rng.randrange(30), 14_400_000, 1_800_000))
        for n in range(8)
    }
    rows = [(*key, times) for key, times in schedules.items()]
    df = spark.createDataFrame(
        rows, "cluster_id string, route_tag string, times array<int>"
    )
    plan = collect_sorted_tuples(optimise_route_shifts(df, max_regret=0))
    assert assert_valid_plan(plan, schedules, max_regret=0) > 0
    assert (
        collect_sorted_tuples(optimise_route_shifts(df.repartition(3), max_regret=0))
        == plan
    )
