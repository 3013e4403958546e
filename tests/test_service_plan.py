"""Check service plan costs and optimality against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest

from kerbside.functions.times import PERIOD_HOURS
from kerbside.models import queries, service_plan
from kerbside.schemas import DIRECTIONS, PASSENGER_COUNTS, STOPS
from tests.support import START, run_sql_definition, make_dataframe, records

PERIOD_BY_HOUR = {
    hour: period for period, hours in PERIOD_HOURS.items() for hour in hours
}


def assert_optimal_plan(
    plan: list[dict], directions: list, stops: list, counts: list
) -> None:
    """Assert that the plan is feasible, reports correct costs and minimises total cost."""
    route_by_direction = {row["tag"]: row["route_tag"] for row in directions}
    positions = {
        s["stop_key"]: (s["direction_tag"], s["stop_along_direction"]) for s in stops
    }
    keys_by_position = defaultdict(list)
    riders = Counter()
    gains = defaultdict(Counter)
    for key, position in positions.items():
        keys_by_position[position].append(key)
    for count in counts:
        stop_pair = count["from_stop_key"], count["to_stop_key"]
        (direction, first), (to_direction, last) = (
            positions.get(key, (None, None)) for key in stop_pair
        )
        is_complete = None not in (
            direction,
            first,
            last,
            count["hour_start"],
            count["riders"],
        )
        if (
            is_complete
            and direction == to_direction
            and first < last
            and count["riders"] > 0
        ):
            row = (
                route_by_direction.get(direction),
                PERIOD_BY_HOUR[count["hour_start"].hour],
            )
            riders[row] += count["riders"]
            gains[row].subtract(dict.fromkeys(stop_pair, 240 * count["riders"]))
            for stop_order in range(first + 1, min(last, first + 1000)):
                intermediate_keys = keys_by_position.get((direction, stop_order), ())
                gains[row].update(
                    dict.fromkeys(intermediate_keys, 20 * count["riders"])
                )

    def get_neighbours(position: tuple) -> list[tuple]:
        return [(position[0], position[1] + step) for step in (-1, 1)]

    def compute_max_gain(stop_gains: Counter) -> int:
        candidates = {
            positions[key]
            for key in +stop_gains
            if all(n in keys_by_position for n in get_neighbours(positions[key]))
        }

        @cache
        def max_gain_from(direction: str, order: int) -> int:
            if (direction, order) not in candidates:
                return 0
            gain = sum(
                max(stop_gains[key], 0) for key in keys_by_position[direction, order]
            )
            remaining_gain = (
                max_gain_from(direction, order + 2)
                if (direction, order + 1) in candidates
                else 0
            )
            return max(gain + remaining_gain, max_gain_from(direction, order + 1))

        return sum(
            max_gain_from(*first)
            for first in candidates
            if get_neighbours(first)[0] not in candidates
        )

    for row in plan:
        stop_gains, skipped = (
            gains[row["route_tag"], row["period"]],
            row["skipped_stops"],
        )
        neighbours = {
            neighbour for key in skipped for neighbour in get_neighbours(positions[key])
        }
        assert skipped == sorted(set(skipped))
        assert neighbours <= keys_by_position.keys() and not neighbours & {
            positions[key] for key in skipped
        }
        assert sum(stop_gains[key] for key in skipped) == compute_max_gain(stop_gains)
        assert row["riders"] == riders[row["route_tag"], row["period"]]
        wait_cost = row["riders"] * row["trip_s"]
        assert row["old_cost_s"] == pytest.approx(wait_cost / row["old_vehicles"])
        assert row["new_cost_s"] == pytest.approx(
            wait_cost / row["new_vehicles"] - compute_max_gain(stop_gains)
        )

    for period in {row["period"] for row in plan}:
        rows = [row for row in plan if row["period"] == period]
        allocations = [
            (row["riders"] * row["trip_s"], row["new_vehicles"]) for row in rows
        ]
        assert sum(k for _, k in allocations) == sum(
            row["old_vehicles"] for row in rows
        )
        # Wait cost is convex, so the allocation is optimal if moving one vehicle cannot reduce it.
        max_marginal_gain = max(w / k - w / (k + 1) for w, k in allocations)
        assert all(
            w / (k - 1) - w / k >= max_marginal_gain - 1e-6
            for w, k in allocations
            if k > 1
        )


@pytest.mark.parametrize("tables", ["small_sample", "odd_tables"])
def test_plan_is_optimal_and_uses_observed_service_as_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = ("directions", "stops", "passenger_counts")
    directions, *other_tables = (
        pq.read_table(f"{data_dir}/{n}.parquet").to_pylist() for n in names
    )
    plan = records(queries.improve_service_plan(spark, data_dir))
    assert_optimal_plan(plan, directions, *other_tables)

    route_by_direction = {row["tag"]: row["route_tag"] for row in directions}
    trips_by_route = defaultdict(list)
    for trip in records(run_sql_definition("trip_summaries", data_dir)):
        trips_by_route[route_by_direction.get(trip["direction_tag"])].append(trip)
    trips_by_route.pop(None, None)
    expected_keys = {
        (route, PERIOD_BY_HOUR[t["trip_id"].hour])
        for route, trips in trips_by_route.items()
        for t in trips
    }
    assert sorted((row["route_tag"], row["period"]) for row in plan) == sorted(
        expected_keys
    )
    for row in plan:
        route_trips = trips_by_route[row["route_tag"]]
        period_trips = [
            trip
            for trip in route_trips
            if PERIOD_BY_HOUR[trip["trip_id"].hour] == row["period"]
        ]
        active_counts = (
            sum(t["trip_id"] <= s["trip_id"] <= t["trip_end"] for t in route_trips)
            for s in period_trips
        )
        assert row["old_vehicles"] == max(active_counts)
        assert row["trip_s"] == pytest.approx(
            sum(t["duration_s"] for t in period_trips) / len(period_trips)
        )


def test_plan_handles_sequence_gaps_duplicate_positions_and_skewed_demand(spark):
    rng = random.Random(0)
    directions = [{"tag": f"d{n}", "route_tag": f"r{n // 2}"} for n in range(20)]
    stops, counts = [], []
    for index, direction in enumerate(row["tag"] for row in directions):
        positions = sorted(rng.choices(range(1, 13), k=22))
        keys = [f"{direction}_{n}" for n in range(len(positions))]
        stops += [
            {
                "stop_key": key,
                "direction_tag": direction,
                "stop_along_direction": position,
            }
            for key, position in zip(keys, positions)
        ]
        rides = [
            (keys[0], keys[-1], index**3),
            *((*rng.sample(keys, 2), 9) for _ in range(20)),
        ]
        counts += [
            {
                "from_stop_key": a,
                "to_stop_key": b,
                "riders": n * (index > 1),
                "hour_start": START,
            }
            for a, b, n in rides
        ]
    service = spark.createDataFrame(
        [
            (f"r{n}", period, 900.0, 12 - n)
            for n in range(10)
            for period in ("am_peak", "midday")
        ],
        "route_tag string, period string, trip_s double, old_vehicles long",
    )
    stops_df = make_dataframe(spark, STOPS, stops)
    ridership = service_plan.compute_stop_ridership(
        stops_df, make_dataframe(spark, PASSENGER_COUNTS, counts)
    )
    result = service_plan.optimise_service(
        service, make_dataframe(spark, DIRECTIONS, directions), stops_df, ridership
    )
    plan = records(result)
    assert_optimal_plan(plan, directions, stops, counts)
    assert sum(len(row["skipped_stops"]) for row in plan) > 50
