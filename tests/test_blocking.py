"""Test vehicle blocks against a reference bipartite matching over all pairs of trips."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.operators.chains import find_chain_roots
from kerbside.operators.graph.matching import UNMATCHED, maximum_matching
from kerbside.service import queries
from tests.brute_force import metres
from tests.support import at, run_sql_definition, records, collect_sorted_tuples

PLACE = "struct<lat: double, lon: double>"
TIMES = "trip_id timestamp, trip_end timestamp"
TRIP = f"vehicle_id string, {TIMES}, origin {PLACE}, destination {PLACE}"


def make_trip(
    vehicle_id: str,
    start_s: float,
    end_s: float,
    origin: tuple | None,
    destination=None,
) -> dict:
    endpoints = {"origin": origin, "destination": destination or origin}
    endpoint_structs = {
        name: coords and dict(zip(("lat", "lon"), coords))
        for name, coords in endpoints.items()
    }
    return {
        "vehicle_id": vehicle_id,
        "trip_id": at(start_s),
        "trip_end": at(end_s),
    } | endpoint_structs


def table(spark, trips: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(trips), TRIP)


def load_trips(data_dir: str) -> list[dict]:
    readings_by_trip = defaultdict(list)
    for row in records(run_sql_definition("trip_readings", data_dir)):
        readings_by_trip[row["vehicle_id"], row["trip_id"]].append(row)
    trips = []
    for (vehicle_id, trip_id), readings in readings_by_trip.items():
        with_coords = [r for r in readings if None not in (r["lat"], r["lon"])]
        gps_fixes = [
            r for r in with_coords if abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180
        ]
        gps_fixes.sort(
            key=lambda r: (r["read_time"], r["direction_tag"], r["lat"], r["lon"])
        )
        trips.append(
            {
                "vehicle_id": vehicle_id,
                "trip_id": trip_id,
                "trip_end": max(r["read_time"] for r in readings),
            }
            | {
                "origin": gps_fixes[0] if gps_fixes else None,
                "destination": gps_fixes[-1] if gps_fixes else None,
            }
        )
    return trips


def may_follow(previous_trip: dict, next_trip: dict) -> bool:
    end = previous_trip["destination"]
    start = next_trip["origin"]
    gap_s = (next_trip["trip_id"] - previous_trip["trip_end"]).total_seconds()
    if not end or not start or gap_s < 60:
        return False
    distance_m = metres((end["lat"], end["lon"]), (start["lat"], start["lon"]))
    return distance_m <= 5000 and gap_s >= 60 + distance_m / 5


def max_matching_size(adjacency: list[list[int]]) -> int:
    left_by_right = {}

    def try_augment(left: int, visited: set[int]) -> bool:
        for right in sorted(adjacency[left], key=left_by_right.__contains__):
            if right not in visited:
                visited.add(right)
                if right not in left_by_right or try_augment(
                    left_by_right[right], visited
                ):
                    left_by_right[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in range(len(adjacency)))


def min_fleet_size(trips: list[dict]) -> dict:
    fleet_size_by_date = {}
    for date in {trip["trip_id"].date() for trip in trips}:
        daily_trips = [trip for trip in trips if trip["trip_id"].date() == date]
        adjacency = [
            [n for n, b in enumerate(daily_trips) if may_follow(a, b)]
            for a in daily_trips
        ]
        fleet_size_by_date[date] = len(daily_trips) - max_matching_size(adjacency)
    return fleet_size_by_date


def validate_and_count_blocks(blocks, trips: list[dict]) -> dict:
    """Assert that blocks are valid and cover each trip exactly once, then count them per date."""
    trips_by_key = {(t["vehicle_id"], t["trip_id"]): t for t in trips}
    chains = defaultdict(list)
    for row in sorted(records(blocks), key=lambda row: row["block_position"]):
        trip, chain = (
            trips_by_key.pop((row["vehicle_id"], row["trip_id"])),
            chains[row["block_id"]],
        )
        chain.append(trip)
        assert (row["trip_end"], row["block_position"]) == (
            trip["trip_end"],
            len(chain),
        )
        assert (
            row["service_date"] == trip["trip_id"].date() == chain[0]["trip_id"].date()
        )
    assert not trips_by_key
    assert all(
        may_follow(*pair)
        for block_trips in chains.values()
        for pair in itertools.pairwise(block_trips)
    )
    return Counter(chain[0]["trip_id"].date() for chain in chains.values())


def make_random_trips(count: int) -> list[dict]:
    """Generate trips on two dates in a long, narrow region, with a third of endpoints at one hub."""
    rng = random.Random(count)

    def sample_location() -> tuple:
        coords = rng.uniform(43.0, 43.5), rng.uniform(-79.05, -79.0)
        return (43.25, -79.0) if rng.random() < 1 / 3 else coords

    starts = [rng.randrange(-6 * 3600, 20 * 3600) for _ in range(count)]
    return [
        make_trip(
            str(n),
            start,
            start + rng.randrange(600, 5400),
            sample_location(),
            sample_location(),
        )
        for n, start in enumerate(starts)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matching_is_valid_and_has_maximum_cardinality(seed):
    rng = np.random.default_rng(seed)
    adjacency = rng.random(rng.integers(0, 60, 2)) < 0.05
    matches = maximum_matching(adjacency, np.full(adjacency.shape[1], UNMATCHED))
    columns = np.flatnonzero(matches != UNMATCHED)
    assert adjacency[matches[columns], columns].all() and len(
        set(matches[columns])
    ) == len(columns)
    assert len(columns) == max_matching_size(
        [np.flatnonzero(row).tolist() for row in adjacency]
    )


def test_find_chain_roots_resolves_chains_and_trees_and_rejects_cycles(spark):
    node = F.col("id").alias("node")
    parent = (
        F.when(F.col("id") > 20, 20)
        .when(F.col("id") > 0, F.col("id") - 1)
        .alias("parent")
    )
    roots_df = find_chain_roots(spark.range(40).select(node, parent))
    assert collect_sorted_tuples(roots_df) == [(n, 0, min(n, 21)) for n in range(40)]
    with pytest.raises(ValueError, match="cycle"):
        find_chain_roots(
            spark.range(3).select(node, ((F.col("id") + 1) % 3).alias("parent"))
        )
