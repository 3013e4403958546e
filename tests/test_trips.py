from datetime import datetime

import numpy as np
import pytest

from kerbside.schemas import DIRECTIONS, READINGS, STOPS
from kerbside.sources.database import Database
from kerbside.trips import movement, segmentation, visits
from kerbside.trips.segmentation import Interval, prepare_trip_readings, trip_readings
from kerbside.trips.tracks import Tracks
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_dataframe,
    records,
    collect_sorted_tuples,
)

# Vehicle ID -> (direction tags with "." for missing, read times, expected trips by start time).
TRIP_CASES = {
    "isolated flip": ("AABAA", None, {0: "AAAAA"}),
    "isolated hole": ("AA.AA", None, {0: "AAAAA"}),
    "tag between two holes": ("AA..A..", None, {0: "AA"}),
    "repairs do not chain": ("ABABA", None, {0: "AA", 120: "BAA"}),
    "quick return": ("AAABBAAA", None, {0: "AAA", 180: "BBAAA"}),
    "gap of 599 s": ("AAAA", [0, 60, 659, 719], {0: "AAAA"}),
    "gap just under 600 s": ("AAAA", [0, 60.5, 660, 720], {0: "AAAA"}),
    "gap of 600 s": ("AAAA", [0, 60, 660, 720], {0: "AA", 660: "AA"}),
    "one-reading trip": ("AAA", [0, 60, 900], {0: "AA"}),
    "start at a tied time": ("AAABB", [0, 60, 120, 120, 180], {0: "AA", 120: "ABB"}),
}


def make_track(vehicle_id, direction_tags, times=None, lats=None):
    return [
        {
            "reading_key": f"{vehicle_id}_{i:05d}",
            "id": vehicle_id,
            "direction_tag": [None, "None", "nan"][i % 3] if tag == "." else tag,
            "read_time": at(times[i] if times else 60 * i),
            "lat": lats[i] if lats else i / 1000,
            "lon": 0.0,
        }
        for i, tag in enumerate(direction_tags)
    ]


@pytest.fixture(scope="module")
def cut_cases(spark):
    rows = [
        row for name, case in TRIP_CASES.items() for row in make_track(name, *case[:2])
    ]
    trip_readings_df = trip_readings(make_dataframe(spark, READINGS, rows))
    return collect_sorted_tuples(
        trip_readings_df, "vehicle_id", "trip_id", "read_time", "direction_tag"
    )


@pytest.mark.parametrize("case", TRIP_CASES)
def test_segments_readings_into_trips(cut_cases, case):
    tags_by_trip = {}
    for vehicle_id, trip_start, _, tag in cut_cases:
        if vehicle_id == case:
            start_seconds = (trip_start - START).total_seconds()
            tags_by_trip[start_seconds] = tags_by_trip.get(start_seconds, "") + tag
    assert tags_by_trip == TRIP_CASES[case][2]


def test_trip_end_time_filter_is_start_inclusive_and_end_exclusive(spark):
    readings_df = make_dataframe(
        spark, READINGS, make_track("left", "AA") + make_track("right", "AAA")
    )
    filtered_df = trip_readings(readings_df, Interval(at(60), at(120)))
    assert collect_sorted_tuples(filtered_df, "vehicle_id", "read_time") == [
        ("left", at(0)),
        ("left", at(60)),
    ]


def test_union_of_adjacent_intervals_matches_full_interval(spark, small_sample):
    readings_df = Database(spark, small_sample).read(READINGS)
    start = datetime(2024, 1, 22)
    split = datetime(2024, 1, 25, 9, 10)
    end = datetime(2024, 1, 29)
    intervals = Interval(start, split), Interval(split, end)
    results = [
        collect_sorted_tuples(trip_readings(readings_df, interval))
        for interval in intervals
    ]
    assert all(results)
    assert_same_rows(
        results[0] + results[1],
        collect_sorted_tuples(trip_readings(readings_df, Interval(start, end))),
    )


def test_first_and_last_readings_are_never_repaired(spark):
    repaired_df = segmentation.repair_directions(
        make_dataframe(spark, READINGS, make_track("v", "A..B"))
    )
    assert not any(row["changed"] for row in records(repaired_df))


def estimate(spark, readings, stop_lats, **track_options):
    stops = [
        {"stop_key": f"{i:03d}", "direction_tag": "A", "lat": lat, "lon": 0.0}
        for i, lat in enumerate(stop_lats)
    ]
    trip_readings_df = prepare_trip_readings(make_dataframe(spark, READINGS, readings))
    return visits.stop_times(
        Tracks.from_trip_rows(trip_readings_df, **track_options),
        make_dataframe(spark, DIRECTIONS, [{"tag": "A"}]),
        make_dataframe(spark, STOPS, stops),
    )


def test_stop_times_are_interpolated_from_three_nearest_valid_positions(spark):
    readings = (
        make_track("weighted", "AAAA", lats=[0.001, 0.002, 0.004, 0.009])
        + make_track("on the stop", "AAAA", lats=[0.001, 0.0, 0.004, 0.009])
        + make_track("standing", "AAAAAA", lats=[0.001, 0.0, 0.0, 0.0, 0.0, 0.0])
        + make_track("two readings", "AA")
        + make_track(
            "two placed readings", "AAAA", lats=[0.001, None, float("nan"), 0.002]
        )
    )
    assert_same_rows(
        collect_sorted_tuples(
            estimate(spark, readings, [0.0]),
            "vehicle_id",
            "seconds_into_trip",
            "visit_time",
        ),
        [
            ("weighted", 60 / 1.75, at(34)),
            ("on the stop", 60.0, at(60)),
            ("standing", 120.0, at(120)),
        ],
    )


@pytest.mark.parametrize("page_size", [2, 512])
def test_stop_times_match_numpy_regardless_of_page_size(spark, page_size):
    rng = np.random.default_rng(1)
    lats = rng.integers(0, 40, 201) / 64
    stop_lats = rng.integers(0, 160, 25) / 256
    expected = []
    for i, stop_lat in enumerate(stop_lats):
        nearest_indices = np.argsort(np.abs(lats - stop_lat), kind="stable")[:3]
        distances = np.abs(lats - stop_lat)[nearest_indices]
        weights = distances == 0 if distances[0] == 0 else 1 / distances
        expected.append(
            (f"{i:03d}", float(np.average(60 * nearest_indices, weights=weights)))
        )

    readings = make_track("v", "A" * len(lats), lats=lats.tolist())
    actual_df = estimate(spark, readings, stop_lats.tolist(), page_size=page_size)
    assert_same_rows(
        collect_sorted_tuples(actual_df, "stop_key", "seconds_into_trip"), expected
    )


def test_distance_is_finite_for_antipodal_points_and_zero_for_identical_points(spark):
    rows = make_track("v", "AAA", times=[0, 60, 60], lats=[12.3, -12.3, -12.3])
    rows[1]["lon"] = rows[2]["lon"] = 180.0
    movements_df = movement.compute_movements(make_dataframe(spark, READINGS, rows))
    antipodal, stationary = collect_sorted_tuples(
        movements_df, "reading_key", "distance_meters", "implied_kmh"
    )
    assert antipodal[1] == pytest.approx(np.pi * 6_373_000)
    assert stationary[1:] == (0.0, None)
