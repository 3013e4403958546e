"""Test map matching against an exhaustive search over each track's readings and segments."""

import itertools
import math
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from kerbside.trips import interpolation, map_matching, queries
from kerbside.trips.tracks import TRACK
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    collect_sorted_tuples,
    write_tables,
)


def project_onto_segment(
    lat: float, lon: float, *endpoints: tuple[float, float]
) -> tuple[float, float]:
    lon_scale = math.cos(math.radians(lat))
    a, b = (
        complex((end[1] - lon) * lon_scale, end[0] - lat) * math.radians(6_373_000)
        for end in endpoints
    )
    fraction = min(max((a / (a - b)).real, 0), 1) if a != b else 0
    return fraction, abs(a + fraction * (b - a))


def load_paths(data_dir: str) -> dict[str, dict[int, tuple]]:
    def query_rows(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(run_sql_definition(name, data_dir), *columns)

    nodes = query_rows("normalize_stop_nodes", "stop_tag", "lat", "lon")
    stop_coords = {tag: (lat, lon) for tag, lat, lon in nodes if lat is not None}
    edges = set(query_rows("transit_graph", "direction_tag", "stop_tag1", "stop_tag2"))
    stops = pq.read_table(f"{data_dir}/stops.parquet")
    stop_rows = collect_sorted_tuples(
        stops.select(["direction_tag", "stop_along_direction", "tag"]).drop_null()
    )
    tags = {(direction, n): tag for direction, n, tag in reversed(stop_rows)}
    paths = defaultdict(dict)
    for (direction, n), tag in sorted(tags.items()):
        endpoints = tag, tags.get((direction, n + 1))
        if (direction, *endpoints) in edges and stop_coords.keys() >= set(endpoints):
            paths[direction][n] = tuple(map(stop_coords.get, endpoints))
    return paths


@pytest.mark.parametrize(
    "tables, page_size",
    [("small_sample", 4096), ("small_sample", 7), ("odd_tables", 2)],
)
def test_every_track_gets_minimum_cost_alignment(
    spark, request, monkeypatch, tables, page_size
):
    monkeypatch.setattr(map_matching, "PAGE_SIZE", page_size)
    data_dir = request.getfixturevalue(tables)
    paths = load_paths(data_dir)
    tracks = defaultdict(list)
    matches = defaultdict(list)
    columns = ("vehicle_id", "direction_tag", "trip_id", "read_time", "lat", "lon")
    for *track, time, lat, lon in collect_sorted_tuples(
        run_sql_definition("trip_readings", data_dir), *columns
    ):
        if (
            None not in (lat, lon)
            and abs(lat) <= 90
            and abs(lon) <= 180
            and track[1] in paths
        ):
            tracks[tuple(track)].append((time, lat, lon))
    for row in collect_sorted_tuples(queries.map_match_trips(spark, data_dir)):
        matches[row[:3]].append(row[3:])
    assert (
        matches.keys()
        == {track for track, points in tracks.items() if len(points) >= 3}
        != set()
    )

    for track, rows in matches.items():
        path, points = paths[track[1]], tracks[track]
        assert [row[:2] for row in rows] == [
            (n, point[0]) for n, point in enumerate(points, 1)
        ]
        assert all(a[2] <= b[2] for a, b in itertools.pairwise(rows))
        min_costs = [0.0] * len(path)
        for (_, *position), (_, _, stop_order, *projection) in zip(points, rows):
            assert projection == pytest.approx(
                project_onto_segment(*position, *path[stop_order]), abs=1e-6
            )
            costs = [
                min(project_onto_segment(*position, *endpoints)[1], 200)
                for endpoints in path.values()
            ]
            min_costs = [
                prev_cost + cost
                for prev_cost, cost in zip(itertools.accumulate(min_costs, min), costs)
            ]
        assert sum(min(row[-1], 200) for row in rows) == pytest.approx(
            min(min_costs), abs=1e-6
        )


def write_single_trip_tables(
    folder: Path, stop_coords: dict[int, tuple], gps_points: list[tuple]
) -> str:
    """Write tables for one direction, with stops keyed by number and one reading per minute."""
    stops = [
        {
            "stop_key": str(n),
            "tag": str(n),
            "lat": lat,
            "lon": lon,
            "stop_along_direction": n,
        }
        for n, (lat, lon) in stop_coords.items()
    ]
    readings = [
        {
            "reading_key": str(n),
            "id": "v",
            "read_time": at(60 * n),
            "lat": lat,
            "lon": lon,
        }
        for n, (lat, lon) in enumerate(gps_points)
    ]
    common_fields = {"direction_tag": "d", "agency_tag": "x"}
    return write_tables(
        folder,
        agencies=[{"id": 1, "tag": "x"}],
        directions=[{"tag": "d", "agency_tag": "x"}],
        stops=[stop | common_fields for stop in stops],
        vehicle_locations=[reading | common_fields for reading in readings],
    )


def test_map_matching_handles_u_turn_and_gps_outlier(spark, tmp_path):
    # Out along one kerb and back along the other, with every reading nearer to the wrong one.
    stop_coords = [
        (0, 0),
        (0.01, 0),
        (0.02, 0),
        (0.02, 0.0002),
        (0.01, 0.0002),
        (0, 0.0002),
    ]
    gps_points = [
        (0.004, 0.00015),
        (0.014, 0.00015),
        (40, 40),
        (0.016, 0.00015),
        (0.006, 0.00005),
    ]
    data_dir = write_single_trip_tables(
        tmp_path, dict(enumerate(stop_coords, 1)), gps_points
    )
    actual = collect_sorted_tuples(
        queries.map_match_trips(spark, data_dir), "point_number", "stop_order"
    )
    assert [stop_order for _, stop_order in actual] == [1, 4, 4, 4, 5]


def cumulative_distances(path: dict[int, tuple]) -> dict[int, float]:
    def to_unit_vector(coords: tuple) -> tuple:
        lat, lon = map(math.radians, coords)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    vectors = {
        n + end: to_unit_vector(endpoints[end])
        for n, endpoints in path.items()
        for end in (0, 1)
    }
    chords = itertools.starmap(math.dist, itertools.pairwise(vectors.values()))
    arcs = (2 * 6_373_000 * math.asin(chord / 2) for chord in chords)
    return dict(zip(vectors, itertools.accumulate(arcs, initial=0.0)))


@pytest.mark.parametrize("tables", ["small_sample", "odd_tables"])
def test_stop_times_are_interpolated_between_adjacent_readings(
    spark, request, monkeypatch, tables
):
    data_dir = request.getfixturevalue(tables)
    interpolate_spy = Mock(wraps=interpolation.interpolate_stop_times)
    monkeypatch.setattr(interpolation, "interpolate_stop_times", interpolate_spy)
    columns = ("stop_order", "along_m", "seconds_into_trip", "gap_s")
    actual = collect_sorted_tuples(
        queries.matched_stop_times(spark, data_dir), *TRACK, *columns
    )

    stop_distances = {
        direction: cumulative_distances(path)
        for direction, path in load_paths(data_dir).items()
    }
    tracks, expected = defaultdict(list), []
    for *track, _, time, n, fraction, offset in collect_sorted_tuples(
        interpolate_spy.call_args.args[0]
    ):
        start_m, end_m, *_ = (
            along_m for stop, along_m in stop_distances[track[1]].items() if stop >= n
        )
        if offset < 200:
            seconds = (time - track[2]).total_seconds()
            tracks[tuple(track)].append(
                (n, seconds, start_m + fraction * (end_m - start_m))
            )
    for track, points in tracks.items():
        for n, along_m in stop_distances[track[1]].items():
            before = [p for p in points if p[0] < n]
            after = [p for p in points if p[0] >= n]
            if before and after:
                (_, start_s, start_m), (_, end_s, end_m) = before[-1], after[0]
                weight = (
                    (along_m - start_m) / (end_m - start_m) if end_m > start_m else 0.0
                )
                expected.append(
                    (
                        *track,
                        n,
                        along_m,
                        start_s + weight * (end_s - start_s),
                        end_s - start_s,
                    )
                )

    assert_same_rows(actual, expected)
    assert actual and all(
        a[5] <= b[5] for a, b in itertools.pairwise(actual) if a[:3] == b[:3]
    )


@pytest.mark.usefixtures("any_group_limit")
def test_constant_speed_stop_times_are_exact_despite_missing_stop_and_gps_outlier(
    spark, tmp_path
):
    # Stop n is passed after 600 * n - 630 seconds. Stop 4 is missing, and stop 8 is never reached.
    stop_coords = {n: (0.01 * n, 0) for n in (1, 2, 3, 5, 6, 7, 8, 9)}
    gps_points = [(0.0105 + 0.001 * minute, 0) for minute in range(65)]
    gps_points[9] = (40, 40)
    stop_times_df = queries.matched_stop_times(
        spark, write_single_trip_tables(tmp_path, stop_coords, gps_points)
    )
    assert collect_sorted_tuples(stop_times_df, "stop_tag", "visit_time", "gap_s") == [
        (str(n), at(600 * n - 630), 120 if n == 2 else 60) for n in (2, 3, 5, 6, 7)
    ]


def test_empty_input_returns_no_stop_times(spark, tmp_path):
    assert queries.matched_stop_times(
        spark, write_single_trip_tables(tmp_path, {}, [])
    ).isEmpty()
