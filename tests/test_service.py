"""Test boundary conditions of the service and anomaly rules on small inputs."""

from collections import defaultdict
from datetime import date
from functools import partial
from itertools import chain

import pandas as pd
import pytest

from kerbside.anomalies import delays, positions
from kerbside.reports import activity
from kerbside.schemas import CONNECTIONS, DIRECTIONS, READINGS, ROUTES, SCHEDULES
from kerbside.service import queries, timetable, usage, waits
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.trips.visits import STOP_TIMES, compute_legs, read_legs
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_dataframe,
    records,
    collect_sorted_tuples,
    write_tables,
)

HOUR, DAY = 3600, 86_400
# Offset in seconds from the test start time to 00:00 on the same Monday.
MONDAY = -8 * HOUR


@pytest.fixture
def directions(spark):
    rows = [
        {"tag": tag, "route_tag": tag.lower(), "direction_name": "East"} for tag in "AB"
    ]
    return make_dataframe(spark, DIRECTIONS, rows)


def make_visits(direction, times, stop="s"):
    base_row = {
        "direction_tag": direction,
        "stop_tag": stop,
        "stop_key": f"{stop}_{direction}",
    }
    return [base_row | {"visit_time": at(seconds)} for seconds in times]


def test_visits_match_nearest_scheduled_time_across_day_and_week_boundaries(
    spark, directions
):
    # Stop -> (schedule as (service class, seconds), visit in seconds from Monday, expected delay).
    cases = {
        "tie goes to the earlier": ([("wkd", 9000), ("wkd", 9600)], 9300, 300.0),
        "at the limit": ([("wkd", 11_000)], 9200, -1800.0),
        "beyond the limit": ([("wkd", 9000)], 10_800.5, None),
        "sunday's run on monday": ([("sun", DAY + 600)], 660, 60.0),
        "early for monday's first": ([("wkd", 60)], -60, -120.0),
        "saturday's last on monday": ([("sat", 2 * DAY - 60)], 60, 120.0),
        "no weekday run on saturday": ([("wkd", 9000)], 5 * DAY + 9000, None),
        "unknown class": ([("holiday", 9000)], 9000, None),
    }
    base_row = {"route_tag": "a", "direction_name": "East"}
    schedule_rows = [
        base_row
        | {"stop_tag": stop, "service_class": service, "epoch_time": 1000 * seconds}
        for stop, (schedule, *_) in cases.items()
        for service, seconds in schedule
    ]
    visits = [
        make_visits("A", [MONDAY + case[1]], stop)[0] for stop, case in cases.items()
    ]
    result = timetable.compute_visit_delays(
        make_dataframe(spark, STOP_TIMES, visits),
        directions,
        make_dataframe(spark, SCHEDULES, schedule_rows),
    )
    expected = [(stop, case[2]) for stop, case in cases.items() if case[2] is not None]
    assert_same_rows(collect_sorted_tuples(result, "stop_tag", "delay_s"), expected)


def test_transfer_wait_must_be_between_two_and_thirty_minutes(spark, directions):
    departure_times = [119, 120, 5000 + 1800, 10_000 + 1801]
    visits = make_visits("A", [0, 0, 5000, 10_000]) + make_visits("B", departure_times)
    result = waits.transfers(
        make_dataframe(spark, STOP_TIMES, visits),
        directions,
        make_dataframe(spark, CONNECTIONS, []),
    )
    assert collect_sorted_tuples(result) == [
        ("s_A", "s_B", 4, 3, (120 + 120 + 1800) / 3, 1800)
    ]


def test_headways_count_ties_and_skip_breaks_in_service(spark):
    times = [-3601, 0, 0, 119, 239, 239 + 3600, 5 * HOUR, 5 * HOUR]
    result = waits.headways(make_dataframe(spark, STOP_TIMES, make_visits("A", times)))
    assert collect_sorted_tuples(
        result, "hour", "headways", "bunched", "expected_wait_s"
    ) == [
        (8, 3, 2, (119**2 + 120**2) / (2 * 239)),
        (9, 1, 0, 1800.0),
        (13, 1, 1, None),
    ]


def test_trip_is_active_at_its_end_time_and_past_midnight(spark, directions):
    intervals = [(-600, 60), (60, 900), (60, 120), (900, 1000)]
    trips = spark.createDataFrame(
        pd.DataFrame(
            [
                (f"v{b}", "A", at(MONDAY + a), at(MONDAY + b), b - a)
                for a, b in intervals
            ],
            columns=[
                "vehicle_id",
                "direction_tag",
                "trip_id",
                "trip_end",
                "duration_s",
            ],
        )
    )
    result = collect_sorted_tuples(
        usage.compute_vehicle_demand(trips, directions),
        "trips",
        "peak_vehicles",
        "peak_time",
    )
    assert result == [(1, 1, at(MONDAY - 600)), (3, 3, at(MONDAY + 60))]


def test_slow_legs_are_detected_and_grouped_into_incidents(spark):
    baseline_legs = [(-3000 - i, 30) for i in range(9)]
    delayed_legs = [(-2000, 90), (0, 91), (0, 2500), (1800, 91), (3601, 91)]
    visits = [
        row | {"vehicle_id": f"v{i}", "trip_id": at(0), "stop_order": order}
        for i, (depart_s, travel_s) in enumerate(baseline_legs + delayed_legs)
        for order in (1, 2)
        for row in make_visits("A", [depart_s + travel_s * (order - 1)], f"s{order}")
    ]
    slow_legs = delays.slow_legs(
        compute_legs(make_dataframe(spark, STOP_TIMES, visits))
    )
    assert collect_sorted_tuples(slow_legs, "excess_s") == [
        (61,),
        (61,),
        (61,),
        (2470,),
    ]
    assert collect_sorted_tuples(delays.detect_incidents(slow_legs)) == [
        ("A", at(0), at(2500), 3, 3, 1, 1, 2592)
    ]


def test_stall_requires_ten_minutes_with_no_ten_minute_reporting_gap(spark):
    times = {"stalled": [0, 599, 600], "too short": [0, 300, 599], "silent": [0, 600]}
    rows = [
        {
            "reading_key": f"{id_}{t}",
            "id": id_,
            "read_time": at(t),
            "direction_tag": f"d{t}",
        }
        | {"lat": 1.0, "lon": 2.0}
        for id_, seconds in times.items()
        for t in seconds
    ]
    result = positions.detect_stalls(make_dataframe(spark, READINGS, rows))
    assert collect_sorted_tuples(result) == [
        ("stalled", at(0), at(600), 600, 3, 1.0, 2.0, "d0")
    ]


def test_weekly_reports_span_eight_dates(spark, directions):
    times = [
        MONDAY - 1,
        MONDAY + 22 * HOUR,
        MONDAY + 22 * HOUR,
        MONDAY + 7 * DAY + 6 * HOUR,
    ]
    rows = [{"route_tag": "a", "direction_tag": "A", "read_time": at(t)} for t in times]
    readings = make_dataframe(spark, READINGS, rows)
    routes = make_dataframe(spark, ROUTES, [{"tag": "a"}])
    next_monday = date(2024, 1, 29)

    assert collect_sorted_tuples(
        activity.rank_routes_by_readings(routes, readings, next_monday)
    ) == [("a", None, 0, 2, 1)]
    (row,) = collect_sorted_tuples(
        activity.summarise_weekday_activity(routes, directions, readings, next_monday)
    )
    assert row[4:] == ("1", "Mon", 0, 3, "22:00:00", "06:00:00")


@pytest.fixture
def overnight_tables(tmp_path):
    """Write a 22:00-03:25 trip, a nine-day trip, and a null tag imputed from weeks-old data."""
    overnight_trip = [("night", 14 * HOUR + 300 * n, "A", n) for n in range(66)]
    multi_day_trip = [("endless", 590 * n, "A", n / 20) for n in range(1300)]
    sparse_readings = [("rare", -20 * DAY, "A", 0), ("rare", 0, None, 0)]
    sparse_readings += [("rare", 60 * n, "A", n) for n in range(1, 5)]
    readings = [
        {
            "reading_key": f"{id_}{t}",
            "id": id_,
            "read_time": at(t),
            "direction_tag": tag,
        }
        | {"lat": stop / 100, "lon": 0.0}
        for id_, t, tag, stop in overnight_trip + multi_day_trip + sparse_readings
    ]
    stops = [
        {
            "stop_key": f"{n}",
            "tag": f"{n}",
            "direction_tag": "A",
            "stop_along_direction": n,
        }
        | {"lat": n / 100, "lon": 0.0}
        for n in range(66)
    ]
    directions = [{"tag": "A"}]
    return write_tables(
        tmp_path, vehicle_locations=readings, stops=stops, directions=directions
    )


@pytest.mark.parametrize("tables", ["sample", "odd_tables", "overnight_tables"])
def test_union_of_nightly_legs_matches_full_run(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    legs = run_sql_definition("leg_travel_times", data_dir)
    days = {
        depart_time.date()
        for (depart_time,) in collect_sorted_tuples(legs, "depart_time")
    }

    def collect_legs_for_day(day: date) -> list[tuple]:
        return collect_sorted_tuples(read_legs(Database(spark, data_dir), day))

    nightly_legs = run_concurrently(
        spark, [partial(collect_legs_for_day, day) for day in days]
    )
    assert_same_rows(chain.from_iterable(nightly_legs), collect_sorted_tuples(legs))


def test_nightly_stats_updates_are_order_independent_and_idempotent(
    spark, sample, tmp_path
):
    days = [date(2024, 1, 26), date(2024, 1, 25), date(2024, 1, 26)]
    for day in days:
        existing_files = set(tmp_path.rglob("*2024-01-25/*.parquet"))
        stats = queries.update_travel_time_stats(
            spark, sample, target=str(tmp_path), day=day
        )
    assert existing_files and existing_files <= set(tmp_path.rglob("*.parquet"))

    bins = defaultdict(list)
    for leg in records(run_sql_definition("leg_travel_times", sample)):
        depart_time, seconds = leg["depart_time"], leg["travel_s"]
        if depart_time.date() in days:
            stop_pair = leg["stop_tag1"], leg["stop_tag2"]
            bins[*stop_pair, depart_time.hour, seconds - seconds % 15].append(seconds)
    expected = [(*key, len(seconds), sum(seconds)) for key, seconds in bins.items()]
    assert_same_rows(
        collect_sorted_tuples(stats.drop("first_date", "last_date")), expected
    )
