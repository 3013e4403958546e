"""Test schedule-to-trip reconciliation against a reference greedy matching over all pairs."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.operators.pairing import pair_closest
from kerbside.service import delivery, queries
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    records,
    collect_sorted_tuples,
)


def greedy_pairs(left: list[tuple], right: list[tuple]) -> list[tuple]:
    """Match (key, time, name) events one-to-one, closest first; pair unmatched events with None."""
    right_by_key = defaultdict(list)
    matches = {}
    matched_right = set()
    for event in right:
        right_by_key[event[0]].append(event)
    candidates = (
        (abs(a[1] - b[1]), a, b)
        for a in left
        if a[0] is not None
        for b in right_by_key[a[0]]
    )
    for _, a, b in sorted(
        pair for pair in candidates if pair[0] <= timedelta(seconds=1800)
    ):
        if a not in matches and b not in matched_right:
            matches[a] = b
            matched_right.add(b)
    return [(a, matches.get(a)) for a in left] + [
        (None, b) for b in right if b not in matched_right
    ]


def reference_delivery(data_dir: str) -> list[tuple]:
    directions = pq.read_table(f"{data_dir}/directions.parquet").to_pylist()
    join_keys = {
        row["tag"]: (row["route_tag"], row["direction_name"]) for row in directions
    }
    trips = [
        (
            join_keys.get(row["direction_tag"], (None, None)),
            row["trip_id"],
            row["vehicle_id"],
        )
        for row in records(run_sql_definition("trip_summaries", data_dir))
    ]
    trip_dates = {trip[1].date() for trip in trips}
    latest_start = max(trip[1] for trip in trips)
    service_days = {
        datetime.fromordinal(date.toordinal() - offset)
        for date in trip_dates
        for offset in (0, 1)
    }

    columns = ("route_tag", "service_class", "block_id", "epoch_time", "schedule_key")
    cells = run_sql_definition("current_cells", data_dir).select(
        [*columns, "direction_name"]
    )
    departures = []
    for _, run in itertools.groupby(
        collect_sorted_tuples(cells.drop_null()), lambda c: (*c[:3], c[5])
    ):
        route, service_class, block_id, offset_ms, schedule_key, direction_name = next(
            run
        )
        for day in service_days:
            scheduled_time = day + timedelta(milliseconds=offset_ms)
            is_active = service_class == {5: "sat", 6: "sun"}.get(day.weekday(), "wkd")
            if (
                is_active
                and scheduled_time.date() in trip_dates
                and scheduled_time <= latest_start
            ):
                departures.append(
                    ((route, direction_name), scheduled_time, (schedule_key, block_id))
                )

    rows = []
    for run, trip in greedy_pairs(departures, trips):
        status = "operated" if run and trip else "missed" if run else "extra"
        schedule_fields = (*run[2], run[1]) if run else (None,) * 3
        trip_fields = (trip[2], trip[1]) if trip else (None,) * 2
        delay_s = (trip[1] - run[1]).total_seconds() if run and trip else None
        rows.append(
            (status, *(run or trip)[0], *schedule_fields, *trip_fields, delay_s)
        )
    return rows


@pytest.mark.parametrize("tables", ["sample", "odd_tables"])
def test_service_delivery_matches_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = queries.service_delivery(spark, data_dir)
    expected = reference_delivery(data_dir)
    assert_same_rows(collect_sorted_tuples(actual), expected)

    counts = Counter((row[1], (row[5] or row[7]).date(), row[0]) for row in expected)
    for row in records(delivery.compute_delivery_rates(actual)):
        operated, missed, extra = (
            counts[row["route_tag"], row["service_date"], status]
            for status in ("operated", "missed", "extra")
        )
        assert (row["scheduled"], row["missed"], row["extra"]) == (
            operated + missed,
            missed,
            extra,
        )
        assert row["operated_share"] == (
            operated / row["scheduled"] if row["scheduled"] else None
        )


def test_pair_closest_handles_ties_and_chains_across_day_boundaries(spark):
    rng = random.Random(0)

    def make_events(offset_s: int) -> list[tuple]:
        # Evenly spaced, alternating events make each match depend on all previous days.
        evenly_spaced = [("even", at(1200 * n + offset_s), "x") for n in range(700)]
        keys = [None, *map(str, range(20))]
        boundary_times = (
            at(19 * 3600 + 300 * rng.randrange(-15, 15)) for _ in range(600)
        )
        return evenly_spaced + [
            (rng.choice(keys), time, str(n)) for n, time in enumerate(boundary_times)
        ]

    def make_events_df(rows: list[tuple], prefix: str):
        columns = list(map(list, zip(*rows)))
        return spark.createDataFrame(
            pa.table(columns, ["key", f"{prefix}_time", f"{prefix}_name"])
        )

    left, right = make_events(0), make_events(600)
    sort_columns = ["a_time", "a_name"], ["b_time", "b_name"]
    actual = pair_closest(
        make_events_df(left, "a"),
        make_events_df(right, "b"),
        ["key"],
        *sort_columns,
        1800,
    )
    null_event = (None,) * 3
    pairs = greedy_pairs(left, right)
    expected = [
        ((a or b)[0], *(a or null_event)[1:], *(b or null_event)[1:]) for a, b in pairs
    ]
    assert_same_rows(collect_sorted_tuples(actual), expected)
