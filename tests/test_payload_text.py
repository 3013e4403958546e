"""Test that strings in feed payloads round-trip unchanged. All payloads are synthetic."""

import json
import random
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from kerbside.ingest import flatten, queries
from kerbside.schemas import RESPONSES
from kerbside.sources import feed
from tests.support import (
    START,
    make_dataframe,
    records,
    collect_sorted_tuples,
    write_tables,
)

# Names that look like JSON or require escaping.
EDGE_CASE_NAMES = [
    "Östlich",
    '"A" branch',
    "[Loop] East",
    '{"tr": []}',
    "\\",
    " [",
    "",
    "null",
]

_FRAGMENTS = [*'"\\/[]{},: ?\n\t\0é€🚋a1', '"direction":', '"stop": [', "\\u0041", "}]"]


def responses(spark, endpoint: str, payloads: list[str]):
    envelope = {
        "endpoint": endpoint,
        "agency_tag": "x",
        "route_tag": "7",
        "fetched_at": START,
    }
    rows = [
        envelope | {"response_id": n, "payload": text}
        for n, text in enumerate(payloads)
    ]
    return make_dataframe(spark, RESPONSES, rows)


def route_list(tag, title):
    return {"route": [{"tag": tag, "title": title}]}


def titled_config(title):
    return {"route": {"title": title}}


def direction_config(tag, title, direction_name, branch):
    entry = {"tag": tag, "title": title, "name": direction_name, "branch": branch}
    return {"route": {"direction": [entry]}}


def stop_config(tag, title, direction_tag):
    direction = {"tag": direction_tag, "stop": [{"tag": tag}]}
    return {"route": {"stop": {"tag": tag, "title": title}, "direction": direction}}


def timetable(
    schedule_class, service_class, route_title, direction_name, block_id, stop_tag, eta
):
    schedule = {
        "scheduleClass": schedule_class,
        "serviceClass": service_class,
        "title": route_title,
    }
    trip = {"blockID": block_id, "stop": [{"tag": stop_tag, "content": eta}]}
    return {"route": [schedule | {"direction": direction_name, "tr": [trip]}]}


def poll(id, route_tag, direction_tag):
    entry = {
        "id": id,
        "routeTag": route_tag,
        "dirTag": direction_tag,
        "secsSinceReport": 1,
    }
    return {"vehicle": entry}


@pytest.mark.parametrize(
    "parser, endpoint, payload",
    [
        (flatten.listed_routes, feed.ROUTE_LIST, route_list),
        (flatten.route_bounds, feed.ROUTE_CONFIG, titled_config),
        (flatten.directions, feed.ROUTE_CONFIG, direction_config),
        (flatten.stops, feed.ROUTE_CONFIG, stop_config),
        (flatten.timetable_cells, feed.SCHEDULE, timetable),
        (flatten.polled_readings, feed.VEHICLE_POLL, poll),
    ],
)
def test_string_columns_round_trip_unchanged(
    spark, parser: Callable, endpoint: str, payload: Callable
):
    rng = random.Random(0)
    columns = payload.__code__.co_varnames[: payload.__code__.co_argcount]
    input_rows = [[name] * len(columns) for name in EDGE_CASE_NAMES]
    for _ in range(300):
        input_rows.append(
            ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(6))) for _ in columns]
        )
    json_payloads = [
        json.dumps(payload(*values), ensure_ascii=n % 3 > 0)
        for n, values in enumerate(input_rows * 3)
    ]
    actual = collect_sorted_tuples(
        parser(responses(spark, endpoint, json_payloads)), "response_id", *columns
    )
    assert actual == [(n, *values) for n, values in enumerate(input_rows * 3)]


def test_load_schedules_preserves_edge_case_direction_names(spark, tmp_path):
    indexed_names = enumerate(EDGE_CASE_NAMES)
    schedules = [
        timetable(str(n), "wkd", "é", name, "b", "s", "") for n, name in indexed_names
    ]
    data_dir = write_tables(
        tmp_path,
        agencies=[{"id": 1, "tag": "x"}],
        routes=[{"tag": "7", "agency_tag": "x"}],
        feed_responses=records(
            responses(spark, feed.SCHEDULE, list(map(json.dumps, schedules)))
        ),
    )
    stored_rows = collect_sorted_tuples(
        queries.load_schedules(spark, data_dir), "schedule_class", "direction_name"
    )
    assert [name for _, name in stored_rows] == EDGE_CASE_NAMES


def test_json_keys_may_be_escaped_or_duplicated_and_are_case_sensitive(spark):
    vehicle_key, id_key = (
        "".join(f"\\u{ord(c):04x}" for c in name) for name in ("vehicle", "id")
    )
    payloads = [
        f'{{"{vehicle_key}": {{"secsSinceReport": 1, "{id_key}": "escaped"}}}}',
        '{"vehicle": {"id": "first", "secsSinceReport": 1, "id": "last"}}',
        '{"vehicle": {"ID": "upper case", "secsSinceReport": 1}}',
    ]
    result_df = flatten.polled_readings(responses(spark, feed.VEHICLE_POLL, payloads))
    assert collect_sorted_tuples(result_df, "id") == [("escaped",), ("last",)]


def test_values_are_parsed_by_json_type(spark):
    # Each case is (JSON literal, expected string, expected integer).
    cases = [
        ('"20"', "20", 20),
        ("20", "20", 20),
        ("20.0", "20.0", None),
        ("100.00", "100.0", None),
        ("-1.50", "-1.5", None),
        ("1e2", "100.0", None),
        ("12345678901234567890", "12345678901234567890", None),
        ("true", "true", None),
        ("null", None, None),
        ("[20]", None, None),
        ('{"a": 20}', None, None),
    ]
    template = (
        '{"vehicle": {"id": "v", "secsSinceReport": 1, "routeTag": %s, "heading": %s}}'
    )
    polls_df = responses(
        spark, feed.VEHICLE_POLL, [template % (case[0], case[0]) for case in cases]
    )
    actual = collect_sorted_tuples(
        flatten.polled_readings(polls_df), "response_id", "route_tag", "heading"
    )
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_stringified_json_yields_no_rows_at_any_nesting_level(spark):
    cell = {"tag": "s"}
    payloads = [
        {"route": {"tr": {"stop": cell}}},
        {"route": {"tr": {"stop": "[{}, {}]"}}},
        {"route": {"tr": json.dumps([{"stop": cell}])}},
        {"route": json.dumps({"tr": {"stop": cell}})},
    ]
    responses_df = responses(spark, feed.SCHEDULE, list(map(json.dumps, payloads)))
    cell_counts_df = (
        flatten.timetable_cells(responses_df).groupBy("response_id").agg(F.count("*"))
    )
    assert collect_sorted_tuples(cell_counts_df) == [(0, 1)]
