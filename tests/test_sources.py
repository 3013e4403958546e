"""Test feed and export parsing. All payloads and lines, including corrupt ones, are synthetic."""

import json
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kerbside.ingest import flatten
from kerbside.reports.queries import ROUTE_OVERVIEW_SQL_PATH
from kerbside.reports.storage import compute_database_sizes
from kerbside.schemas import READINGS, RESPONSES, ROUTES
from kerbside.session import run_concurrently
from kerbside.sources import export, feed
from kerbside.sources.database import Database
from kerbside.sources.files import SharedPath
from kerbside.sources.inventory import list_table_files
from kerbside.sources.scratch import materialize, scratch_scope, get_shared_folder
from kerbside.sources.statements import run_statement
from kerbside.sources.table import PERIOD_SETTING
from kerbside.trips.visits import STOP_TIMES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    collect_sorted_tuples,
)

FETCHED_AT = datetime(2024, 1, 30, 8, 16, 2, 500_000)


def responses(spark, endpoint, *payloads):
    envelope = {"endpoint": endpoint, "route_tag": "7", "fetched_at": FETCHED_AT}
    rows = [
        envelope | {"response_id": i, "payload": text}
        for i, text in enumerate(payloads)
    ]
    return make_dataframe(spark, RESPONSES, rows)


def test_well_formed_payload_must_be_single_json_object(spark):
    payloads_by_status = {
        "empty": [None, ""],
        "ok": ["{}", ' {"a": [1, {"Error": 2}], "error": 3}\n', '{"a": 1, "a": 2}'],
        "error": ['{"Error": null}', '{"vehicle": {}, "Error": {"content": "no"}}'],
        "malformed": [
            *(
                " ",
                "null",
                "3",
                "[{}]",
                "<html>",
                "{",
                "{}}",
                "{}]",
                "{} {}",
                "{},{}",
                "{} x",
            ),
            *(
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": 1,}',
                '{"a": "\\q"}',
                '{"Error": {"content"',
            ),
        ],
    }
    cases = [
        (text, status) for status, texts in payloads_by_status.items() for text in texts
    ]
    responses_df = responses(spark, "messages", *(text for text, _ in cases))
    assert_same_rows(
        collect_sorted_tuples(responses_df.select("payload", feed.payload_status())),
        cases,
    )


def test_landing_round_trip_preserves_values(spark, tmp_path):
    payloads = [None, "", " ", "line\nbreaks\r\n ", 'quotes "\\" \t\0', "Ørn 🚋", "﻿{}"]
    responses_df = responses(spark, "odd/end=point", *payloads).union(
        responses(spark, "007", "{}")
    )
    feed.write_landing_responses(responses_df, str(tmp_path))
    assert collect_sorted_tuples(
        feed.read_landing_responses(spark, str(tmp_path))
    ) == collect_sorted_tuples(responses_df)


def test_ingestion_accepts_iso_timestamp_variants_and_skips_corrupt_lines(
    spark, tmp_path
):
    payload = json.dumps({"vehicle": {"id": "v", "secsSinceReport": 0}})
    times = ["2024-01-30T08:16:02Z", "2024-01-30 08:16:02.5", "some time"]
    lines = [
        json.dumps({"response_id": 1, "fetched_at": t, "payload": payload})
        for t in times
    ]
    folder = tmp_path / f"endpoint={feed.VEHICLE_POLL}"
    folder.mkdir()
    (folder / "polls.json").write_text("\n".join([*lines, lines[0][:30]]))
    readings = flatten.polled_readings(
        feed.read_landing_responses(spark, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(readings, "read_time")
        == [(datetime(2024, 1, 30, 8, 16, 2),)] * 2
    )


def test_poll_is_parsed_into_reading_with_timestamp_and_key(spark):
    poll = """{"vehicle": {"id": 1001, "routeTag": " 7", "predictable": "false", "heading": 90,
        "speedKmHr": "22.5", "lat": 43.65, "lon": "1d", "secsSinceReport": "20"}}"""
    readings = flatten.polled_readings(responses(spark, feed.VEHICLE_POLL, poll))
    assert records(readings.select(*READINGS.columns)) == [
        dict.fromkeys(READINGS.columns)
        | {
            "reading_key": "1001_2024-01-30 08:15",
            "read_time": datetime(2024, 1, 30, 8, 15, 42),
        }
        | {
            "id": "1001",
            "route_tag": " 7",
            "predictable": False,
            "heading": 90,
            "lat": 43.65,
        }
    ]


def test_injected_end_sentinel_and_double_encoded_json_yield_no_readings(spark):
    report = {"id": '{"quoted"}', "secsSinceReport": 1}
    valid_payload = json.dumps({"vehicle": [json.dumps(report), report]})
    injected_payload = json.dumps({"vehicle": report}) + ',{"_end":"end"}]} junk'
    double_encoded = [
        json.dumps({"vehicle": json.dumps(value)}) for value in (report, [report])
    ]
    result = flatten.polled_readings(
        responses(
            spark, feed.VEHICLE_POLL, valid_payload, injected_payload, *double_encoded
        )
    )
    assert collect_sorted_tuples(result, "response_id", "entry_index", "id") == [
        (0, 1, report["id"])
    ]


def test_staleness_threshold_applies_only_to_single_vehicle_payloads(spark):
    polls = responses(
        spark,
        feed.VEHICLE_POLL,
        '{"vehicle": {"id": "a", "secsSinceReport": 1799}}',
        '{"vehicle" :\n {"id": "b", "secsSinceReport": 1800}}',
        '{"vehicle": [7, null, {"id": "no age"}, {"id": "c", "secsSinceReport": 1800}]}',
    )
    result = collect_sorted_tuples(
        flatten.polled_readings(polls), "id", "entry_index", "stale"
    )
    assert result == [("a", 0, False), ("b", 0, True), ("c", 3, False)]


def test_stops_preserve_sequence_gaps_and_duplicates_and_use_first_definition(spark):
    config = """{"route": {
        "stop": [{"tag": 1, "title": "first"}, {"tag": "1", "title": "again"}, {"tag": "unused"}],
        "direction": {"tag": "loop", "stop": [{"tag": "1"}, {"tag": "absent"}, {}, {"tag": 1}]}}}"""
    stops = flatten.stops(responses(spark, feed.ROUTE_CONFIG, config))
    result = collect_sorted_tuples(stops, "stop_key", "stop_along_direction", "title")
    assert result == [("1_loop", 1, "first"), ("1_loop", 4, "first")]


def test_timetable_cells_are_numbered_across_the_response(spark):
    timetable = """{"route": [
        {"scheduleClass": "W", "tr": [{"stop": [{"epochTime": "5"}, {"epochTime": -1}]}, {}]},
        {"tr": {"stop": {"epochTime": "n/a"}}},
        {"scheduleClass": "W", "tr": {"stop": {"epochTime": 9}}}]}"""
    cells = flatten.timetable_cells(responses(spark, feed.SCHEDULE, timetable))
    assert collect_sorted_tuples(cells, "cell_index", "schedule_key", "epoch_time") == [
        (0, "7_W_00000000", 5),
        (1, "7_W_00000001", -1),
        (2, None, None),
        (3, "7_W_00000003", 9),
    ]


def test_export_honours_options_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = '"7;""a""";0;nan;1.0;1e1;inf; v ;None;;2024-02-30 00:00:00;k'
    lines = [";".join(export.EXPORT_FIELDS), valid_line, "", "7;True", valid_line + ";"]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    rejects_path = str(tmp_path / "rejected")
    readings = export.read_export(
        spark, str(tmp_path / "a.csv"), rejects_path, {"sep": ";"}
    )
    non_null_fields = dict(
        reading_key="k", route_tag='7;"a"', predictable=False, lat=10.0, id=" v "
    )
    assert records(readings) == [dict.fromkeys(READINGS.columns) | non_null_fields]
    assert readings.select("id").count() == 1
    assert collect_sorted_tuples(spark.read.parquet(rejects_path), "line_text") == [
        (valid_line + ";",),
        ("7;True",),
    ]


def test_read_csv_applies_schema_and_options(spark, tmp_path):
    (tmp_path / "a.csv").write_text("stop|riders\n007|12\n")
    options = {"sep": "|", "header": "true"}
    df = export.read_csv(spark, str(tmp_path), "stop string, riders int", options)
    assert collect_sorted_tuples(df) == [("007", 12)]


def test_statement_runs_from_file_or_text_and_prevents_sql_injection(
    spark, small_sample
):
    database = Database(spark, small_sample)
    parameters = {"agency": "orvale", "since": datetime(2024, 1, 25)}
    from_file = collect_sorted_tuples(
        run_statement(database, ROUTE_OVERVIEW_SQL_PATH, parameters)
    )
    from_text = collect_sorted_tuples(
        run_statement(database, ROUTE_OVERVIEW_SQL_PATH.read_text(), parameters)
    )
    assert from_file == from_text != []
    injected = parameters | {"agency": "x' OR 'a'='a"}
    assert run_statement(database, ROUTE_OVERVIEW_SQL_PATH, injected).isEmpty()


def test_statements_can_query_tables_created_by_jobs(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    database.open(STOP_TIMES)
    assert collect_sorted_tuples(
        run_statement(database, "SELECT count(stop_key) FROM STOP_TIMES")
    ) == [(0,)]


def test_inventory_matches_database_files_on_disk(
    spark, small_sample, set_conf, tmp_path
):
    set_conf(PERIOD_SETTING, "day")
    Database(spark, small_sample).copy([ROUTES, READINGS], str(tmp_path / "north"))
    files = list_table_files(spark, str(tmp_path))
    assert collect_sorted_tuples(
        files.groupBy("table_schema", "stored_table").agg(F.sum("data_length"))
    ) == [
        (
            "north",
            folder.stem,
            sum(file.stat().st_size for file in folder.rglob("part-*.parquet")),
        )
        for folder in sorted((tmp_path / "north").glob("*.parquet"))
    ]
    assert collect_sorted_tuples(compute_database_sizes(files)) == [("north", 0.1)]


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_results(spark):
    def is_stored(df):
        return SharedPath(spark, df.inputFiles()[0]).exists()

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(unscoped_df)])
        assert is_stored(scoped_df)
    assert is_stored(unscoped_df) and not is_stored(scoped_df)


def test_cluster_without_shared_folder_raises():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
