"""Test that streams match batch results despite late data, duplicates, failures and restarts."""

import json
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbside.schemas import (
    READINGS,
    RESPONSES,
)
from kerbside.session import GROUP_LIMIT_SETTING
from kerbside.sources import feed
from kerbside.sources.database import Database
from kerbside.streaming import loads, monitors, trips
from kerbside.streaming.runner import follow
from tests.support import (
    assert_matches_definition,
    at,
    make_dataframe,
    collect_sorted_tuples,
)

HOUR = 3600


def run_with_injected_failure(make_stream, database, handler, batch_writers):
    """Restart the stream for each batch. The second fails after processing but before commit."""

    def fail_before_commit(database, batch):
        handler(database, batch)
        raise OSError("stopped before the batch was committed")

    for batch_index, write_batch in enumerate(batch_writers):
        write_batch()
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped before"):
                follow(
                    make_stream(), database, "test", fail_before_commit
                ).awaitTermination()
        follow(make_stream(), database, "test", handler).awaitTermination()


def test_daily_trips_match_the_batch_result_after_late_readings(
    spark, odd_tables, tmp_path
):
    readings = Database(spark, odd_tables).read(READINGS)
    landing_dir = str(tmp_path / "landing")
    database = Database(spark, str(tmp_path / "db"))
    is_late = F.col("id").eqNullSafe("hot") & (
        F.pmod(F.hash("reading_key"), F.lit(4)) == 0
    )
    is_early = (F.day("read_time") < 26).eqNullSafe(True)
    run_with_injected_failure(
        lambda: spark.readStream.schema(READINGS.schema).parquet(landing_dir),
        database,
        trips.emit_trips,
        [
            partial(readings.filter(batch_filter).write.parquet, landing_dir, "append")
            for batch_filter in (is_early & ~is_late, ~is_early & ~is_late, is_late)
        ],
    )
    assert_matches_definition(
        database.read(trips.DAILY_TRIPS), "incremental_trips", odd_tables
    )


def test_day_is_emitted_at_cutoff_and_late_reading_can_retract_trip(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    midnight = 16 * HOUR

    def process_batch(vehicle, *times):
        rows = [
            {
                "reading_key": f"{t}",
                "id": vehicle,
                "direction_tag": "A",
                "read_time": at(t),
            }
            for t in times
        ]
        trips.emit_trips(database, make_dataframe(spark, READINGS, rows))
        return database.read(trips.DAILY_TRIPS).count()

    assert (
        process_batch("v", midnight - 120, midnight - 60, midnight + 3 * HOUR - 1) == 0
    )
    assert process_batch(None, midnight + 3 * HOUR) == 2
    assert process_batch("v", midnight) == 0


def polls(spark, *reports):
    """Build synthetic poll responses from (vehicle, seconds, age, speed) tuples."""
    rows = [
        {
            "response_id": response_id,
            "endpoint": feed.VEHICLE_POLL,
            "fetched_at": at(seconds + age),
            "payload": json.dumps(
                {
                    "vehicle": {
                        "id": id_,
                        "dirTag": "A",
                        "secsSinceReport": age,
                        "speedKmHr": speed,
                    }
                }
            ),
        }
        for response_id, (id_, seconds, age, speed) in enumerate(reports)
    ]
    return make_dataframe(spark, RESPONSES, rows)


def test_late_reports_split_and_then_remove_a_gap(spark, tmp_path):
    database = Database(spark, str(tmp_path))

    def process_batch(*reports):
        monitors.track_silences(
            database, polls(spark, *((*report, 0, 0) for report in reports))
        )
        return collect_sorted_tuples(monitors.read_gaps(database))

    open_gap = ("quiet", at(0), None, 1200)
    assert process_batch(("v", 0), ("v", 1200), ("quiet", 0)) == [
        open_gap,
        ("v", at(0), at(1200), 1200),
    ]
    assert process_batch(("v", 600)) == [
        open_gap,
        ("v", at(0), at(600), 600),
        ("v", at(600), at(1200), 600),
    ]
    assert process_batch(("v", 1), ("v", 1199)) == [open_gap]


def test_later_poll_retracts_alert(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    baseline_speeds = spark.createDataFrame(
        [("A", 20.0)], ["direction_tag", "usual_kmh"]
    )

    def process_batch(*reports):
        monitors.raise_slowdown_alerts(
            database, polls(spark, *reports), baseline_speeds
        )
        return collect_sorted_tuples(database.read(monitors.SLOWDOWN_ALERTS))

    expected_alerts = [("A", at(0), 5, 9.0, 20.0)]
    assert (
        process_batch(*(("v", 60 * minute, 5, 9) for minute in range(5)))
        == expected_alerts
    )
    assert process_batch(("v", 0, 4, 14)) == expected_alerts
    assert process_batch(("v", 0, 6, 14)) == []


def test_batch_is_deduplicated_against_candidate_readings_only(
    spark, tmp_path, set_conf, monkeypatch
):
    def make_batch(vehicles):
        rows = [
            {"reading_key": f"{vehicle}_{n}", "id": vehicle, "read_time": at(60 * n)}
            for vehicle in vehicles
            for n in range(20)
        ]
        return make_dataframe(spark, READINGS, rows)

    set_conf(GROUP_LIMIT_SETTING, 100)
    database = Database(spark, str(tmp_path))
    first_batch = make_batch([None, *map(str, range(99))])
    trips.emit_trips(database, first_batch)
    original_distinct = type(first_batch).distinct
    input_counts = []

    def distinct_spy(df):
        input_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(type(first_batch), "distinct", distinct_spy)
    trips.emit_trips(database, make_batch([None, "7", "new"]))
    keys = collect_sorted_tuples(database.read(trips.RECEIVED_READINGS), "reading_key")
    assert len(keys) == len(set(keys)) == 2020
    assert max(input_counts) < 400
