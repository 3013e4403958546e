"""Test hourly trips against a reference that segments each hour independently."""

import random

import pytest
from pyspark.sql import functions as F

from kerbside.schemas import READINGS
from kerbside.trips import hourly
from kerbside.trips.segmentation import (
    TRIP_COLUMNS,
    label_trips,
    select_vehicle_readings,
)
from tests.support import at, make_dataframe, collect_sorted_tuples


def readings(spark, reports):
    rows = [
        {
            "reading_key": str(n),
            "id": str(vehicle),
            "read_time": at(time),
            "direction_tag": tag,
        }
        for n, (vehicle, time, tag) in enumerate(reports)
    ]
    return select_vehicle_readings(make_dataframe(spark, READINGS, rows))


@pytest.mark.parametrize("offset_s", [300, 600, 5400])
def test_matches_per_hour_segmentation_with_long_trips_gaps_and_direction_changes(
    spark, offset_s
):
    rng, reports = random.Random(offset_s), []
    for vehicle in range(60):
        time, tag = 0, "A"
        gaps = [0, 60, 60, 300, 300, 540] * (1 + vehicle % 9) + [600, 3600, 7200]
        for _ in range(150):
            time += rng.choice(gaps)
            tag = rng.choice(["A", "B", None]) if rng.random() < 0.05 else tag
            reported_tag = (
                rng.choice(["A", "B", None])
                if rng.random() < 0.03 * (vehicle % 10)
                else tag
            )
            reports.append((vehicle, time, reported_tag))
    readings_df = readings(spark, reports)
    exploded_df = hourly.explode_by_hour(readings_df, offset_s).withColumn(
        "vehicle_id", F.struct(*hourly.VEHICLE_HOUR)
    )
    expected_df = (
        label_trips(exploded_df)
        .filter(F.date_trunc("hour", "trip_end") == F.col("interval_start"))
        .select("vehicle_id.*", *TRIP_COLUMNS[1:])
    )
    assert collect_sorted_tuples(
        hourly.hourly_trips(readings_df, offset_s)
    ) == collect_sorted_tuples(expected_df.distinct())


def test_regular_readings_are_segmented_once_not_per_hour(spark, monkeypatch):
    row_counts = []

    def label_trips_spy(df, *ordering):
        row_counts.append(df.count())
        return label_trips(df, *ordering)

    monkeypatch.setattr(hourly, "label_trips", label_trips_spy)
    readings_df = readings(
        spark, [("v", 60 * minute, "AB"[minute // 30 % 2]) for minute in range(600)]
    )
    assert hourly.hourly_trips(readings_df, 3 * 3600).count() == sum(row_counts) == 600
