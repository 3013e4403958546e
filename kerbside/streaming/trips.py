"""Batch handler that writes trips partitioned by their end date."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import add_seconds
from kerbside.operators.joins import join_with_bloom_filter, split_by_keys
from kerbside.operators.ordering import Ordering
from kerbside.schemas import DOUBLE, TEXT, TIMESTAMP, TableSpec, columns
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.sources.table import Table
from kerbside.trips.segmentation import (
    OFFSET_HOURS,
    READING_ORDER,
    label_trips,
    select_vehicle_readings,
)

RECEIVED_READINGS = TableSpec(
    "daily_trips_readings",
    columns(
        reading_key=TEXT,
        id=TEXT,
        read_time=TIMESTAMP,
        direction_tag=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
    ),
    key=("reading_key", "read_time"),
    time="read_time",
)

DAILY_TRIPS = TableSpec(
    "daily_trips",
    columns(
        interval_start=TIMESTAMP,
        vehicle_id=TEXT,
        direction_tag=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        read_time=TIMESTAMP,
        trip_id=TIMESTAMP,
    ),
    key=("interval_start", "vehicle_id", "direction_tag", "lat", "lon", "read_time"),
    time="interval_start",
    period="day",
)

_OFFSET_S = OFFSET_HOURS * 3600
_VEHICLE_DAY = ["interval_start", "vehicle_id"]
_DAY_ORDER = Ordering(keys=_VEHICLE_DAY, order=READING_ORDER.order)


def emit_trips(database: Database, readings: DataFrame) -> None:
    """Ingest a batch of readings and update ``DAILY_TRIPS``.

    A day closes once a reading has been seen from ``OFFSET_HOURS`` after its end, and is then
    written in full. A late reading triggers recomputation of that day only for its own vehicle.
    """
    readings_table = database.open(RECEIVED_READINGS)
    trips_table = database.open(DAILY_TRIPS)
    affected_dates = F.sequence(
        F.to_date(add_seconds("read_time", F.lit(-_OFFSET_S))),
        F.to_date(add_seconds("read_time", F.lit(_OFFSET_S))),
    )
    valid_readings = readings.filter(F.col("read_time").isNotNull()).select(
        *RECEIVED_READINGS.columns
    )
    metrics = valid_readings.agg(
        F.count("*").alias("rows"),
        F.flatten(F.collect_set(affected_dates.cast("array<string>"))).alias("days"),
        F.collect_set(readings_table.partition).alias("partitions"),
    ).first()
    readings_table.rewrite(
        partial(_union_and_deduplicate, valid_readings),
        metrics["partitions"],
        metrics["rows"],
    )

    written_days = set(trips_table.dated_partitions())
    newly_closed_days = _get_closed_days(readings_table) - written_days
    pending_days = newly_closed_days | (written_days & set(metrics["days"]))
    if not pending_days:
        return

    def explode_by_day(df: DataFrame) -> DataFrame:
        """Explode each reading into one row per pending day whose trips it can affect."""
        exploded = select_vehicle_readings(df).withColumn(
            "date", F.explode(affected_dates)
        )
        filtered = exploded.filter(_date_in(pending_days))
        return filtered.withColumn("interval_start", F.col("date").cast("timestamp"))

    days_to_read = _include_adjacent_days(pending_days)
    candidates = explode_by_day(
        readings_table.read(
            {
                p
                for p in readings_table.dated_partitions()
                if _partition_day(p) in days_to_read
            }
        )
    )
    changed_keys = materialize(
        explode_by_day(valid_readings).select(*_VEHICLE_DAY).distinct()
    )
    is_new = _date_in(newly_closed_days)
    to_reprocess = join_with_bloom_filter(
        candidates.filter(~is_new), changed_keys, _VEHICLE_DAY, "left_semi"
    )
    pending_readings = candidates.filter(is_new).unionByName(to_reprocess)
    trips_ending_in_day = label_trips(pending_readings, _DAY_ORDER).filter(
        F.to_date("trip_end") == F.col("date")
    )
    updates = trips_ending_in_day.select(*DAILY_TRIPS.columns).distinct()

    def replace_vehicle_days(stored: DataFrame) -> DataFrame:
        return join_with_bloom_filter(
            stored, changed_keys, _VEHICLE_DAY, "left_anti"
        ).unionByName(updates)

    trips_table.rewrite(replace_vehicle_days, pending_days, metrics["rows"])


def _union_and_deduplicate(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Union and deduplicate readings. Duplicates can only occur within one vehicle and hour."""
    hour = F.date_trunc("hour", "read_time").alias("hour")
    matched, unmatched = split_by_keys(
        stored.select("*", hour), batch.select("id", hour).distinct()
    )
    return matched.drop("hour").union(batch).distinct().union(unmatched.drop("hour"))


def _get_closed_days(readings_table: Table) -> set[str]:
    partitions = readings_table.dated_partitions()
    watermark_date = F.to_date(add_seconds(F.max("read_time"), F.lit(-_OFFSET_S))).cast(
        "string"
    )
    first_open_day = readings_table.read(partitions[-1:]).agg(watermark_date).first()[0]
    return {
        day
        for day in map(_partition_day, partitions)
        if first_open_day and day < first_open_day
    }


def _partition_day(partition: str) -> str:
    return partition.partition("T")[0]


def _date_in(days: set[str]) -> Column:
    return F.col("date").isin(*(F.to_date(F.lit(day)) for day in sorted(days)))


def _include_adjacent_days(days: set[str]) -> set[str]:
    return {str(np.datetime64(day) + offset) for day in days for offset in (-1, 0, 1)}
