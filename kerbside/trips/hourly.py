"""Compute the trips ending in each clock hour, exactly as if each hour were segmented separately.

An hour's window includes all readings within an offset of it, so a reading affects several hours.
Nearly all trips are unaffected by the window boundaries. Each vehicle is therefore segmented once,
and an hour is recomputed separately only for vehicles whose trips may depend on those boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import add_seconds, time_bucket
from kerbside.operators.joins import join_with_bloom_filter
from kerbside.sources.scratch import materialize, materialize_and_measure
from kerbside.trips.segmentation import (
    READING_ORDER,
    TRIP_COLUMNS,
    TRIP_GAP_S,
    label_trips,
)

VEHICLE_HOUR = ["interval_start", "vehicle_id"]

_HOUR_S = 3600


def explode_by_hour(readings: DataFrame, offset_s: int) -> DataFrame:
    """Explode each reading into one row per hour (``interval_start``) whose trips it can affect."""
    bounds = (add_seconds("read_time", F.lit(shift)) for shift in (-offset_s, offset_s))
    hours = F.sequence(*(time_bucket(bound, _HOUR_S) for bound in bounds))
    exploded = readings.withColumn("hour", F.explode(hours))
    hour_start = F.timestamp_seconds(F.col("hour") * _HOUR_S)
    return exploded.withColumn("interval_start", hour_start).drop("hour")


def hourly_trips(
    readings: DataFrame,
    offset_s: int,
    filter_hours: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute ``trip_readings`` per ``interval_start`` from ``select_vehicle_readings`` output.

    ``filter_hours`` filters a DataFrame by ``VEHICLE_HOUR``. ``readings`` is scanned several times,
    and must include all readings within the offset of the selected vehicle-hours.
    """
    if offset_s < TRIP_GAP_S:
        return _segment_trips_per_hour(
            filter_hours(explode_by_hour(readings, offset_s))
        )
    labelled = label_trips(readings).withColumn("interval_start", _trip_end_hour())
    all_trips = materialize(labelled.select("interval_start", *TRIP_COLUMNS).distinct())
    sensitive_hours, metrics = materialize_and_measure(
        _find_boundary_sensitive_hours(readings, all_trips, offset_s), n=F.count("*")
    )
    if not metrics["n"]:
        return filter_hours(all_trips)
    recomputed = _segment_trips_per_hour(
        join_with_bloom_filter(
            explode_by_hour(readings, offset_s),
            sensitive_hours,
            VEHICLE_HOUR,
            "left_semi",
        )
    )
    return filter_hours(
        join_with_bloom_filter(
            all_trips, sensitive_hours, VEHICLE_HOUR, "left_anti"
        ).unionByName(recomputed)
    )


def _trip_end_hour() -> Column:
    return F.date_trunc("hour", "trip_end")


def _segment_trips_per_hour(exploded: DataFrame) -> DataFrame:
    labelled = label_trips(
        materialize(exploded), READING_ORDER.within("interval_start")
    )
    trips_ending_in_hour = labelled.filter(_trip_end_hour() == F.col("interval_start"))
    return materialize(
        trips_ending_in_hour.select("interval_start", *TRIP_COLUMNS).distinct()
    )


def _find_boundary_sensitive_hours(
    readings: DataFrame, trips: DataFrame, offset_s: int
) -> DataFrame:
    """Find the vehicle-hours whose trips might differ if segmented from the hour's window alone.

    A trip's start and end depend only on the repaired readings within ``TRIP_GAP_S`` of it. For the
    results to match, that range around the hour and its trips must lie inside the window, and must
    not contain a reading that was repaired using a neighbour outside the window.
    """
    read_time = F.col("read_time")
    previous_tag = F.col("previous.direction_tag")
    window_start = add_seconds("interval_start", F.lit(-offset_s))
    window_end = add_seconds("interval_start", F.lit(_HOUR_S + offset_s))
    repaired = (
        READING_ORDER.with_neighbours(
            READING_ORDER.prepare(readings), "direction_tag", "read_time"
        )
        .filter(F.col("previous").isNotNull() & F.col("next").isNotNull())
        .filter(previous_tag.eqNullSafe(F.col("next.direction_tag")))
        .filter(~previous_tag.eqNullSafe(F.col("direction_tag")))
    )
    crosses_boundary = (F.col("previous.read_time") < window_start) | (
        F.col("next.read_time") >= window_end
    )
    boundary_repairs = (
        explode_by_hour(repaired, offset_s)
        .filter(crosses_boundary)
        .select(*VEHICLE_HOUR, read_time)
    )

    first_trip_starts = trips.groupBy(*VEHICLE_HOUR).agg(
        F.min("trip_id").alias("first")
    )
    range_start = add_seconds(F.least("first", "interval_start"), F.lit(-TRIP_GAP_S))
    range_end = add_seconds("interval_start", F.lit(_HOUR_S + TRIP_GAP_S))
    is_sensitive = (range_start < window_start) | read_time.between(
        range_start, range_end
    )
    return (
        first_trip_starts.join(boundary_repairs, VEHICLE_HOUR, "full")
        .filter(is_sensitive)
        .select(*VEHICLE_HOUR)
        .distinct()
    )
