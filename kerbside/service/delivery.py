"""Reconciliation of scheduled runs with observed trips as operated, missed or extra."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import MICROS_PER_SECOND
from kerbside.operators.joins import look_up
from kerbside.operators.pairing import pair_closest
from kerbside.service.timetable import (
    EARLY_S,
    LATE_S,
    MATCH_TOLERANCE_S,
    MS_PER_DAY,
    SERVICE_CLASSES,
)
from kerbside.sources.scratch import materialize

_ROUTE_DIRECTION_KEYS = ["route_tag", "direction_name"]


def get_scheduled_runs(schedule: DataFrame) -> DataFrame:
    """Return the schedule rows where a block starts or changes direction, keyed by ``run_key``."""
    # Each window partition contains one vehicle's scheduled stop times for a day.
    block_window = Window.partitionBy("route_tag", "service_class", "block_id")
    prev_direction = F.lag("direction_name").over(
        block_window.orderBy("epoch_time", "schedule_key")
    )
    return (
        schedule.dropna(subset=["block_id", "direction_name"])
        .withColumn("starts_run", ~F.col("direction_name").eqNullSafe(prev_direction))
        .filter("starts_run")
        .withColumnRenamed("schedule_key", "run_key")
        .select(
            *_ROUTE_DIRECTION_KEYS, "run_key", "block_id", "service_class", "epoch_time"
        )
    )


def departures(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Expand runs to one row per ``due_time`` on dates with trips, up to the latest trip start.

    A run that departs after midnight uses the previous day's service class.
    """
    service_day = F.pmod(F.weekday("date") - F.col("days_later"), F.lit(7))
    service_dates = (
        trips.select(F.to_date("trip_id").alias("date"))
        .distinct()
        .withColumn("days_later", F.explode(F.lit([0, 1])))
        .withColumn("service_class", F.get(F.lit(SERVICE_CLASSES), service_day))
    )
    offset_ms = F.col("epoch_time").cast("long")
    due_time = F.timestamp_millis(
        F.unix_date("date").cast("long") * MS_PER_DAY + offset_ms % MS_PER_DAY
    )
    daily_runs = runs.withColumn(
        "days_later", F.floor(offset_ms / MS_PER_DAY).cast("int")
    )
    return (
        look_up(daily_runs, service_dates, ["service_class", "days_later"])
        .select(
            *_ROUTE_DIRECTION_KEYS, "run_key", "block_id", due_time.alias("due_time")
        )
        .filter(F.col("due_time") <= trips.agg(F.max("trip_id")).scalar())
    )


def reconcile_trips(
    schedule: DataFrame, trips: DataFrame, directions: DataFrame
) -> DataFrame:
    """Match scheduled departures from ``current_cells`` one-to-one with trip summaries.

    Within each route and direction name, pairs at most ``MATCH_TOLERANCE_S`` apart are matched
    closest first. ``status`` is 'operated' for matched pairs, 'missed' for unmatched departures
    and 'extra' for unmatched trips.
    """
    direction_lookup = directions.select(
        F.col("tag").alias("direction_tag"), *_ROUTE_DIRECTION_KEYS
    )
    observed = trips.join(direction_lookup, "direction_tag", "left").select(
        *_ROUTE_DIRECTION_KEYS, "vehicle_id", "trip_id"
    )
    observed = materialize(observed)
    scheduled = departures(get_scheduled_runs(schedule), observed)
    sort_keys = ["due_time", "run_key"], ["trip_id", "vehicle_id"]

    unmatched_status = F.when(F.col("trip_id").isNull(), "missed").when(
        F.col("due_time").isNull(), "extra"
    )
    delay = (F.unix_micros("trip_id") - F.unix_micros("due_time")) / MICROS_PER_SECOND
    return pair_closest(
        scheduled, observed, _ROUTE_DIRECTION_KEYS, *sort_keys, MATCH_TOLERANCE_S
    ).select(
        unmatched_status.otherwise("operated").alias("status"),
        *scheduled.columns,
        "vehicle_id",
        "trip_id",
        delay.alias("delay_s"),
    )


def compute_delivery_rates(reconciled: DataFrame) -> DataFrame:
    """Aggregate service delivery per route and date.

    Returns counts of scheduled, missed and on-time runs, the number of extra trips and the
    share of scheduled runs operated.
    """
    status = F.col("status")
    service_date = F.to_date(F.coalesce("due_time", "trip_id"))
    return reconciled.groupBy("route_tag", service_date.alias("service_date")).agg(
        F.count("due_time").alias("scheduled"),
        F.count_if(status == "missed").alias("missed"),
        F.count_if(F.col("delay_s").between(EARLY_S, LATE_S)).alias("on_time"),
        F.count_if(status == "extra").alias("extra"),
        F.try_divide(F.count("delay_s"), F.count("due_time")).alias("operated_share"),
    )
