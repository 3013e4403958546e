"""Route, direction and vehicle usage metrics, all computed from trip summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import (
    PEAK_PERIODS,
    is_weekend,
    period_of_day,
    seconds_between,
)
from kerbside.network.lookups import get_direction_routes
from kerbside.operators.joins import look_up
from kerbside.operators.ordering import Ordering
from kerbside.sources.scratch import materialize

# Trips that start before this hour are early runs.
EARLY_BEFORE_HOUR = 6

MAX_LAYOVER_S = 1800

# Start events sort before end events at the same timestamp because trip intervals are inclusive.
_ROUTE_EVENT_ORDERING = Ordering(keys=["route_tag"], order=["time", "is_end"])


def count_concurrent_trips(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """Return each trip's start ``time`` and the number of active trips on its route at that time.

    The count, ``under_way``, is a running sum over start and end events, avoiding a self-join.
    """

    def build_event(time_col: str, is_end: bool) -> Column:
        return F.struct(F.col(time_col).alias("time"), F.lit(is_end).alias("is_end"))

    boundary_events = F.inline(
        F.array(build_event("trip_id", False), build_event("trip_end", True))
    )
    events = materialize(
        trips.join(get_direction_routes(directions), "direction_tag").select(
            "route_tag", "vehicle_id", "duration_s", boundary_events
        )
    )
    delta = F.when(F.col("is_end"), -1).otherwise(1)
    running_counts = _ROUTE_EVENT_ORDERING.with_running_sum(
        _ROUTE_EVENT_ORDERING.prepare(events), "under_way", delta
    )
    return running_counts.filter(~F.col("is_end"))


def compute_vehicle_demand(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """Compute trip and vehicle counts, service time and peak concurrent trips per route and day."""
    return (
        count_concurrent_trips(trips, directions)
        .groupBy("route_tag", F.to_date("time").alias("service_date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("vehicle_id").alias("vehicles_used"),
            F.sum("duration_s").alias("service_s"),
            F.max("under_way").alias("peak_vehicles"),
            F.min_by("time", F.struct(-F.col("under_way"), "time")).alias("peak_time"),
        )
    )


def summarise_direction_usage(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """Summarise each direction's trip start times and its share of the route's trips.

    Main directions operate all day, utility runs only in the early morning and supplemental
    runs only at rush hour.
    """
    is_peak = ~is_weekend("trip_id") & period_of_day("trip_id").isin(*PEAK_PERIODS)
    trip_counts = trips.groupBy("direction_tag").agg(
        F.count("*").alias("trips"),
        F.size(F.collect_set(F.to_date("trip_id"))).cast("long").alias("active_days"),
        F.count_if(F.hour("trip_id") < EARLY_BEFORE_HOUR).alias("early_trips"),
        F.count_if(is_peak).alias("rush_trips"),
    )
    all_directions = directions.select(F.col("tag").alias("direction_tag"), "route_tag")
    usage = materialize(
        all_directions.join(trip_counts, "direction_tag", "left").fillna(0)
    )
    route_totals = usage.groupBy("route_tag").agg(F.sum("trips").alias("route_trips"))
    route_share = F.try_divide("trips", "route_trips").alias("route_share")
    return look_up(usage, route_totals, "route_tag", "left").select(
        *usage.columns, route_share
    )


def summarise_vehicle_duties(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """Summarise duty span, service time and layover time per vehicle and trip start date.

    ``utilisation`` is service time divided by the span from first start to last end. Gaps
    longer than ``MAX_LAYOVER_S`` are treated as off duty and excluded from layover time.
    """
    layover = F.when(F.col("layover_s") <= MAX_LAYOVER_S, F.col("layover_s")).otherwise(
        0
    )
    duty_span = seconds_between("first_start", "last_end")
    return (
        trips.join(get_direction_routes(directions), "direction_tag", "left")
        .groupBy("vehicle_id", F.to_date("trip_id").alias("service_date"))
        .agg(
            F.min("trip_id").alias("first_start"),
            F.max("trip_end").alias("last_end"),
            F.count("*").alias("trips"),
            F.count_distinct("route_tag").alias("routes"),
            F.sum("duration_s").alias("service_s"),
            F.sum(layover).alias("layover_s"),
        )
        .withColumn("utilisation", F.try_divide("service_s", duty_span))
    )
