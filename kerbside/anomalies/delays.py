"""Detect abnormally slow legs and group them into incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.quantiles import lower_median
from kerbside.functions.times import add_seconds
from kerbside.operators.joins import look_up
from kerbside.operators.ordering import Ordering
from kerbside.sources.scratch import materialize

# Minimum sample size per link for outlier detection.
MIN_LEGS = 10
# A leg is slow if it exceeds its link's median by more than both thresholds.
MIN_EXCESS_S = 60
MIN_EXCESS_DEVIATIONS = 5

# Maximum gap between consecutive slow legs in an incident, and minimum legs per incident.
INCIDENT_GAP_S = 1800
MIN_INCIDENT_LEGS = 2

_LINK_KEYS = ["direction_tag", "stop_tag1", "stop_tag2"]
_DIRECTION_ORDERING = Ordering(keys=["direction_tag"], order=["depart_time"])


def slow_legs(legs: DataFrame) -> DataFrame:
    """Return legs far above their link's ``median_s``, relative to its median absolute deviation.

    Using medians prevents outliers from inflating the baseline. ``legs`` is scanned three
    times, so pass a stored or materialized DataFrame.
    """
    medians = (
        legs.groupBy(*_LINK_KEYS)
        .agg(lower_median("travel_s").alias("median_s"), F.count("*").alias("legs"))
        .filter(F.col("legs") >= MIN_LEGS)
    )
    excess = F.col("travel_s") - F.col("median_s")
    baselines = (
        look_up(legs, medians, _LINK_KEYS)
        .withColumn("deviation", F.abs(excess))
        .groupBy(*_LINK_KEYS, "median_s")
        .agg(lower_median("deviation").alias("mad_s"))
    )
    return (
        look_up(legs, baselines, _LINK_KEYS)
        .filter(
            (excess > MIN_EXCESS_S) & (excess > MIN_EXCESS_DEVIATIONS * F.col("mad_s"))
        )
        .select(*legs.columns, "median_s", "mad_s", excess.alias("excess_s"))
    )


def detect_incidents(delayed_legs: DataFrame) -> DataFrame:
    """Sessionize ``slow_legs`` by direction into incidents, with their extent and total delay."""
    ordered = _DIRECTION_ORDERING.with_neighbours(
        _DIRECTION_ORDERING.prepare(materialize(delayed_legs)), "depart_time"
    )
    gap_cutoff = add_seconds("previous.depart_time", F.lit(INCIDENT_GAP_S))
    is_incident_start = gap_cutoff.isNull() | (F.col("depart_time") > gap_cutoff)
    return (
        _DIRECTION_ORDERING.with_latest_mark(ordered, "start_time", is_incident_start)
        .groupBy("direction_tag", "start_time")
        .agg(
            F.max(add_seconds("depart_time", F.col("travel_s"))).alias("end_time"),
            F.count("*").alias("slow_legs"),
            F.count_distinct("vehicle_id").alias("vehicles_hit"),
            F.min("stop_order").alias("first_stop_order"),
            F.max("stop_order").alias("last_stop_order"),
            F.sum("excess_s").alias("lost_s"),
        )
        .filter(F.col("slow_legs") >= MIN_INCIDENT_LEGS)
    )
