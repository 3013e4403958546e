"""Rider wait-time metrics: headways at stops and transfer waits between routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import add_seconds, seconds_between
from kerbside.network.lookups import get_direction_routes
from kerbside.operators.joins import join_next_event, look_up
from kerbside.operators.ordering import Ordering
from kerbside.sources.scratch import materialize

# Gaps between vehicles longer than this are service breaks and are excluded from headways.
SERVICE_BREAK_S = 3600
# Headways shorter than this count as bunching.
BUNCHING_THRESHOLD_S = 120

# Minimum time needed to change vehicles, and maximum wait before a transfer counts as missed.
MIN_TRANSFER_S = 120
MAX_WAIT_S = 1800

_STOP_VISIT_ORDERING = Ordering(keys=["stop_key"], order=["visit_time"])


def headways(visits: DataFrame) -> DataFrame:
    """Compute headway statistics per stop and hour of day.

    ``expected_wait_s`` is the mean wait for a rider arriving at a random time. It exceeds half
    the mean headway when headways are uneven, because more riders arrive during long gaps.
    """
    arrivals = materialize(visits.select("stop_key", "direction_tag", "visit_time"))
    headway = F.col("gap_s")
    return (
        _STOP_VISIT_ORDERING.with_neighbours(
            _STOP_VISIT_ORDERING.prepare(arrivals), "visit_time"
        )
        .withColumn("gap_s", seconds_between("previous.visit_time", "visit_time"))
        .filter(headway <= SERVICE_BREAK_S)
        .groupBy("stop_key", F.hour("visit_time").alias("hour"), "direction_tag")
        .agg(
            F.count("*").alias("headways"),
            F.avg(headway).alias("mean_headway_s"),
            F.count_if(headway < BUNCHING_THRESHOLD_S).alias("bunched"),
            F.try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "expected_wait_s"
            ),
        )
    )


def transfers(
    visits: DataFrame, directions: DataFrame, connections: DataFrame
) -> DataFrame:
    """Compute transfer wait statistics per pair of stops on different routes.

    The stops must share a tag or be linked by a walking connection.
    """
    arrivals = materialize(
        visits.filter(F.col("stop_tag").isNotNull())
        .join(get_direction_routes(directions), "direction_tag")
        .groupBy("stop_key", "stop_tag", "route_tag", "visit_time")
        .agg(F.count("*").alias("vehicles"))
    )
    candidates = look_up(
        arrivals.select(
            F.col("stop_key").alias("from_stop_key"), "visit_time", "vehicles"
        ),
        _find_candidate_transfers(arrivals, connections),
        "from_stop_key",
    )
    with_next_arrival = join_next_event(
        candidates.withColumn(
            "ready_time", add_seconds("visit_time", F.lit(MIN_TRANSFER_S))
        ),
        arrivals.select("stop_key", "visit_time").toDF("to_stop_key", "onward_time"),
        keys=["to_stop_key"],
        probe_time="ready_time",
        event_time="onward_time",
        horizon_s=MAX_WAIT_S,
    )

    elapsed = seconds_between("visit_time", "onward_time")
    wait = F.when(elapsed <= MAX_WAIT_S, elapsed)
    vehicle_count = F.col("vehicles")
    successful_transfers = F.sum(F.when(wait.isNotNull(), vehicle_count))
    return (
        with_next_arrival.groupBy("from_stop_key", "to_stop_key")
        .agg(
            F.sum(vehicle_count).alias("arrivals"),
            successful_transfers.alias("caught"),
            (F.sum(wait * vehicle_count) / successful_transfers).alias("mean_wait_s"),
            F.max(wait).alias("max_wait_s"),
        )
        .filter(F.col("caught").isNotNull())
    )


def _find_candidate_transfers(arrivals: DataFrame, connections: DataFrame) -> DataFrame:
    stops = arrivals.select("stop_key", "stop_tag", "route_tag").distinct()
    same_stop_pairs = stops.select(
        F.col("stop_tag").alias("stop1"), F.col("stop_tag").alias("stop2")
    )
    stop_pairs = connections.select("stop1", "stop2").unionByName(
        same_stop_pairs.distinct()
    )
    return (
        stops.toDF("from_stop_key", "stop1", "from_route")
        .join(stop_pairs, "stop1")
        .join(stops.toDF("to_stop_key", "stop2", "to_route"), "stop2")
        .filter(F.col("from_route") != F.col("to_route"))
        .select("from_stop_key", "to_stop_key")
    )
