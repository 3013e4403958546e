"""Detect off-route and stalled vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import segment_distance_m, is_valid_position
from kerbside.functions.times import seconds_between
from kerbside.network.graph import Network, with_endpoint_positions
from kerbside.sources.scratch import materialize
from kerbside.trips.segmentation import (
    READING_ORDER,
    TRIP_GAP_S,
    select_vehicle_readings,
)

OFF_ROUTE_M = 200.0
STALL_S = 600


def build_direction_paths(network: Network) -> DataFrame:
    """Return a line segment for each ride edge that has coordinates for both stops."""
    ride_edges = network.edges.filter(F.col("is_connection").isNull())
    segments = with_endpoint_positions(ride_edges, network.positions)
    return segments.select("direction_tag", "lat1", "lon1", "lat2", "lon2")


def detect_off_route_readings(
    readings: DataFrame, paths: DataFrame, limit_m: float = OFF_ROUTE_M
) -> DataFrame:
    """Return readings more than ``limit_m`` from every segment of their direction's path.

    The anti join short-circuits on the first nearby segment and drops the reading. Only the
    few remaining readings are joined to their full path to compute the minimum distance.
    """
    segments = materialize(paths.withColumnRenamed("direction_tag", "path"))
    same_direction = F.col("direction_tag") == F.col("path")
    offset = segment_distance_m(("lat", "lon"), ("lat1", "lon1"), ("lat2", "lon2"))
    return (
        readings.filter(is_valid_position())
        .join(segments, same_direction & (offset <= limit_m), "left_anti")
        # Rebalance so AQE can split skewed direction partitions in both joins.
        .hint("rebalance")
        .join(segments, same_direction)
        .groupBy(
            "reading_key", F.col("id").alias("vehicle_id"), "direction_tag", "read_time"
        )
        .agg(F.min(offset).alias("offset_meters"))
    )


def detect_stalls(readings: DataFrame, min_duration_s: int = STALL_S) -> DataFrame:
    """Return intervals in which an in-service vehicle kept reporting exactly the same position."""
    in_service = (
        select_vehicle_readings(readings)
        .dropna(subset=["direction_tag"])
        .filter(is_valid_position())
    )
    ordered = READING_ORDER.prepare(in_service)
    ordered = READING_ORDER.with_neighbours(ordered, "lat", "lon", "read_time")
    is_stationary = (
        (F.col("previous.lat") == F.col("lat"))
        & (F.col("previous.lon") == F.col("lon"))
        & (seconds_between("previous.read_time", "read_time") < TRIP_GAP_S)
    )
    first_reading = F.min(
        F.struct("read_time", "reading_key", "lat", "lon", "direction_tag")
    )
    return (
        READING_ORDER.with_running_sum(
            ordered, "spell", F.when(is_stationary, 0).otherwise(1)
        )
        .groupBy("vehicle_id", "spell")
        .agg(
            first_reading.alias("first"),
            F.max("read_time").alias("end_time"),
            F.count("*").alias("readings"),
        )
        .select(
            "vehicle_id",
            F.col("first.read_time").alias("start_time"),
            "end_time",
            seconds_between("first.read_time", "end_time").alias("duration_s"),
            "readings",
            "first.lat",
            "first.lon",
            "first.direction_tag",
        )
        .filter(F.col("duration_s") >= min_duration_s)
    )
