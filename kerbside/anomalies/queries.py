"""Anomaly detection queries over a directory of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.anomalies import delays, positions, trip_scores, validation
from kerbside.network.graph import Network
from kerbside.schemas import DIRECTIONS, DISRUPTION_LOG, READINGS, STOPS
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.trips.visits import read_legs


def slow_leg_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-to-stop legs with travel times far above their link's baseline."""
    return delays.slow_legs(materialize(read_legs(Database(spark, data_dir))))


def network_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group slow legs into incidents per direction, with their extent and total delay."""
    return delays.detect_incidents(slow_leg_anomalies(spark, data_dir))


def off_route_readings(
    spark: SparkSession, data_dir: str, *, limit_m: float = positions.OFF_ROUTE_M
) -> DataFrame:
    """Find readings far from their direction's path: detours, incorrect tags and GPS errors."""
    database = Database(spark, data_dir)
    paths = positions.build_direction_paths(Network.from_stops(database))
    return positions.detect_off_route_readings(database.read(READINGS), paths, limit_m)


def stalled_vehicles(
    spark: SparkSession, data_dir: str, *, min_duration_s: int = positions.STALL_S
) -> DataFrame:
    """Find intervals in which an in-service vehicle was stationary or its GPS was frozen."""
    return positions.detect_stalls(
        Database(spark, data_dir).read(READINGS), min_duration_s
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for path, pace and stopping anomalies, and report the main reason."""
    readings, directions, stops = map(
        Database(spark, data_dir).read, (READINGS, DIRECTIONS, STOPS)
    )
    return trip_scores.score_trips(
        trip_scores.measure_trips(readings, directions, stops)
    )


def validate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of detours, stalls and slow legs against the disruption log."""
    detectors = (off_route_readings, stalled_vehicles, slow_leg_anomalies)
    detections = run_concurrently(
        spark, [partial(detector, spark, data_dir) for detector in detectors]
    )
    disruption_log = Database(spark, data_dir).read(DISRUPTION_LOG)
    return validation.compute_alert_agreement(
        validation.build_alert_spans(*detections), disruption_log
    )
