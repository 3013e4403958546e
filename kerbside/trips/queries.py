"""Trip and stop-time jobs over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.network.graph import Network, pair_consecutive_stops
from kerbside.schemas import READINGS, STOPS, VALIDATION_READINGS
from kerbside.session import run_concurrently
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.trips import interpolation, map_matching, movement, segmentation, visits
from kerbside.trips.tracks import Tracks


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and implied speed between each vehicle's consecutive readings."""
    return movement.compute_movements(Database(spark, data_dir).read(READINGS))


def repair_direction_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's direction before and after isolated flips and holes are repaired."""
    return segmentation.repair_directions(Database(spark, data_dir).read(READINGS))


def trip_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that start a trip, numbered per vehicle."""
    return segmentation.number_trip_starts(Database(spark, data_dir).read(READINGS))


def segment_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    left: datetime = datetime(2024, 1, 21, 6),
    right: datetime = datetime(2024, 1, 30, 15),
    offset_hours: float = segmentation.OFFSET_HOURS,
) -> DataFrame:
    """Return the readings of trips that end in an interval, labelled with their trip ID."""
    interval = segmentation.Interval(left, right, offset_hours)
    readings = Database(spark, data_dir).read(READINGS, *interval.padded)
    return segmentation.trip_readings(readings, interval)


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction, duration, distance and following layover of every trip."""
    return movement.summarise_trips(Database(spark, data_dir).read(READINGS))


def predict_stop_times(
    spark: SparkSession,
    data_dir: str,
    *,
    left: datetime | None = None,
    right: datetime | None = None,
    offset_hours: float = segmentation.OFFSET_HOURS,
) -> DataFrame:
    """Estimate when each trip passed each stop of its direction from the three nearest readings.

    If ``left`` and ``right`` are given, only trips that end in that interval are included. They are
    segmented from the readings within ``offset_hours`` of it, which should exceed the longest trip.
    """
    if (left is None) != (right is None):
        raise ValueError("give both left and right, or neither")
    interval = segmentation.Interval(left, right, offset_hours) if left else None
    return visits.read_stop_times(Database(spark, data_dir), interval)


def validate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of passing-time estimates against the watch list's validation readings."""
    database = Database(spark, data_dir)
    tracks = Tracks.from_readings(database.read(READINGS))
    return visits.compute_estimation_errors(tracks, database.read(VALIDATION_READINGS))


def map_match_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match trip readings to their direction's path, handling GPS jumps, loops and detours."""
    tracks, segments = _read_tracks_and_segments(Database(spark, data_dir))
    return map_matching.match_tracks(tracks, map_matching.build_ordered_paths(segments))


def matched_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate when each trip passed the stops along its map-matched track."""
    tracks, segments = _read_tracks_and_segments(Database(spark, data_dir))
    stops = materialize(interpolation.compute_stop_distances(segments))
    matched = map_matching.match_tracks(
        tracks, interpolation.build_continuous_paths(stops)
    )
    return interpolation.interpolate_stop_times(matched, stops)


def leg_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's travel times between consecutive stops."""
    return visits.read_legs(Database(spark, data_dir))


def _read_tracks_and_segments(database: Database) -> tuple[Tracks, DataFrame]:
    def read_tracks() -> Tracks:
        trip_rows = segmentation.prepare_trip_readings(database.read(READINGS))
        return Tracks.from_trip_rows(trip_rows, map_matching.PAGE_SIZE)

    tracks, network = run_concurrently(
        database.spark, [read_tracks, lambda: Network.from_stops(database)]
    )
    return tracks, map_matching.build_segment_geometries(
        network, pair_consecutive_stops(database.read(STOPS))
    )
