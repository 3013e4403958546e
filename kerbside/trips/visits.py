"""Stop visits, the legs between them, and error metrics for their estimated times."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.quantiles import quantile
from kerbside.functions.times import MICROS_PER_SECOND, to_datetime, seconds_between
from kerbside.operators.joins import join_covering_intervals
from kerbside.schemas import (
    DIRECTIONS,
    DOUBLE,
    INT,
    READINGS,
    STOPS,
    TEXT,
    TIMESTAMP,
    TableSpec,
    columns,
)
from kerbside.sources.database import Database
from kerbside.trips.segmentation import Interval
from kerbside.trips.tracks import TRACK, Tracks
from kerbside.trips.whole_trips import read_overlapping_trips

# A stop counts as visited if a track came closer than this (Manhattan distance, in degrees).
VISIT_DISTANCE_THRESHOLD = 0.005

# Set this to "true" to have visit and leg jobs read the table written by ``store_stop_times``
# instead of each re-segmenting the trips. Readings loaded since that write are not included.
USE_STORED_STOP_TIMES_SETTING = "spark.kerbside.useStoredStopTimes"

STOP_TIMES = TableSpec(
    "stop_times",
    columns(
        vehicle_id=TEXT,
        direction_tag=TEXT,
        trip_id=TIMESTAMP,
        stop_key=TEXT,
        stop_tag=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        stop_order=INT,
        seconds_into_trip=DOUBLE,
        visit_time=TIMESTAMP,
        nearest_d=DOUBLE,
    ),
    key=(*TRACK, "stop_key"),
    time="trip_id",
    period="day",
)


def stop_times(tracks: Tracks, directions: DataFrame, stops: DataFrame) -> DataFrame:
    """Estimate when each track passed every geolocated stop of its direction, visited or not."""
    direction_tags = directions.select(F.col("tag").alias("direction_tag"))
    targets = (
        stops.filter(is_valid_position())
        .join(direction_tags, "direction_tag", "left_semi")
        .select(
            "direction_tag",
            "stop_key",
            F.col("tag").alias("stop_tag"),
            "lat",
            "lon",
            F.col("stop_along_direction").alias("stop_order"),
        )
    )
    return tracks.passing_times(targets, on=["direction_tag"])


def filter_visits(estimated_times: DataFrame) -> DataFrame:
    """Filter ``stop_times`` to rows where the vehicle came near enough to count as a visit."""
    return estimated_times.filter(F.col("nearest_d") < VISIT_DISTANCE_THRESHOLD)


def compute_legs(visits: DataFrame) -> DataFrame:
    """Compute each track's travel times between consecutive stops of its direction.

    Stops are deduplicated by ``stop_order``, keeping the smallest tag. No leg is produced across
    a gap in the sequence or when the travel time is not positive.
    """
    # Each window partition has one row per stop of one direction, regardless of reading count.
    track_window = Window.partitionBy(*TRACK).orderBy(
        "stop_order", "stop_tag", "stop_key"
    )
    stop_order = F.col("stop_order")
    return (
        visits.filter(F.col("stop_tag").isNotNull() & stop_order.isNotNull())
        .withColumn(
            "repeated", F.lag(stop_order).over(track_window).eqNullSafe(stop_order)
        )
        .filter(~F.col("repeated"))
        .withColumn(
            "next",
            F.lead(F.struct(stop_order, "stop_tag", "visit_time")).over(track_window),
        )
        .filter(F.col("next.stop_order") == stop_order.cast("long") + 1)
        .select(
            *TRACK,
            stop_order,
            F.col("stop_tag").alias("stop_tag1"),
            F.col("next.stop_tag").alias("stop_tag2"),
            F.col("visit_time").alias("depart_time"),
            seconds_between("visit_time", "next.visit_time").alias("travel_s"),
        )
        .filter(F.col("travel_s") > 0)
    )


def read_stop_times(database: Database, interval: Interval | None = None) -> DataFrame:
    """Compute ``stop_times`` for all trips in a database, or for those that end in an interval."""
    readings = database.read(READINGS, *(interval.padded if interval else ()))
    tracks = Tracks.from_readings(readings, interval)
    return stop_times(tracks, database.read(DIRECTIONS), database.read(STOPS))


def store_stop_times(database: Database) -> None:
    """Overwrite the ``STOP_TIMES`` table with the stop times of all trips in a database."""
    database.open(STOP_TIMES).rewrite(lambda _: read_stop_times(database))


def read_visits(database: Database) -> DataFrame:
    """Return the stop visits of all trips in a database."""
    use_stored = (
        database.spark.conf.get(USE_STORED_STOP_TIMES_SETTING, "false").lower()
        == "true"
    )
    return filter_visits(
        database.read(STOP_TIMES) if use_stored else read_stop_times(database)
    )


def read_legs(database: Database, day: date | None = None) -> DataFrame:
    """Return all legs in a database, or exactly the subset that departs on ``day``."""
    if day is None:
        return compute_legs(read_visits(database))
    # Visit times are rounded, so one may fall on midnight though its trip ended just before.
    left = to_datetime(day) - timedelta(seconds=1)
    right = to_datetime(day) + timedelta(days=1)
    tracks = Tracks.from_trip_rows(read_overlapping_trips(database, left, right))
    estimated_times = stop_times(
        tracks, database.read(DIRECTIONS), database.read(STOPS)
    )
    legs = compute_legs(filter_visits(estimated_times))
    return legs.filter(F.to_date("depart_time") == F.lit(day))


def compute_estimation_errors(
    tracks: Tracks, validation_readings: DataFrame
) -> DataFrame:
    """Compute per-direction errors of estimated passing times against independent observations.

    Each validation reading taken during a track is treated as a stop: the passing time at that
    position is estimated from the track, and the reading's timestamp is the ground truth.
    """
    points = validation_readings.filter(is_valid_position()).select(
        F.col("id").alias("vehicle_id"),
        "direction_tag",
        "reading_key",
        "lat",
        "lon",
        "read_time",
    )
    matched_points = join_covering_intervals(
        points,
        tracks.spans(),
        keys=["vehicle_id", "direction_tag"],
        time="read_time",
        start="first_read",
        end="last_read",
    )
    error_micros = F.unix_micros("visit_time") - F.unix_micros("read_time")
    return (
        tracks.passing_times(matched_points.drop("first_read", "last_read"), on=TRACK)
        .withColumn("miss", F.abs(error_micros))
        .groupBy("direction_tag")
        .agg(
            F.count_distinct("vehicle_id", "trip_id").alias("trips"),
            F.count("*").alias("points"),
            F.avg(error_micros / MICROS_PER_SECOND).alias("bias_s"),
            F.avg(F.col("miss") / MICROS_PER_SECOND).alias("mean_abs_error_s"),
            (quantile("miss", 0.9) / MICROS_PER_SECOND).alias("p90_abs_error_s"),
        )
    )
