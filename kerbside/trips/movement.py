"""Vehicle movement metrics between consecutive readings and per trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import distance_m, is_valid_position
from kerbside.functions.times import seconds_between
from kerbside.operators.ordering import Ordering
from kerbside.trips.segmentation import (
    READING_ORDER,
    TRIP_ROW_ORDER,
    prepare_trip_readings,
    select_vehicle_readings,
)

KMH_PER_M_S = 3.6

_TRIP_ORDER = Ordering(keys=["vehicle_id"], order=["trip_id"])


def compute_movements(readings: DataFrame) -> DataFrame:
    """Compute distance, time and implied speed since each vehicle's previous valid position.

    No smoothing is applied, so a GPS jump appears as an impossible ``implied_kmh``.
    """
    valid_readings = READING_ORDER.prepare(
        select_vehicle_readings(readings).filter(is_valid_position())
    )
    speed = F.try_divide(KMH_PER_M_S * F.col("distance_meters"), "elapsed_s")
    return (
        READING_ORDER.with_neighbours(valid_readings, "lat", "lon", "read_time")
        .filter(F.col("previous").isNotNull())
        .select(
            "reading_key",
            "vehicle_id",
            "read_time",
            distance_m("previous.lat", "previous.lon", "lat", "lon").alias(
                "distance_meters"
            ),
            seconds_between("previous.read_time", "read_time").alias("elapsed_s"),
        )
        .withColumn("implied_kmh", speed)
    )


def add_trip_steps(trip_rows: DataFrame) -> DataFrame:
    """Add ``step_m`` and ``step_s`` since the previous position to ``prepare_trip_readings`` rows.

    Both are null for a trip's first valid position and for readings without a valid position.
    """
    flagged_rows = trip_rows.withColumn("placed", is_valid_position().eqNullSafe(True))
    trip_ordering = TRIP_ROW_ORDER.within("trip_id", "placed")
    has_position = F.col("placed")
    return trip_ordering.with_neighbours(
        flagged_rows, "lat", "lon", "read_time"
    ).withColumns(
        {
            "step_m": F.when(
                has_position, distance_m("previous.lat", "previous.lon", "lat", "lon")
            ),
            "step_s": F.when(
                has_position, seconds_between("previous.read_time", "read_time")
            ),
        }
    )


def summarise_trips(readings: DataFrame) -> DataFrame:
    """Return one row per trip with its first direction, duration, distance and next layover."""
    steps = add_trip_steps(prepare_trip_readings(readings))
    per_direction = steps.groupBy("vehicle_id", "trip_id", "direction_tag").agg(
        F.min("read_time").alias("first_read"),
        F.max("read_time").alias("last_read"),
        F.count("*").alias("readings"),
        F.sum("step_m").alias("metres"),
    )
    trips = per_direction.groupBy("vehicle_id", "trip_id").agg(
        F.min(F.struct("first_read", "direction_tag"))["direction_tag"].alias(
            "direction_tag"
        ),
        F.count("*").alias("direction_count"),
        F.max("last_read").alias("trip_end"),
        F.sum("readings").alias("readings"),
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("distance_meters"),
    )
    return _TRIP_ORDER.with_neighbours(
        _TRIP_ORDER.prepare_derived(trips, steps), "trip_id"
    ).select(
        "vehicle_id",
        "trip_id",
        "direction_tag",
        "direction_count",
        "trip_end",
        seconds_between("trip_id", "trip_end").alias("duration_s"),
        "readings",
        "distance_meters",
        seconds_between("trip_end", "next.trip_id").alias("layover_s"),
    )
