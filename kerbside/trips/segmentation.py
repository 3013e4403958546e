"""Segment each vehicle's readings into trips.

Every step is a window partitioned first by vehicle, so the readings are shuffled only once.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.tags import null_if_missing
from kerbside.functions.times import seconds_between, wall_clock
from kerbside.operators.ordering import Ordering

# A vehicle that has not reported a direction for this long starts a new trip on it.
TRIP_GAP_S = 600

# Padding read on each side of an interval so that no trip is truncated.
# Must exceed the longest trip.
OFFSET_HOURS = 3

TRIP_COLUMNS = ["vehicle_id", "direction_tag", "lat", "lon", "read_time", "trip_id"]

READING_ORDER = Ordering(keys=["vehicle_id"], order=["read_time", "reading_key"])
TRIP_ROW_ORDER = Ordering(
    keys=["vehicle_id"], order=["read_time", "direction_tag", "lat", "lon"]
)


@dataclass(frozen=True)
class Interval:
    """Selects the trips that end in [left, right), so adjacent intervals share no trip.

    Only the padded interval is read. A vehicle's first and last readings in it lack a
    neighbour and are not repaired, although a run over all readings might have changed them.
    """

    left: datetime
    right: datetime
    offset_hours: float = OFFSET_HOURS

    @property
    def padded(self) -> tuple[datetime, datetime]:
        """The time range to read: the interval extended by ``offset_hours`` on each side."""
        offset = timedelta(hours=self.offset_hours)
        return self.left - offset, self.right + offset

    def holds(self, column: str, padded: bool = False) -> Column:
        """Return whether ``column`` is in the interval, including its padding if ``padded``."""
        start, end = self.padded if padded else (self.left, self.right)
        return (F.col(column) >= wall_clock(start)) & (F.col(column) < wall_clock(end))


def select_vehicle_readings(readings: DataFrame) -> DataFrame:
    """Select readings with a vehicle ID and timestamp, normalising missing directions to null."""
    return readings.filter(
        F.col("id").isNotNull() & F.col("read_time").isNotNull()
    ).select(
        "reading_key",
        F.col("id").alias("vehicle_id"),
        "read_time",
        null_if_missing("direction_tag").alias("direction_tag"),
        "lat",
        "lon",
    )


def repair_directions(readings: DataFrame) -> DataFrame:
    """Each reading's direction before and after the repair of isolated flips and holes.

    A reading takes the direction on which both of its neighbours agree, even if they agree
    that there is none. Repairs look at original tags only and never feed each other.
    """
    return _repair_direction_tags(
        select_vehicle_readings(readings), READING_ORDER
    ).select(
        "reading_key",
        "vehicle_id",
        "read_time",
        "original_tag",
        "direction_tag",
        (~F.col("direction_tag").eqNullSafe(F.col("original_tag"))).alias("changed"),
    )


def number_trip_starts(readings: DataFrame) -> DataFrame:
    """The readings at which a trip starts, numbered per vehicle; one-reading trips count."""
    starts = _mark_trip_starts(select_vehicle_readings(readings), READING_ORDER).filter(
        "starts_trip"
    )
    return READING_ORDER.with_position(starts, "trip_number").select(
        "reading_key",
        "vehicle_id",
        "direction_tag",
        "read_time",
        "sec_to_prev",
        F.col("trip_number").cast("int"),
    )


def label_trips(readings: DataFrame, ordering: Ordering = READING_ORDER) -> DataFrame:
    """Keep the ``select_vehicle_readings`` rows on a trip and add ``trip_id`` and ``trip_end``.

    A trip's ID is its start time. A reading belongs to its vehicle's latest start on any
    direction, so a quick return to an earlier direction continues the current trip and one
    trip can span several directions. Zero-duration trips are dropped.
    """
    with_start_flags = _mark_trip_starts(readings, ordering)
    with_trip_ids = ordering.with_latest_mark(
        with_start_flags, "trip_id", F.col("starts_trip")
    )
    with_bounds = ordering.within("trip_id").with_extent(
        with_trip_ids, "read_time", "trip_start", "trip_end"
    )
    return with_bounds.filter(F.col("trip_end") > F.col("trip_start"))


def trip_readings(readings: DataFrame, interval: Interval | None = None) -> DataFrame:
    """Return the distinct ``TRIP_COLUMNS`` of all trips, or of those that end in an interval."""
    return _label_trips_in_interval(readings, interval).select(*TRIP_COLUMNS).distinct()


def prepare_trip_readings(
    readings: DataFrame, interval: Interval | None = None
) -> DataFrame:
    """Return ``trip_readings`` prepared for further window operations in ``TRIP_ROW_ORDER``."""
    labelled = _label_trips_in_interval(readings, interval)
    return TRIP_ROW_ORDER.prepare_derived(
        labelled.select(*TRIP_COLUMNS).distinct(), labelled
    )


def _label_trips_in_interval(
    readings: DataFrame, interval: Interval | None
) -> DataFrame:
    vehicle_readings = select_vehicle_readings(readings)
    if interval is None:
        return label_trips(vehicle_readings)
    readings_in_range = vehicle_readings.filter(
        interval.holds("read_time", padded=True)
    )
    return label_trips(readings_in_range).filter(interval.holds("trip_end"))


def _repair_direction_tags(readings: DataFrame, ordering: Ordering) -> DataFrame:
    # Struct comparison treats null fields as equal, while a missing neighbour never matches.
    neighbours_match = F.col("previous") == F.col("next")
    original_tag = F.col("direction_tag")
    repaired_tag = F.when(neighbours_match, F.col("previous.direction_tag")).otherwise(
        original_tag
    )
    return (
        ordering.with_neighbours(ordering.prepare(readings), "direction_tag")
        .withColumn("original_tag", original_tag)
        .withColumn("direction_tag", repaired_tag)
    )


def _mark_trip_starts(readings: DataFrame, ordering: Ordering) -> DataFrame:
    in_service = _repair_direction_tags(readings, ordering).filter(
        F.col("direction_tag").isNotNull()
    )
    gap_s = F.col("sec_to_prev")
    return (
        ordering.within("direction_tag")
        .with_neighbours(in_service, "read_time")
        .withColumn("sec_to_prev", seconds_between("previous.read_time", "read_time"))
        .withColumn("starts_trip", gap_s.isNull() | (gap_s >= TRIP_GAP_S))
    )
