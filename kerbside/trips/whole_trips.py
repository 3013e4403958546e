"""Read the trips that overlap an interval, segmented exactly as in a run over all readings.

No fixed padding can guarantee that. A trip can be of any length, and a tag is repaired from the
neighbouring readings regardless of the time gap. Each vehicle is therefore segmented over a narrow
window first, and only those that its boundaries could affect are reprocessed with a wider one.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import add_seconds, wall_clock
from kerbside.schemas import READINGS
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize, materialize_and_measure
from kerbside.trips.segmentation import (
    OFFSET_HOURS,
    READING_ORDER,
    TRIP_COLUMNS,
    TRIP_GAP_S,
    TRIP_ROW_ORDER,
    Interval,
    label_trips,
    select_vehicle_readings,
)

# Margins to try before falling back to a vehicle's full history.
_MARGINS_HOURS = (OFFSET_HOURS, 72)


def read_overlapping_trips(
    database: Database, left: datetime, right: datetime
) -> DataFrame:
    """Return the ``prepare_trip_readings`` rows of all trips that overlap [left, right]."""
    overlaps = (F.col("trip_end") >= wall_clock(left)) & (
        F.col("trip_id") <= wall_clock(right)
    )
    resolved_trips, pending_vehicles = [], None
    for margin_hours in _MARGINS_HOURS:
        window = Interval(left, right, margin_hours)
        readings = select_vehicle_readings(database.read(READINGS, *window.padded))
        readings = materialize(
            _filter_by_vehicles(
                pending_vehicles,
                readings.filter(window.holds("read_time", padded=True)),
            )
        )
        trips = materialize(
            label_trips(readings).filter(overlaps).select(*TRIP_COLUMNS)
        )
        pending_vehicles, metrics = materialize_and_measure(
            _find_boundary_sensitive_vehicles(readings, trips, window), n=F.count("*")
        )
        resolved_trips.append(trips.join(pending_vehicles, "vehicle_id", "left_anti"))
        if not metrics["n"]:
            break
    else:
        history = materialize(
            _filter_by_vehicles(
                pending_vehicles, select_vehicle_readings(database.read(READINGS))
            )
        )
        resolved_trips.append(
            label_trips(history).filter(overlaps).select(*TRIP_COLUMNS)
        )
    return TRIP_ROW_ORDER.prepare(
        materialize(reduce(DataFrame.unionByName, resolved_trips).distinct())
    )


def _filter_by_vehicles(vehicles: DataFrame | None, readings: DataFrame) -> DataFrame:
    return (
        readings
        if vehicles is None
        else readings.join(vehicles, "vehicle_id", "left_semi")
    )


def _find_boundary_sensitive_vehicles(
    readings: DataFrame, trips: DataFrame, window: Interval
) -> DataFrame:
    """Find the vehicles whose trips could be affected by readings outside the window.

    A trip's start and end depend only on the repaired readings within ``TRIP_GAP_S`` of it. That
    range must lie in the window. It must also not contain a first or last reading that an unread
    neighbour could repair, i.e. one that does not share its tag with its known neighbour.
    """
    tag = F.struct("direction_tag")
    read_time = F.col("read_time")
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    ambiguous_readings = (
        READING_ORDER.with_neighbours(READING_ORDER.prepare(readings), "direction_tag")
        .filter(is_boundary & ~F.coalesce("previous", "next").eqNullSafe(tag))
        .select("vehicle_id", read_time)
    )
    spans = trips.groupBy("vehicle_id").agg(
        F.min(read_time).alias("first"), F.max(read_time).alias("last")
    )
    start = add_seconds(F.least("first", wall_clock(window.left)), F.lit(-TRIP_GAP_S))
    end = add_seconds(F.greatest("last", wall_clock(window.right)), F.lit(TRIP_GAP_S))
    window_start, window_end = map(wall_clock, window.padded)
    needs_wider_window = (
        (start < window_start) | (end >= window_end) | read_time.between(start, end)
    )
    return (
        spans.join(ambiguous_readings, "vehicle_id", "full")
        .filter(needs_wider_window)
        .select("vehicle_id")
        .distinct()
    )
