"""Interpolate stop times from a track's progress along its path.

The readings nearest a stop may come from both passes of a path that doubles back, so their mean
time is not always monotonic in stop order. A map-matched track never returns to an earlier segment,
so each stop lies between exactly one pair of consecutive readings. Interpolating between them by
distance along the path gives stop times that are non-decreasing in stop order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import distance_m
from kerbside.functions.times import MICROS_PER_SECOND
from kerbside.operators.joins import look_up
from kerbside.operators.ordering import Ordering
from kerbside.sources.scratch import materialize
from kerbside.trips.map_matching import MAX_COST_M, build_ordered_paths
from kerbside.trips.tracks import TRACK

_DRIVING_ORDER = Ordering(TRACK, ["point_number"])


def compute_stop_distances(segments: DataFrame) -> DataFrame:
    """Return the endpoint stops from ``build_segment_geometries``, with their ``rank`` on the path.

    ``along_m`` is the cumulative distance from the path's start. ``onward_m`` is the straight-line
    distance from the stop (``lat1``, ``lon1``) to the next stop (``lat2``, ``lon2``).
    """

    def build_endpoint(endpoint_number: int) -> Column:
        stop_order = (
            (F.col("link") + endpoint_number - 1).cast("int").alias("stop_order")
        )
        coordinates = (
            F.col(f"{name}{endpoint_number}").alias(f"{name}1")
            for name in ("lat", "lon")
        )
        return F.struct(
            stop_order,
            F.col(f"stop_tag{endpoint_number}").alias("stop_tag"),
            *coordinates,
        )

    stops = segments.select(
        "direction_tag", F.inline(F.array(build_endpoint(1), build_endpoint(2)))
    ).distinct()
    # Each window partition holds only the stops of one direction.
    direction_window = Window.partitionBy("direction_tag").orderBy("stop_order")
    next_coordinates = {
        "lat2": F.lead("lat1").over(direction_window),
        "lon2": F.lead("lon1").over(direction_window),
    }
    cumulative_m = F.sum("onward_m").over(
        direction_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stops.withColumns(
            {"rank": F.row_number().over(direction_window), **next_coordinates}
        )
        .withColumn("onward_m", distance_m("lat1", "lon1", "lat2", "lon2"))
        .withColumn("along_m", F.coalesce(cumulative_m, F.lit(0.0)))
    )


def build_continuous_paths(stops: DataFrame) -> DataFrame:
    """Build ordered paths from ``compute_stop_distances``, filling gaps with straight segments.

    Readings on a missing segment would otherwise snap to the gap's ends and bias those stops' times.
    """
    segments = stops.filter(F.col("onward_m").isNotNull())
    return build_ordered_paths(segments.withColumnRenamed("stop_order", "link"))


def interpolate_stop_times(matched: DataFrame, stops: DataFrame) -> DataFrame:
    """Interpolate the time at which each track passed each stop.

    ``matched`` holds tracks matched against ``build_continuous_paths``, and ``stops`` is the output
    of ``compute_stop_distances``.

    Readings ``MAX_COST_M`` or more from the path are ignored. Nothing is extrapolated: a stop yields
    a row only if the track has readings on segments before and after it, so a path's first and last
    stops yield none. ``gap_s`` is the time between those two readings, which bounds the error.
    """
    on_path = matched.filter(F.col("offset_meters") < MAX_COST_M)
    progress = look_up(on_path, stops, ["direction_tag", "stop_order"]).select(
        *TRACK,
        "point_number",
        "rank",
        (F.unix_micros("read_time") - F.unix_micros("trip_id")).alias("micros"),
        (F.col("along_m") + F.col("fraction") * F.col("onward_m")).alias("reached_m"),
    )
    progress = _DRIVING_ORDER.prepare(materialize(progress))
    passed_stops = (
        _DRIVING_ORDER.with_neighbours(progress, "rank", "micros", "reached_m")
        .filter(F.col("rank") > F.col("previous.rank"))
        .withColumn("rank", F.explode(F.sequence(F.col("previous.rank") + 1, "rank")))
    )

    start_m = F.col("previous.reached_m")
    gap_micros = F.col("micros") - F.col("previous.micros")
    distance_fraction = F.try_divide(
        F.col("along_m") - start_m, F.col("reached_m") - start_m
    )
    elapsed_micros = (
        F.col("previous.micros")
        + F.coalesce(distance_fraction, F.lit(0.0)) * gap_micros
    )
    visit_time = F.timestamp_micros(
        F.unix_micros("trip_id") + F.round(elapsed_micros).cast("long")
    )
    return look_up(passed_stops, stops, ["direction_tag", "rank"]).select(
        *TRACK,
        "stop_order",
        "stop_tag",
        "along_m",
        (elapsed_micros / MICROS_PER_SECOND).alias("seconds_into_trip"),
        visit_time.alias("visit_time"),
        (gap_micros / MICROS_PER_SECOND).alias("gap_s"),
    )
