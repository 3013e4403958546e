"""Estimate when a trip passed a position from the trip's three nearest readings.

A track is the part of a trip that runs on one direction. Its readings are packed into pages
of bounded size, so the nearest-neighbour search runs over an array within one row instead of
shuffling a row per reading and position. Nearly every track fits in one page. Longer tracks
are searched page by page, in parallel, and the per-page results are then merged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import evaluate_once
from kerbside.functions.geo import is_valid_position
from kerbside.functions.times import MICROS_PER_SECOND, add_seconds
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize, materialize_and_measure
from kerbside.trips.segmentation import TRIP_ROW_ORDER, Interval, prepare_trip_readings

TRACK = ["vehicle_id", "direction_tag", "trip_id"]

NEIGHBOURS = 3
PAGE_SIZE = 512

# Added before flooring to get the nearest second; the excess absorbs floating-point noise.
_HALF_SECOND = 0.500001


@dataclass(frozen=True)
class Tracks:
    """Readings with a valid position, grouped by track.

    Attributes:
        pages: One row per page of readings, with the track key and the time-ordered arrays
            ``micros`` (since the trip start), ``lats`` and ``lons``.
        long: The keys of multi-page tracks, or None if there are none.
    """

    pages: DataFrame
    long: DataFrame | None

    @classmethod
    def from_readings(
        cls, readings: DataFrame, interval: Interval | None = None
    ) -> "Tracks":
        """Build tracks for all trips, or for those that end in an interval."""
        return cls.from_trip_rows(prepare_trip_readings(readings, interval))

    @classmethod
    def from_trip_rows(
        cls, trip_rows: DataFrame, page_size: int = PAGE_SIZE
    ) -> "Tracks":
        """Build tracks from the output of ``prepare_trip_readings``."""
        micros = F.unix_micros("read_time") - F.unix_micros("trip_id")
        point = F.struct(
            micros.alias("micros"),
            F.col("lat").alias("lats"),
            F.col("lon").alias("lons"),
        )
        pages = (
            TRIP_ROW_ORDER.within("trip_id", "direction_tag")
            .in_pages(trip_rows.filter(is_valid_position()), "points", point, page_size)
            .select(*TRACK, "partial", "points.micros", "points.lats", "points.lons")
        )
        pages, metrics = materialize_and_measure(pages, partial=F.count_if("partial"))
        if not metrics["partial"]:
            return cls(pages, long=None)
        page_counts = pages.filter("partial").groupBy(*TRACK).count()
        return cls(
            pages,
            long=materialize(page_counts.filter(F.col("count") > 1).select(*TRACK)),
        )

    def spans(self) -> DataFrame:
        """Return one row per track with its ``first_read`` and ``last_read``."""
        start = F.unix_micros("trip_id")
        return self.pages.groupBy(*TRACK).agg(
            F.timestamp_micros(start + F.min(F.array_min("micros"))).alias(
                "first_read"
            ),
            F.timestamp_micros(start + F.max(F.array_max("micros"))).alias("last_read"),
        )

    def passing_times(self, targets: DataFrame, on: list[str]) -> DataFrame:
        """Estimate when each track passed the ``lat`` and ``lon`` of each target it joins with.

        ``targets`` must have no duplicates. The result has the track key, the target's columns and:

        * ``seconds_into_trip``: the mean time of the nearest readings, weighted by inverse
          distance. If any readings are exactly at the target, all others get zero weight.
        * ``visit_time``: the corresponding timestamp, rounded to the second.
        * ``nearest_d``: the Manhattan distance to the nearest reading, in degrees.

        Tracks with fewer than ``NEIGHBOURS`` readings are dropped.
        """
        key_columns = [*TRACK, *(name for name in targets.columns if name not in on)]

        def find_nearest(pages: DataFrame) -> DataFrame:
            return _with_nearest_in_page(look_up(pages, targets, on)).select(
                *key_columns, "nearest"
            )

        if self.long is None:
            matches = find_nearest(self.pages)
        else:
            merged = _merge_pages(
                find_nearest(self.pages.join(self.long, TRACK, "left_semi")),
                key_columns,
            )
            matches = find_nearest(
                self.pages.join(self.long, TRACK, "left_anti")
            ).unionByName(merged)

        nearest = [F.get("nearest", rank) for rank in range(NEIGHBOURS)]
        min_distance = nearest[0]["d"]
        weights = [
            F.when(n["d"] == min_distance, 1.0).otherwise(min_distance / n["d"])
            for n in nearest
        ]
        seconds = sum(w * n["seconds"] for w, n in zip(weights, nearest)) / sum(weights)
        rounded_seconds = F.floor(F.col("seconds_into_trip") + _HALF_SECOND)
        return (
            matches.filter(nearest[-1]["d"].isNotNull())
            .select(
                *key_columns,
                seconds.alias("seconds_into_trip"),
                min_distance.alias("nearest_d"),
            )
            .withColumn("visit_time", add_seconds("trip_id", rounded_seconds))
            .select(*key_columns, "seconds_into_trip", "visit_time", "nearest_d")
        )


def _with_nearest_in_page(pairs: DataFrame) -> DataFrame:
    """Add ``nearest``: (d, seconds) of the page's nearest points, null-padded, nearest first.

    Plain distances sort several times faster than structs, so only they are sorted and each
    neighbour is then looked up by index. Points are in time order, which makes the first
    match the earliest; on a tie, the search resumes after the previous neighbour's index.
    """

    def manhattan_distance(lat: Column, lon: Column) -> Column:
        # Distances are never null; marking them non-nullable lets Spark sort them unboxed.
        return F.coalesce(
            F.abs(lat - F.col("lat")) + F.abs(lon - F.col("lon")), F.lit(0.0)
        )

    pairs = pairs.withColumn(
        "_distances", F.zip_with("lats", "lons", manhattan_distance)
    )
    pairs = pairs.withColumn(
        "_least", F.slice(F.sort_array("_distances"), 1, NEIGHBOURS)
    )
    neighbours = []
    for rank in range(NEIGHBOURS):
        distance = F.get("_least", rank)
        index = F.array_position("_distances", distance)
        if rank:
            previous_index = F.col(f"_place{rank - 1}")
            remaining = F.slice("_distances", previous_index + 1, F.size("_distances"))
            is_tie = distance == F.get("_least", rank - 1)
            index = F.when(
                is_tie, previous_index + F.array_position(remaining, distance)
            ).otherwise(index)
        pairs = pairs.withColumn(f"_place{rank}", index.cast("int"))
        seconds = F.get("micros", F.col(f"_place{rank}") - 1) / MICROS_PER_SECOND
        neighbours.append(F.struct(distance.alias("d"), seconds.alias("seconds")))
    return pairs.withColumn("nearest", evaluate_once(F.array(*neighbours)))


def _merge_pages(per_page: DataFrame, key_columns: list[str]) -> DataFrame:
    """Merge per-page ``nearest`` arrays into one per key. Spark applies the limit in every task."""
    by_distance = Window.partitionBy(*key_columns).orderBy("d", "seconds")
    return (
        per_page.select(*key_columns, F.inline("nearest"))
        .filter(F.col("d").isNotNull())
        .withColumn("_rank", F.row_number().over(by_distance))
        .filter(F.col("_rank") <= NEIGHBOURS)
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_list(F.struct("d", "seconds"))).alias("nearest"))
    )
