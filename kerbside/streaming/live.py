"""The live pipeline as one batch handler: ingest readings, derive trips and stop times, and purge.

The stream clock is the latest fetch time seen so far. An hour closes once the clock passes its end
by the offset, and its trips and stop times are then computed from the readings table. A late poll
triggers recomputation only for its own vehicle in the surrounding hours.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.times import (
    from_epoch,
    add_seconds,
    get_lookback_start,
    get_time_range,
    wall_clock,
)
from kerbside.ingest.loads import get_active_vehicle_readings
from kerbside.operators.joins import join_with_bloom_filter
from kerbside.schemas import (
    DIRECTIONS,
    DOUBLE,
    READINGS,
    STOPS,
    TEXT,
    TIMESTAMP,
    TableSpec,
    columns,
)
from kerbside.session import run_concurrently
from kerbside.settings import RETENTION_DAYS
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.sources.table import Table
from kerbside.streaming.loads import upsert_latest_polls
from kerbside.streaming.retention import DETAILED_TABLES, expire
from kerbside.streaming.trips import DAILY_TRIPS
from kerbside.trips.hourly import explode_by_hour, hourly_trips
from kerbside.trips.segmentation import (
    OFFSET_HOURS,
    TRIP_ROW_ORDER,
    select_vehicle_readings,
)
from kerbside.trips.tracks import Tracks
from kerbside.trips.visits import STOP_TIMES, stop_times

HOURLY_TRIPS = replace(DAILY_TRIPS, name="hourly_trips", period=None)

HOURLY_STOP_TIMES = TableSpec(
    "hourly_stop_times",
    StructType([*columns(interval_start=TIMESTAMP), *STOP_TIMES.schema]),
    key=("interval_start", *STOP_TIMES.key),
    time="interval_start",
)

# One row with the ``clock`` of the last completed batch. While a batch is running, also one row per
# affected vehicle and closed hour: a retry could not identify these once readings are overwritten.
PROGRESS = TableSpec(
    "live_progress",
    columns(interval_start=TIMESTAMP, vehicle_id=TEXT, clock=TIMESTAMP),
    key=("interval_start", "vehicle_id"),
)

_COMBINED_SCHEMA = columns(
    target_table=TEXT,
    interval_start=TIMESTAMP,
    reading_key=TEXT,
    vehicle_id=TEXT,
    direction_tag=TEXT,
    trip_id=TIMESTAMP,
    stop_key=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    read_time=TIMESTAMP,
)

_VEHICLE_HOUR = list(PROGRESS.key)
_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class LiveSystem:
    """A batch handler that maintains the readings, ``HOURLY_TRIPS`` and ``HOURLY_STOP_TIMES``.

    Attributes:
        retention_days: Calendar days to retain, including the stream clock's date. A vehicle not
            seen for this long is no longer active.
        offset_hours: How far outside an hour the readings of its trips may lie.
        as_of: Reference date for determining active vehicles; defaults to the stream clock's date.
    """

    retention_days: int = RETENTION_DAYS
    offset_hours: float = OFFSET_HOURS
    as_of: date | None = None

    def __call__(self, database: Database, responses: DataFrame) -> None:
        progress = database.open(PROGRESS)
        _, previous_clock = get_time_range(progress.read(), "clock")
        clock = max(
            filter(None, [previous_clock, *get_time_range(responses, "fetched_at")]),
            default=None,
        )
        if clock is None:
            return
        cutoff = get_lookback_start(clock.date(), self.retention_days)
        first_hour = _truncate_to_hour(
            cutoff + self._offset + _HOUR - timedelta.resolution
        )
        emitted_until = (
            max(first_hour, _truncate_to_hour(previous_clock - self._offset))
            if previous_clock
            else first_hour
        )
        closed_until = max(first_hour, _truncate_to_hour(clock - self._offset))

        as_of = self.as_of or clock.date()
        polls = materialize(
            get_active_vehicle_readings(database, responses, as_of, self.retention_days)
        )
        if first_hour < emitted_until:
            changed_keys = self._changed_hours(database, polls).filter(
                _in_hour_range(first_hour, emitted_until)
            )
            progress.rewrite(
                lambda stored: stored.unionByName(changed_keys, True).distinct()
            )
        upsert_latest_polls(database, READINGS, polls)
        self._emit(
            database,
            progress.read().filter(_in_hour_range(first_hour, emitted_until)),
            emitted_until,
            closed_until,
        )

        if previous_clock is None or previous_clock.date() < clock.date():
            expire(database, DETAILED_TABLES["readings"], cutoff)
            expire(database, [HOURLY_TRIPS, HOURLY_STOP_TIMES], first_hour)
        elif (get_time_range(polls, "read_time")[0] or clock) < cutoff:
            expire(database, DETAILED_TABLES["readings"], cutoff)
        checkpoint = (
            database.spark.range(1)
            .select(wall_clock(clock).alias("clock"))
            .to(PROGRESS.schema)
        )
        progress.rewrite(lambda _: checkpoint)

    @property
    def _offset(self) -> timedelta:
        return timedelta(hours=self.offset_hours)

    @property
    def _offset_s(self) -> int:
        return round(self._offset.total_seconds())

    def _changed_hours(self, database: Database, polls: DataFrame) -> DataFrame:
        """Return the vehicle-hours affected by the polls or the stored readings they may replace."""
        table = database.table(READINGS)
        stored = table.read(polls.agg(F.collect_set(table.partition)).first()[0])
        matched = join_with_bloom_filter(
            stored, polls.select(*READINGS.key), READINGS.key, "left_semi"
        )
        readings = select_vehicle_readings(
            matched.union(polls.select(*READINGS.columns))
        )
        return explode_by_hour(readings, self._offset_s).select(*_VEHICLE_HOUR)

    def _nearby(
        self,
        readings: DataFrame,
        changed_keys: DataFrame,
        start: datetime,
        end: datetime,
    ) -> DataFrame:
        """Select readings within the offset of ``[start, end)`` or a vehicle's changed hour range."""

        def in_padded_range(first_hour: Column, last_hour: Column) -> Column:
            lower_bound = add_seconds(first_hour, F.lit(-self._offset_s))
            upper_bound = add_seconds(last_hour, F.lit(_HOUR.seconds + self._offset_s))
            return (F.col("read_time") >= lower_bound) & (
                F.col("read_time") < upper_bound
            )

        is_new = in_padded_range(wall_clock(start), wall_clock(end - _HOUR)) & F.lit(
            start < end
        )
        changed_ranges = changed_keys.groupBy("vehicle_id").agg(
            F.min("interval_start").alias("first"),
            F.max("interval_start").alias("last"),
        )
        candidates = join_with_bloom_filter(
            readings.filter(~is_new), changed_ranges, ["vehicle_id"]
        )
        to_reprocess = candidates.filter(
            in_padded_range(F.col("first"), F.col("last"))
        ).select(*readings.columns)
        return readings.filter(is_new).union(materialize(to_reprocess))

    def _emit(
        self,
        database: Database,
        changed_keys: DataFrame,
        start: datetime,
        end: datetime,
    ) -> None:
        """Write trips and stop times for ``[start, end)`` and for changed earlier vehicle-hours."""
        trips_table = database.open(HOURLY_TRIPS)
        stop_times_table = database.open(HOURLY_STOP_TIMES)
        changed_epochs = changed_keys.agg(
            F.collect_set(F.unix_seconds("interval_start"))
        ).first()[0]
        hours = list(map(from_epoch, changed_epochs))
        hours += [start + i * _HOUR for i in range((end - start) // _HOUR)]
        if not hours:
            return

        def filter_pending_hours(df: DataFrame) -> DataFrame:
            to_reprocess = join_with_bloom_filter(
                df, changed_keys, _VEHICLE_HOUR, "left_semi"
            )
            return df.filter(_in_hour_range(start, end)).unionByName(to_reprocess)

        time_range = min(hours) - self._offset, max(hours) + _HOUR + self._offset
        readings = self._nearby(
            select_vehicle_readings(database.read(READINGS, *time_range)),
            changed_keys,
            start,
            end,
        )
        # Include the hour in the vehicle key so that each hour is processed independently.
        trips_df = (
            hourly_trips(readings, self._offset_s, filter_pending_hours)
            .withColumn("vehicle_id", F.struct(*_VEHICLE_HOUR))
            .drop("interval_start")
        )
        tracks = Tracks.from_trip_rows(TRIP_ROW_ORDER.prepare(trips_df))
        stop_times_df = stop_times(
            tracks, database.read(DIRECTIONS), database.read(STOPS)
        )

        def replace_vehicle_hours(updates: DataFrame, stored: DataFrame) -> DataFrame:
            earlier = stored.filter(~_in_hour_range(start, end))
            unchanged = join_with_bloom_filter(
                earlier, changed_keys, _VEHICLE_HOUR, "left_anti"
            )
            return unchanged.unionByName(
                updates.select("vehicle_id.*", *updates.drop("vehicle_id").columns)
            )

        def write_updates(table: Table, updates: DataFrame, row_count: int) -> None:
            table.rewrite(
                partial(replace_vehicle_hours, updates),
                set(map(table.partition_at, hours)),
                row_count,
            )

        # A trip has about as many stop times as readings, so one count serves both writes.
        row_count = trips_df.count()
        jobs = [
            partial(write_updates, trips_table, trips_df, row_count),
            partial(write_updates, stop_times_table, stop_times_df, row_count),
        ]
        run_concurrently(database.spark, jobs)


def read_combined_tables(database: Database) -> DataFrame:
    """Union the readings, trips and stop times, tagging each row with its ``target_table``."""
    tables = {
        READINGS.name: database.read(READINGS).withColumnRenamed("id", "vehicle_id"),
        "trips": database.read(HOURLY_TRIPS),
        "stop_times": database.read(HOURLY_STOP_TIMES).withColumnRenamed(
            "visit_time", "read_time"
        ),
    }
    tagged_dfs = (
        df.withColumn("target_table", F.lit(name)) for name, df in tables.items()
    )
    return reduce(DataFrame.union, (df.to(_COMBINED_SCHEMA) for df in tagged_dfs))


def _truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def _in_hour_range(start: datetime, end: datetime) -> Column:
    hour = F.col("interval_start")
    return (hour >= wall_clock(start)) & (hour < wall_clock(end))
