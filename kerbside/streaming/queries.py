"""Streaming jobs that run to completion by replaying a directory of tables.

``data_dir`` is never modified. Each job writes its tables to a new scratch database and returns
their final state once the stream terminates. To stream from a live landing directory, use
``runner.follow`` or the ``stream`` command.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.ingest.queries import DEFAULT_AS_OF
from kerbside.schemas import (
    AGENCIES,
    DIRECTIONS,
    READINGS,
    RESPONSES,
    ROUTES,
    STOPS,
    VALIDATION_READINGS,
    VEHICLES,
    WATCH_LIST,
    TableSpec,
)
from kerbside.session import run_concurrently
from kerbside.settings import RETENTION_DAYS
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.streaming import live, loads, monitors, trips
from kerbside.streaming.runner import BatchHandler, follow, replay
from kerbside.trips.segmentation import OFFSET_HOURS

DEFAULT_BATCHES = 3


def stream_vehicle_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    num_batches: int = DEFAULT_BATCHES,
    as_of: date = DEFAULT_AS_OF,
    active_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest vehicle polls continuously and return the readings and the validation readings."""
    database = _run_replay(
        Database(spark, data_dir),
        RESPONSES,
        partial(loads.store_polls, as_of=as_of, active_days=active_days),
        [AGENCIES, VEHICLES, WATCH_LIST, READINGS, VALIDATION_READINGS],
        num_batches,
    )
    readings, validation_readings = (
        database.read(spec).select(F.lit(spec.name).alias("target_table"), "*")
        for spec in (READINGS, VALIDATION_READINGS)
    )
    return readings.union(validation_readings)


def stream_active_vehicles(
    spark: SparkSession, data_dir: str, *, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Keep each vehicle's last sighting up to date and return the vehicles table."""
    source = Database(spark, data_dir)
    tables = [AGENCIES, ROUTES, VEHICLES]
    return _run_replay(
        source, RESPONSES, loads.store_sightings, tables, num_batches
    ).read(VEHICLES)


def incremental_trips(
    spark: SparkSession, data_dir: str, *, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Write daily trips incrementally as readings arrive and return those of all closed days."""
    source = Database(spark, data_dir)
    output_spec = trips.DAILY_TRIPS
    return _run_replay(
        source, READINGS, trips.emit_trips, [output_spec], num_batches
    ).read(output_spec)


def stream_trips_with_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    num_batches: int = DEFAULT_BATCHES,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
    offset_hours: float = OFFSET_HOURS,
) -> DataFrame:
    """Ingest polls, derive hourly trips and stop times, and purge expired rows in one stream."""
    tables = [AGENCIES, VEHICLES, READINGS, DIRECTIONS, STOPS]
    tables += [live.HOURLY_TRIPS, live.HOURLY_STOP_TIMES]
    handler = live.LiveSystem(retention_days, offset_hours, as_of)
    return live.read_combined_tables(
        _run_replay(Database(spark, data_dir), RESPONSES, handler, tables, num_batches)
    )


def stream_route_activity(
    spark: SparkSession, data_dir: str, *, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return streaming counts of vehicles and readings per route and 15-minute window."""
    source = Database(spark, data_dir)
    output_spec = monitors.ROUTE_ACTIVITY
    return _run_replay(
        source, RESPONSES, monitors.count_route_activity, [output_spec], num_batches
    ).read(output_spec)


def stream_reporting_gaps(
    spark: SparkSession, data_dir: str, *, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the times at which vehicles stopped and resumed reporting."""
    source = Database(spark, data_dir)
    tables = [monitors.REPORTING_SPANS]
    return monitors.read_gaps(
        _run_replay(source, RESPONSES, monitors.track_silences, tables, num_batches)
    )


def stream_slowdown_alerts(
    spark: SparkSession, data_dir: str, *, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return 15-minute windows in which a direction's live speed fell below half its baseline."""
    source = Database(spark, data_dir)
    output_spec = monitors.SLOWDOWN_ALERTS
    baseline_speeds = materialize(
        monitors.compute_baseline_speeds(source.read(READINGS))
    )
    handler = partial(monitors.raise_slowdown_alerts, usual=baseline_speeds)
    return _run_replay(source, RESPONSES, handler, [output_spec], num_batches).read(
        output_spec
    )


def _run_replay(
    source: Database,
    input_spec: TableSpec,
    handler: BatchHandler,
    tables: Sequence[TableSpec],
    num_batches: int,
) -> Database:
    database, stream = run_concurrently(
        source.spark,
        [
            partial(source.copy, tables),
            partial(replay, source.read(input_spec), num_batches),
        ],
    )
    follow(stream, database, "replay", handler).awaitTermination()
    return database
