"""Ingestion jobs that run on a directory of tables.

``data_dir`` is read-only. Jobs that modify tables copy the ones they need to the ``target``
database directory (a scratch directory by default), modify the copies and return the result.
Jobs that write files fail if the output directory exists, unless ``mode`` is "ignore" or "append".
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.ingest import changes, flatten, fleet, legacy, loads
from kerbside.operators.joins import join_with_bloom_filter
from kerbside.schemas import (
    AGENCIES,
    DIRECTIONS,
    EXPORT_LINES,
    READINGS,
    RESPONSES,
    ROUTES,
    SCHEDULES,
    STOPS,
    VALIDATION_READINGS,
    VEHICLES,
    WATCH_LIST,
)
from kerbside.settings import RETENTION_DAYS
from kerbside.sources import export, feed
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize, new_scratch_path

DEFAULT_AS_OF = date(2024, 1, 31)


def feed_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Write responses to landing files, read them back and classify them as valid or malformed."""
    landing = landing or new_scratch_path(spark, "landing")
    feed.write_landing_responses(
        Database(spark, data_dir).read(RESPONSES), landing, mode
    )
    return feed.describe_responses(feed.read_landing_responses(spark, landing))


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    options: export.CsvOptions = None,
    mode: str = "error",
) -> DataFrame:
    """Recreate the legacy CSV files and parse them as readings, quarantining malformed lines."""
    target = target or new_scratch_path(spark, "export")
    export.write_export_files(
        Database(spark, data_dir).read(EXPORT_LINES), f"{target}/files", mode
    )
    return export.read_export(
        spark, f"{target}/files", f"{target}/rejected", options, mode
    )


def flatten_route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes in every landed route list."""
    return flatten.parse_and_deduplicate(
        flatten.listed_routes, _read_responses(spark, data_dir)
    )


def flatten_route_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and bounding box of every landed route configuration."""
    return flatten.parse_and_deduplicate(
        flatten.route_bounds, _read_responses(spark, data_dir)
    )


def flatten_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directions in every landed route configuration."""
    return flatten.parse_and_deduplicate(
        flatten.directions, _read_responses(spark, data_dir)
    )


def flatten_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop sequence of each direction in every landed route configuration."""
    return flatten.parse_and_deduplicate(
        flatten.stops, _read_responses(spark, data_dir)
    )


def flatten_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of every landed timetable."""
    return flatten.parse_and_deduplicate(
        flatten.timetable_cells, _read_responses(spark, data_dir)
    )


def flatten_vehicle_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in every landed vehicle poll and route snapshot, flagging stale ones."""
    return flatten.parse_and_deduplicate(
        flatten.polled_readings, _read_responses(spark, data_dir)
    )


def drop_stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polled readings, excluding stale reports that the feed repeats for parked vehicles."""
    return flatten.parse_and_deduplicate(
        flatten.fresh_readings, _read_responses(spark, data_dir)
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fresh readings by vehicle and minute, keeping the latest poll."""
    return flatten.deduplicate_readings_per_minute(
        Database(spark, data_dir).read(RESPONSES)
    )


def config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the latest route configurations and the stored stops."""
    source = Database(spark, data_dir)
    return changes.detect_stop_changes(source.read(STOPS), source.read(RESPONSES))


def known_vehicles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the vehicles to poll and whether each is known, recently active or watched."""
    source = Database(spark, data_dir)
    return fleet.build_polling_roster(
        source.read(VEHICLES), source.read(WATCH_LIST), source.agency(), as_of, days
    )


def active_vehicles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the ids of the agency's vehicles seen within the last ``days`` calendar days."""
    source = Database(spark, data_dir)
    return fleet.get_active_ids(source.read(VEHICLES), source.agency(), as_of, days)


def validation_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle ids on the watch list."""
    return fleet.get_watched_ids(Database(spark, data_dir).read(WATCH_LIST))


def refresh_routes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert routes with their latest titles and bounds, and return the routes table."""
    source = Database(spark, data_dir)
    database = source.copy([AGENCIES, ROUTES], target)
    loads.load_routes(database, source.read(RESPONSES))
    return database.read(ROUTES)


def load_transit_config(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load routes, directions and stops, and return the stops with direction and route names."""
    source = Database(spark, data_dir)
    database = source.copy([AGENCIES, ROUTES, DIRECTIONS, STOPS], target)
    loads.load_network(database, source.read(RESPONSES))
    directions = database.read(DIRECTIONS).select(
        F.col("tag").alias("direction_tag"),
        F.col("title").alias("direction_title"),
        "direction_name",
    )
    routes = database.read(ROUTES).select(
        F.col("tag").alias("route_tag"), F.col("title").alias("route_title")
    )
    return (
        database.read(STOPS)
        .join(directions, "direction_tag", "left")
        .join(routes, "route_tag", "left")
        .select(*STOPS.columns, "direction_title", "direction_name", "route_title")
    )


def load_schedules(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the timetables of known routes and return the schedules table."""
    source = Database(spark, data_dir)
    database = source.copy([AGENCIES, ROUTES, SCHEDULES], target)
    loads.load_timetables(database, source.read(RESPONSES))
    return database.read(SCHEDULES)


def snapshot_active_vehicles(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Record each vehicle's latest sighting on a route and return the vehicles table."""
    source = Database(spark, data_dir)
    database = source.copy([AGENCIES, ROUTES, VEHICLES], target)
    loads.load_sightings(database, source.read(RESPONSES))
    return database.read(VEHICLES)


def load_vehicle_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    active_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load the polls of recently active vehicles and return the readings table."""
    source = Database(spark, data_dir)
    database = source.copy([AGENCIES, VEHICLES, READINGS], target)
    loads.load_readings(database, source.read(RESPONSES), as_of, active_days)
    return database.read(READINGS)


def load_validation_locations(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the polls of watch-list vehicles and return the validation table."""
    source = Database(spark, data_dir)
    database = source.copy([AGENCIES, WATCH_LIST, VALIDATION_READINGS], target)
    loads.load_validation_readings(database, source.read(RESPONSES))
    return database.read(VALIDATION_READINGS)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: date = date(2024, 1, 30),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired readings from storage and return the remaining readings."""
    database = Database(spark, data_dir).copy([READINGS], target)
    loads.expire_readings(database, as_of, retention_days)
    return database.read(READINGS)


def upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert only the vehicle id, position and time of polled readings into the readings table.

    Returns the table with each row's ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    source = Database(spark, data_dir)
    table = source.copy([READINGS], target).table(READINGS)
    readings = flatten.deduplicate_readings_per_minute(source.read(RESPONSES))
    upserted = table.upsert(
        readings.select("reading_key", "id", "lat", "lon", "read_time")
    )

    existing_keys = source.read(READINGS).select(
        "reading_key", F.lit("updated").alias("outcome")
    )
    outcomes = upserted.select("reading_key").join(existing_keys, "reading_key", "left")
    outcomes = materialize(outcomes.fillna({"outcome": "inserted"}))
    return join_with_bloom_filter(table.read(), outcomes, READINGS.key, "left").fillna(
        {"outcome": "kept"}
    )


def update_existing(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update stored positions and timestamps from the validation readings without inserting rows.

    Returns the readings table with an ``updated`` flag on each row.
    """
    source = Database(spark, data_dir)
    table = source.copy([READINGS], target).table(READINGS)
    corrections = source.read(VALIDATION_READINGS).select(
        "reading_key", "lat", "lon", "read_time"
    )
    updated_keys = table.update(corrections).select(
        "reading_key", F.lit(True).alias("updated")
    )
    return join_with_bloom_filter(
        table.read(), updated_keys, READINGS.key, "left"
    ).fillna({"updated": False})


def import_legacy_readings(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Backfill from the legacy CSV export, clean existing rows and return the readings table."""
    source = Database(spark, data_dir)
    database = source.copy([READINGS], target)
    legacy.import_export(database, source.read(EXPORT_LINES))
    return database.read(READINGS)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Database(spark, data_dir).read(RESPONSES)
