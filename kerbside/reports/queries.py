"""Report queries over a directory of tables."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.ingest.queries import csv_scan
from kerbside.reports import activity, group_functions, quality, storage
from kerbside.reports.grouped import GroupJob
from kerbside.schemas import (
    DIRECTIONS,
    READINGS,
    RESPONSES,
    ROUTES,
    STORAGE_FILES,
    VEHICLES,
)
from kerbside.sources.database import Database
from kerbside.sources.export import CsvOptions
from kerbside.sources.sinks import resolve_sink
from kerbside.sources.statements import run_statement

DEFAULT_AS_OF = date(2024, 1, 30)

ROUTE_OVERVIEW_SQL_PATH = Path(__file__).with_name("route_overview.sql")

ROUTE_SPEEDS_SQL = """
    SELECT route_tag, to_date(read_time) AS read_date, hour(read_time) AS hour, speed_kmhr
    FROM vehicle_locations
    WHERE route_tag IN (SELECT tag FROM routes)
      AND read_time IS NOT NULL
      AND speed_kmhr IS NOT NULL
"""


def busiest_routes(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank routes by reading count over the last week."""
    source = Database(spark, data_dir)
    readings = source.read(READINGS, since=as_of - timedelta(weeks=1))
    return activity.rank_routes_by_readings(source.read(ROUTES), readings, as_of)


def direction_activity_by_weekday(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    weeks_back: int = 1,
    route_tag: str | None = None,
) -> DataFrame:
    """Return each direction's active weekdays and times of day, optionally filtered by route."""
    source = Database(spark, data_dir)
    routes = source.read(ROUTES)
    directions = source.read(DIRECTIONS)
    readings = source.read(READINGS, since=as_of - timedelta(weeks=weeks_back))
    return activity.summarise_weekday_activity(
        routes, directions, readings, as_of, weeks_back, route_tag
    )


def fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct vehicles ever recorded."""
    return (
        Database(spark, data_dir)
        .read(VEHICLES)
        .agg(F.count_distinct("id").alias("fleet_size"))
    )


def reads_per_day(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2024, 2, 25)
) -> DataFrame:
    """Count vehicles and readings per day over the last month, with a running total."""
    readings = Database(spark, data_dir).read(
        READINGS, since=as_of - timedelta(days=31)
    )
    return activity.compute_daily_volume(readings, as_of)


def reads_per_hour(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count vehicles and readings per hour on ``as_of``, with a running total."""
    readings = Database(spark, data_dir).read(
        READINGS, as_of, datetime.combine(as_of, time.max)
    )
    return activity.compute_hourly_volume(readings, as_of)


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per route and day, with rollups over both dimensions."""
    return activity.build_fleet_rollup(Database(spark, data_dir).read(READINGS))


def approx_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a congestion map of approximate speed quantiles per grid cell and hour of day."""
    return activity.build_speed_map(Database(spark, data_dir).read(READINGS))


def missing_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the readings table."""
    return quality.count_missing_values(Database(spark, data_dir).read(READINGS))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume and failures per feed endpoint to detect outages and rate limiting."""
    return quality.summarise_hourly_feed_health(
        Database(spark, data_dir).read(RESPONSES)
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for broken foreign keys, malformed reading keys and readings outside their route."""
    return quality.run_integrity_checks(Database(spark, data_dir))


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disk usage per database from the file inventory."""
    return storage.compute_database_sizes(Database(spark, data_dir).read(STORAGE_FILES))


def sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    agency: str = "orvale",
    since: datetime = datetime(2024, 1, 21),
) -> DataFrame:
    """Report each route's size and recent activity using a parameterised SQL file."""
    parameters = {"agency": agency, "since": since}
    return run_statement(Database(spark, data_dir), ROUTE_OVERVIEW_SQL_PATH, parameters)


def grouped_apply_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    table: str | None = None,
    options: CsvOptions = None,
    mode: str = "error",
) -> DataFrame:
    """Compute per-vehicle coverage of the CSV export using a grouped pandas function.

    The result is written to the ``target`` directory or the catalog table ``table``.
    """
    group_func = group_functions.vehicle_coverage
    schema = group_functions.VEHICLE_COVERAGE_SCHEMA
    return GroupJob(["id"], group_func, schema, resolve_sink(target, table, mode)).over(
        csv_scan(spark, data_dir, options=options)
        .dropna(subset=["id", "read_time"])
        .select("id", F.unix_seconds("read_time").alias("epoch_s"), "speed_kmhr")
    )


def grouped_apply_query(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    table: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Compare each route's hourly speed with its daily mean.

    Applies a grouped pandas function to the output of a SQL query. The result is written to
    the ``target`` directory or the catalog table ``table``.
    """
    group_func = group_functions.hourly_speed
    schema = group_functions.HOURLY_SPEED_SCHEMA
    job = GroupJob(
        ["route_tag", "read_date"],
        group_func,
        schema,
        resolve_sink(target, table, mode),
    )
    return job.over_query(Database(spark, data_dir), ROUTE_SPEEDS_SQL)
