"""Database-wide jobs over a directory of tables.

``data_dir`` is treated as read-only; each job writes its output database to ``target``, or to a
scratch directory by default.
"""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.ingest import flatten, loads
from kerbside.plans.stages import STAGE_NAMES, run_stages, initialise_database
from kerbside.schemas import (
    AGENCIES,
    COLLECTED_TABLES,
    DIRECTIONS,
    READINGS,
    RESPONSES,
    ROUTES,
    STOPS,
    TRANSIT_TABLES,
    TableSpec,
)
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources.database import Database
from kerbside.trips.visits import STOP_TIMES, store_stop_times

DEFAULT_SETTINGS = Settings(agency="orvale", as_of=date(2024, 1, 31))


def create_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    agency: str = DEFAULT_SETTINGS.agency,
) -> DataFrame:
    """Create missing tables and return each table's row count and whether it was created."""
    source_db = Database(spark, data_dir)
    database = source_db.copy(
        [spec for spec in TRANSIT_TABLES if source_db.table(spec).exists()], target
    )
    created_tables = initialise_database(database, agency)
    counts = _read_table_keys(database, TRANSIT_TABLES).groupBy("table_name").count()
    return _fill_missing_table_counts(counts).select(
        "table_name",
        F.col("table_name").isin(created_tables).alias("created"),
        F.col("count").alias("row_count"),
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stages: Collection[str] = STAGE_NAMES,
    run_id: str | None = None,
) -> DataFrame:
    """Run the load, build and cleanup stages and return a summary of key changes per table.

    To resume an interrupted run, call it again with the same ``target``; see ``run_stages``.
    """
    source_db = Database(spark, data_dir)
    database = source_db.copy(COLLECTED_TABLES, target)
    run_stages(database, source_db.read(RESPONSES), settings, stages, run_id)

    old_keys = _read_table_keys(source_db, COLLECTED_TABLES).withColumn(
        "is_old", F.lit(True)
    )
    new_keys = _read_table_keys(database, TRANSIT_TABLES).withColumn(
        "is_old", F.lit(False)
    )
    present_before = F.col("before")
    present_after = F.col("after")
    return _fill_missing_table_counts(
        old_keys.union(new_keys)
        .groupBy("table_name", "key")
        .agg(
            F.bool_or("is_old").alias("before"),
            F.bool_or(~F.col("is_old")).alias("after"),
        )
        .groupBy("table_name")
        .agg(
            F.count_if(present_before).alias("rows_before"),
            F.count_if(present_after).alias("rows_after"),
            F.count_if(~present_before).alias("keys_added"),
            F.count_if(~present_after).alias("keys_removed"),
        )
    )


def stop_times_from_feed(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """From nothing but landed responses to stored estimates of when trips passed their stops."""
    source_db = Database(spark, data_dir)
    responses = source_db.read(RESPONSES)
    database = source_db.copy([AGENCIES], target)
    database.create_missing([ROUTES, DIRECTIONS, STOPS, READINGS, STOP_TIMES])
    readings = flatten.fresh_readings(responses)
    run_concurrently(
        spark,
        [
            lambda: loads.load_network(database, responses),
            lambda: database.table(READINGS).upsert(
                readings, prefer=flatten.latest_poll_order()
            ),
        ],
    )
    store_stop_times(database)
    return database.read(STOP_TIMES)


def _read_table_keys(database: Database, specs: Iterable[TableSpec]) -> DataFrame:
    """Return the ``table_name`` and ``key`` of every row in the given tables."""

    def read_keys(spec: TableSpec) -> DataFrame:
        key = F.concat_ws("\0", *(F.col(name).cast("string") for name in spec.key))
        return database.read(spec).select(
            F.lit(spec.name).alias("table_name"), key.alias("key")
        )

    return reduce(DataFrame.union, map(read_keys, specs))


def _fill_missing_table_counts(counts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each transit table missing from ``counts``."""
    names = F.explode(F.lit([spec.name for spec in TRANSIT_TABLES])).alias("table_name")
    return (
        counts.sparkSession.range(1)
        .select(names)
        .join(counts, "table_name", "left")
        .fillna(0)
    )
