"""Data quality: feed failures, missing values, referential integrity and implausible readings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.tags import is_present, reading_key
from kerbside.schemas import DIRECTIONS, READINGS, ROUTES, SCHEDULES, STOPS, VEHICLES
from kerbside.sources.database import Database
from kerbside.sources.feed import describe_responses

# A vehicle between trips has no direction, so a missing direction is not a data quality issue.
_PROFILE_EXCLUDED_COLS = ("reading_key", "direction_tag")

# Check name -> (child table, foreign key column, parent table, referenced column).
_FOREIGN_KEYS = {
    "direction_route": (DIRECTIONS, "route_tag", ROUTES, "tag"),
    "stop_direction": (STOPS, "direction_tag", DIRECTIONS, "tag"),
    "schedule_stop": (SCHEDULES, "stop_tag", STOPS, "tag"),
    "reading_route": (READINGS, "route_tag", ROUTES, "tag"),
    "reading_direction": (READINGS, "direction_tag", DIRECTIONS, "tag"),
    "reading_vehicle": (READINGS, "id", VEHICLES, "id"),
}


def count_missing_values(readings: DataFrame) -> DataFrame:
    """Return one row with the total row count and missing-value counts as ``<column>_na``."""

    def is_missing(name: str, dtype: str) -> Column:
        if dtype == "string":
            return ~is_present(name)
        if dtype == "double":
            return F.col(name).isNull() | F.isnan(name)
        return F.col(name).isNull()

    missing_counts = [
        F.count_if(is_missing(name, dtype)).alias(f"{name}_na")
        for name, dtype in readings.dtypes
        if name not in _PROFILE_EXCLUDED_COLS
    ]
    return readings.agg(F.count("*").alias("total_rows"), *missing_counts)


def summarise_hourly_feed_health(responses: DataFrame) -> DataFrame:
    """Summarise responses, duplicates, payload bytes and failures per endpoint and fetch hour."""
    status = F.col("status")
    return (
        describe_responses(responses)
        .groupBy("endpoint", F.date_trunc("hour", "fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.zeroifnull(F.sum("payload_bytes")).alias("payload_bytes"),
            *(
                F.count_if(status == name).alias(name)
                for name in ("empty", "malformed", "error")
            ),
            F.avg((status == "ok").cast("int")).alias("ok_share"),
        )
    )


def run_integrity_checks(database: Database) -> DataFrame:
    """Return one row per integrity check, with counts of checked and failed rows."""
    readings = database.read(READINGS)
    check_results = {
        name: _check_foreign_key(
            database.read(child), child_col, database.read(parent), parent_col
        )
        for name, (child, child_col, parent, parent_col) in _FOREIGN_KEYS.items()
    }
    check_results["reading_key"] = _check_reading_keys(readings)
    check_results["reading_bounds"] = _check_route_bounds(
        readings, database.read(ROUTES)
    )

    totals = [
        result_df.agg(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum("rows")).alias("rows_checked"),
            F.zeroifnull(F.sum(F.when(F.col("failed"), F.col("rows")))).alias(
                "rows_failed"
            ),
        )
        for name, result_df in check_results.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def _check_foreign_key(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str
) -> DataFrame:
    child_keys = child.filter(is_present(child_col)).select(
        child_col, F.lit(False).alias("defines")
    )
    parent_keys = parent.select(
        F.col(parent_col).alias(child_col), F.lit(True).alias("defines")
    )
    return (
        child_keys.unionByName(parent_keys)
        .groupBy(child_col)
        .agg(
            F.count_if(~F.col("defines")).alias("rows"),
            (~F.bool_or("defines")).alias("failed"),
        )
    )


def _check_reading_keys(readings: DataFrame) -> DataFrame:
    return readings.dropna(subset=["id", "read_time"]).select(
        F.lit(1).alias("rows"), (F.col("reading_key") != reading_key()).alias("failed")
    )


def _check_route_bounds(readings: DataFrame, routes: DataFrame) -> DataFrame:
    bound_cols = ["latmin", "latmax", "lonmin", "lonmax"]
    bounding_boxes = routes.select(F.col("tag").alias("route_tag"), *bound_cols)
    for bound_col in bound_cols:
        bounding_boxes = bounding_boxes.filter(F.abs(bound_col) < float("inf"))
    in_bounds = F.expr(
        "lat BETWEEN latmin AND latmax AND lon BETWEEN lonmin AND lonmax"
    )
    return (
        readings.filter(is_valid_position())
        .join(bounding_boxes, "route_tag")
        .select(F.lit(1).alias("rows"), (~in_bounds).alias("failed"))
    )
