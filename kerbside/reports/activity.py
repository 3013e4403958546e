"""Fleet activity reports by route, direction, day and hour.

Readings are aggregated before joining to lookup tables, so a busy route is never a hot join key.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.quantiles import approximate_quantiles
from kerbside.functions.tags import is_present, null_if_missing
from kerbside.functions.times import wall_clock
from kerbside.network.lookups import get_route_directions

# Speeds above this are sensor faults.
MAX_SPEED_KMH = 150

MAP_CELLS_PER_DEGREE = 200

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def is_plausible_speed() -> Column:
    """Return a predicate for speeds that are plausible for a transit vehicle."""
    return F.col("speed_kmhr").between(0, MAX_SPEED_KMH)


def rank_routes_by_readings(
    routes: DataFrame, readings: DataFrame, as_of: date
) -> DataFrame:
    """Rank routes by distinct readings since one week before ``as_of``, busiest first."""
    per_vehicle = (
        readings.filter(F.col("read_time") >= wall_clock(as_of - timedelta(weeks=1)))
        .groupBy(
            "route_tag", null_if_missing("direction_tag").alias("direction_tag"), "id"
        )
        .agg(F.count_distinct("read_time").alias("reads"))
    )
    per_route = per_vehicle.groupBy("route_tag").agg(
        F.count_distinct("id").alias("vehicles_seen"),
        F.sum("reads").alias("reads_taken"),
        F.count_distinct("direction_tag").alias("active_directions"),
    )
    titles = routes.select(
        F.col("tag").alias("route_tag"), F.col("title").alias("route_title")
    )
    return titles.join(per_route, "route_tag").orderBy(
        F.desc("reads_taken"), "route_tag"
    )


def summarise_weekday_activity(
    routes: DataFrame,
    directions: DataFrame,
    readings: DataFrame,
    as_of: date,
    weeks_back: int = 1,
    route_tag: str | None = None,
) -> DataFrame:
    """Summarise activity per direction and weekday, with the first and last reading times.

    The date range includes both ``as_of`` and the same weekday ``weeks_back`` weeks earlier. The
    times of day come from the earliest and latest readings, which may be a week apart.
    """
    route_directions = get_route_directions(routes, directions).drop("route_title")
    if route_tag is not None:
        route_directions = route_directions.filter(F.col("route_tag") == route_tag)
    activity = (
        readings.filter(
            F.col("read_time") >= wall_clock(as_of - timedelta(weeks=weeks_back))
        )
        .groupBy("direction_tag", (F.dayofweek("read_time") - 1).alias("weekday"))
        .agg(
            *_volume_aggregates(),
            F.min("read_time").alias("first"),
            F.max("read_time").alias("last"),
        )
    )
    return (
        route_directions.join(activity, "direction_tag")
        .select(
            *route_directions.columns,
            F.col("weekday").cast("string"),
            F.date_format("first", "EEE").alias("day"),
            "vehicles_seen",
            "reads_taken",
            F.date_format("first", "HH:mm:ss").alias("min_read_time"),
            F.date_format("last", "HH:mm:ss").alias("max_read_time"),
        )
        .orderBy("route_tag", "heading", "direction_tag", "weekday")
    )


def compute_daily_volume(readings: DataFrame, as_of: date) -> DataFrame:
    """Count daily vehicles and readings since one month before ``as_of``, with a running total."""
    # The unpartitioned window only processes one row per calendar day.
    running_total = F.sum("reads_taken").over(Window.orderBy("date"))
    return (
        readings.filter(F.col("read_time") >= F.add_months(wall_clock(as_of), -1))
        .groupBy(F.to_date("read_time").alias("date"))
        .agg(*_volume_aggregates())
        .select(
            "date",
            F.date_format("date", "EEE").alias("weekday"),
            "vehicles_seen",
            "reads_taken",
            running_total.alias("cumul_reads"),
        )
    )


def compute_hourly_volume(readings: DataFrame, day: date) -> DataFrame:
    """Count vehicles and readings per hour of the given day, with a running total."""
    running_total = F.sum("reads_taken").over(
        Window.partitionBy("date").orderBy("hour")
    )
    return (
        readings.filter(F.to_date("read_time") == F.lit(day))
        .groupBy(
            F.to_date("read_time").alias("date"), F.hour("read_time").alias("hour")
        )
        .agg(*_volume_aggregates())
        .withColumn("cumul_reads", running_total)
    )


def build_fleet_rollup(readings: DataFrame) -> DataFrame:
    """Count readings and approximate distinct vehicles by route and day, route, day and overall.

    Readings are aggregated once into an HLL sketch per route and day; rollups merge the sketches.
    """
    sketches = (
        readings.filter(is_present("route_tag"))
        .dropna(subset=["id", "read_time"])
        .groupBy("route_tag", F.to_date("read_time").alias("read_date"))
        .agg(
            F.count("*").alias("reads"),
            F.hll_sketch_agg(F.xxhash64("id"), _SKETCH_BITS).alias("vehicles"),
        )
    )
    level = F.get(
        F.lit(["route_day", "route", "day", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("route_tag", "read_date")
        .agg(
            level.alias("level"),
            F.sum("reads").alias("reads_taken"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_seen"),
        )
        .select("level", "route_tag", "read_date", "reads_taken", "vehicles_seen")
    )


def build_speed_map(
    readings: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute median speed, free-flow (p85) speed and stationary counts by cell and hour of day."""
    cell_cols = [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    return (
        readings.filter(
            is_valid_position() & is_plausible_speed() & F.col("read_time").isNotNull()
        )
        .groupBy(*cell_cols, F.hour("read_time").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("speed_kmhr") == 0).alias("standing"),
            approximate_quantiles("speed_kmhr", [0.5, 0.85]).alias("speeds"),
        )
        .withColumns({"p50_kmh": F.col("speeds")[0], "p85_kmh": F.col("speeds")[1]})
        .drop("speeds")
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.count_distinct("id").alias("vehicles_seen"),
        F.count("*").alias("reads_taken"),
    ]
