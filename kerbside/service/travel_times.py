"""Travel-time distributions for links, origin-destination stop pairs and end-to-end trips."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.quantiles import approximate_quantiles, quantiles
from kerbside.functions.times import day_type, seconds_between
from kerbside.schemas import DATE, INT, LONG, TEXT, TableSpec, columns
from kerbside.sources.database import Database
from kerbside.trips.tracks import TRACK

LEG_BIN_S = 15
TRIP_BIN_MIN = 2

_BIN_KEYS = ("stop_tag1", "stop_tag2", "hour", "bin_start_s")

TRAVEL_TIME_STATS = TableSpec(
    "travel_time_stats",
    columns(
        stop_tag1=TEXT,
        stop_tag2=TEXT,
        hour=INT,
        bin_start_s=LONG,
        date=DATE,
        legs=LONG,
        total_s=LONG,
    ),
    key=(*_BIN_KEYS, "date"),
    time="date",
    period="day",
)


def compute_link_distributions(legs: DataFrame) -> DataFrame:
    """Compute exact travel-time statistics per stop tag pair, day type and hour."""
    min_s = F.min("travel_s")
    max_s = F.max("travel_s")
    # Force zero when all values are equal: merging partial variances can add floating-point error.
    stddev = F.stddev_samp("travel_s") * (max_s > min_s).cast("int")
    time_keys = [
        day_type("depart_time").alias("day_type"),
        F.hour("depart_time").alias("hour"),
    ]
    return legs.groupBy("stop_tag1", "stop_tag2", *time_keys).agg(
        F.count("*").alias("legs"),
        F.avg("travel_s").alias("mean_s"),
        stddev.alias("stddev_s"),
        min_s.alias("min_s"),
        max_s.alias("max_s"),
        *_p50_and_p90("travel_s"),
    )


def compute_hourly_quantiles(legs: DataFrame) -> DataFrame:
    """Compute approximate quantiles of leg travel time per direction and hour.

    Rows with a null ``direction_tag`` are the network-wide rollup.
    """
    return (
        legs.withColumn("hour", F.hour("depart_time"))
        .groupingSets([["direction_tag", "hour"], ["hour"]], "direction_tag", "hour")
        .agg(
            F.count("*").alias("legs"),
            approximate_quantiles("travel_s", [0.1, 0.5, 0.9]).alias("times"),
        )
        .withColumns({f"p{p}_s": F.col("times")[i] for i, p in enumerate((10, 50, 90))})
        .drop("times")
    )


def compute_ride_times(visits: DataFrame) -> DataFrame:
    """Compute mean, p50 and p90 ride times from each stop to every later stop in its direction.

    A track visits each stop at most once, so its ride count is bounded by the size of the
    direction's origin-destination matrix. Rides are exploded from a per-track array and
    pre-aggregated to counts per stop pair and duration before the shuffle.
    """
    visit = F.struct("stop_order", "stop_key", "visit_time")
    later_visits = F.slice("visits", F.col("index") + 2, F.size("visits"))
    return (
        visits.filter(F.col("stop_order").isNotNull())
        .groupBy(*TRACK)
        .agg(F.sort_array(F.collect_list(visit)).alias("visits"))
        .select("direction_tag", "visits", F.posexplode("visits").alias("index", "on"))
        .select("direction_tag", "on", F.explode(later_visits).alias("off"))
        .filter(F.col("off.stop_order") > F.col("on.stop_order"))
        .filter(F.col("off.visit_time") > F.col("on.visit_time"))
        .withColumn("ride_s", seconds_between("on.visit_time", "off.visit_time"))
        .groupBy(
            "direction_tag",
            F.col("on.stop_key").alias("from_stop_key"),
            F.col("off.stop_key").alias("to_stop_key"),
        )
        .agg(
            F.count("*").alias("rides"),
            F.avg("ride_s").alias("mean_s"),
            *_p50_and_p90("ride_s"),
        )
    )


def build_trip_time_histogram(trips: DataFrame) -> DataFrame:
    """Compute the share of single-direction trips per duration bin, by direction and start hour."""
    bin_start = F.floor(F.col("duration_s") / (60 * TRIP_BIN_MIN)) * TRIP_BIN_MIN
    histogram_window = Window.partitionBy("direction_tag", "hour")
    return (
        trips.filter(F.col("direction_count") == 1)
        .groupBy(
            "direction_tag",
            F.hour("trip_id").alias("hour"),
            bin_start.alias("bin_start_min"),
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("share", F.col("trips") / F.sum("trips").over(histogram_window))
    )


def merge_into_stats(
    database: Database, legs: DataFrame, dates: Collection[date]
) -> None:
    """Merge legs departing on ``dates`` into the stored travel-time histograms.

    Bins are partitioned by date, and reprocessing a date overwrites only that partition. The
    write is therefore idempotent: batches may overlap, repeat or arrive in any order.
    """
    daily_bins = legs.groupBy(
        "stop_tag1",
        "stop_tag2",
        F.hour("depart_time").alias("hour"),
        (F.floor(F.col("travel_s") / LEG_BIN_S) * LEG_BIN_S).alias("bin_start_s"),
        F.to_date("depart_time").alias("date"),
    ).agg(F.count("*").alias("legs"), F.sum("travel_s").alias("total_s"))
    table = database.open(TRAVEL_TIME_STATS)
    partitions = set(map(table.partition_at, dates))
    table.rewrite(lambda _: daily_bins.filter(F.col("date").isin(*dates)), partitions)


def read_stats(database: Database) -> DataFrame:
    """Aggregate the stored histograms across all dates, with each bin's first and last date."""
    return (
        database.read(TRAVEL_TIME_STATS)
        .groupBy(*_BIN_KEYS)
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("total_s").alias("total_s"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _p50_and_p90(duration_col: str) -> list[Column]:
    percentiles = quantiles(duration_col, [0.5, 0.9])
    return [percentiles[0].alias("p50_s"), percentiles[1].alias("p90_s")]
