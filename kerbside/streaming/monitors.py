"""Batch handlers that monitor data collection and traffic as responses arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.tags import is_present
from kerbside.functions.times import bucket_start, seconds_between, time_bucket
from kerbside.ingest.flatten import fresh_readings, latest_poll_order
from kerbside.operators.merge import keep_greatest
from kerbside.operators.partitioning import repartition_if_small
from kerbside.reports.activity import is_plausible_speed
from kerbside.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, TableSpec, columns
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize_and_measure
from kerbside.sources.table import UNDATED_PARTITION

WINDOW_S = 900

# Minimum time without a report from a vehicle that counts as a reporting gap.
GAP_THRESHOLD_S = 600

# An alert needs this many readings, with a mean speed below this fraction of the baseline.
MIN_ALERT_READINGS = 5
ALERT_SPEED_RATIO = 0.5

ROUTE_ACTIVITY = TableSpec(
    "route_activity",
    columns(
        route_tag=TEXT,
        window_start=TIMESTAMP,
        vehicles_seen=LONG,
        reads_taken=LONG,
        last_read=TIMESTAMP,
    ),
    key=("route_tag", "window_start"),
    time="window_start",
)

# Readings are unique per vehicle and minute, so a vehicle's readings in a window fit one bitmask.
ROUTE_ACTIVITY_MINUTES = TableSpec(
    "route_activity_minutes",
    columns(
        route_tag=TEXT,
        window_start=TIMESTAMP,
        id=TEXT,
        minutes=LONG,
        read_time=TIMESTAMP,
    ),
    key=("route_tag", "window_start", "id"),
    time="window_start",
)

SLOWDOWN_ALERTS = TableSpec(
    "slowdown_alerts",
    columns(
        direction_tag=TEXT,
        window_start=TIMESTAMP,
        readings=LONG,
        live_kmh=DOUBLE,
        usual_kmh=DOUBLE,
    ),
    key=("direction_tag", "window_start"),
    time="window_start",
)

SLOWDOWN_POLLS = TableSpec(
    "slowdown_alerts_polls",
    columns(
        reading_key=TEXT,
        window_start=TIMESTAMP,
        direction_tag=TEXT,
        speed_kmhr=INT,
        fetched_at=TIMESTAMP,
        read_time=TIMESTAMP,
        response_id=LONG,
        entry_index=INT,
    ),
    key=("window_start", "reading_key"),
    time="window_start",
)

# A span of continuous reporting by a vehicle, and the gap after it. A vehicle's latest
# span has no next_read yet, which keeps all open spans in one partition.
REPORTING_SPANS = TableSpec(
    "reporting_spans",
    columns(
        vehicle_id=TEXT,
        first_read=TIMESTAMP,
        last_read=TIMESTAMP,
        next_read=TIMESTAMP,
        gap_s=LONG,
    ),
    key=("vehicle_id", "next_read"),
    time="next_read",
)


def count_route_activity(database: Database, responses: DataFrame) -> None:
    """Update ``ROUTE_ACTIVITY``: distinct vehicles and readings per route and 15-minute window."""

    def aggregate_by_vehicle(df: DataFrame) -> DataFrame:
        return df.groupBy(*ROUTE_ACTIVITY_MINUTES.key).agg(
            F.bit_or("minutes").alias("minutes"), F.max("read_time").alias("read_time")
        )

    def aggregate_by_route(vehicle_activity: DataFrame) -> DataFrame:
        return vehicle_activity.groupBy(*ROUTE_ACTIVITY.key).agg(
            F.count("*").alias("vehicles_seen"),
            F.sum(F.bit_count("minutes")).alias("reads_taken"),
            F.max("read_time").alias("last_read"),
        )

    route_readings = _parse_readings(responses).filter(F.col("route_tag").isNotNull())
    with_bitmask = route_readings.withColumn(
        "minutes", F.expr("shiftleft(1L, minute(read_time))")
    )
    _refresh_windows(
        database,
        with_bitmask,
        ROUTE_ACTIVITY_MINUTES,
        aggregate_by_vehicle,
        ROUTE_ACTIVITY,
        aggregate_by_route,
    )


def compute_baseline_speeds(readings: DataFrame) -> DataFrame:
    """Compute each direction's mean speed, ``usual_kmh``, from stored readings."""
    mean_speed = F.avg("speed_kmhr").alias("usual_kmh")
    return _filter_valid_speeds(readings).groupBy("direction_tag").agg(mean_speed)


def raise_slowdown_alerts(
    database: Database, responses: DataFrame, usual: DataFrame
) -> None:
    """Update ``SLOWDOWN_ALERTS``: windows in which a direction's speed was far below ``usual``.

    Late polls are processed like any others, and may retract an alert.
    """

    def detect_slowdowns(polls: DataFrame) -> DataFrame:
        return (
            _filter_valid_speeds(polls)
            .groupBy("direction_tag", "window_start")
            .agg(F.count("*").alias("readings"), F.avg("speed_kmhr").alias("live_kmh"))
            .filter(F.col("readings") >= MIN_ALERT_READINGS)
            .join(usual, "direction_tag")
            .filter(F.col("live_kmh") < ALERT_SPEED_RATIO * F.col("usual_kmh"))
        )

    keep_latest = partial(
        keep_greatest, key=SLOWDOWN_POLLS.key, rank=latest_poll_order()
    )
    readings = _parse_readings(responses)
    _refresh_windows(
        database,
        readings,
        SLOWDOWN_POLLS,
        keep_latest,
        SLOWDOWN_ALERTS,
        detect_slowdowns,
    )


def track_silences(database: Database, responses: DataFrame) -> None:
    """Merge a batch's report times into ``REPORTING_SPANS``.

    A late report can only extend or merge spans, so no other state is needed. Spans whose gap
    ended before the batch's first report are skipped by partition pruning.
    """
    table = database.open(REPORTING_SPANS)
    span_bounds = [
        F.min("first_read").alias("first_read"),
        F.max("last_read").alias("last_read"),
    ]
    # A gap cannot fit within one bucket, so each bucket is pre-aggregated to one span.
    bucket = time_bucket("first_read", GAP_THRESHOLD_S).alias("bucket")
    reports = _parse_readings(responses).select("id", "read_time", "read_time")
    new_spans, metrics = materialize_and_measure(
        reports.toDF("vehicle_id", "first_read", "last_read")
        .groupBy("vehicle_id", bucket)
        .agg(*span_bounds)
        .drop("bucket"),
        first=F.min("first_read").cast("string"),
    )
    if metrics["first"] is None:
        return

    def merge_spans(stored: DataFrame) -> DataFrame:
        spans = stored.select(*new_spans.columns).union(new_spans)
        latest_read_time = spans.agg(F.max("last_read")).scalar()
        vehicle_window = Window.partitionBy("vehicle_id").orderBy(
            "first_read", "last_read"
        )
        previous_end = F.max("last_read").over(
            vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_after_gap = seconds_between(previous_end, "first_read") >= GAP_THRESHOLD_S
        return (
            spans.withColumn("after_silence", is_after_gap)
            .withColumn("span", F.count_if("after_silence").over(vehicle_window))
            .groupBy("vehicle_id", "span")
            .agg(*span_bounds)
            .withColumn("next_read", F.lead("first_read").over(vehicle_window))
            .withColumn(
                "gap_s",
                seconds_between("last_read", F.coalesce("next_read", latest_read_time)),
            )
        )

    batch_start = metrics["first"].replace(" ", "T")
    affected_partitions = [
        name for name in table.dated_partitions() if name >= batch_start[: len(name)]
    ]
    table.rewrite(merge_spans, [UNDATED_PARTITION, *affected_partitions])


def read_gaps(database: Database) -> DataFrame:
    """Read the reporting gaps. Ongoing gaps are measured up to the fleet's latest report."""
    return (
        database.read(REPORTING_SPANS)
        .filter(F.col("gap_s") >= GAP_THRESHOLD_S)
        .drop("first_read")
    )


def _parse_readings(responses: DataFrame) -> DataFrame:
    return fresh_readings(repartition_if_small(responses))


def _filter_valid_speeds(readings: DataFrame) -> DataFrame:
    return readings.filter(is_plausible_speed() & is_present("direction_tag"))


def _refresh_windows(
    database: Database,
    readings: DataFrame,
    state_spec: TableSpec,
    reduce_by_key: Callable[[DataFrame], DataFrame],
    results_spec: TableSpec,
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into the state table, one row per key, and recompute the affected windows."""
    state = database.open(state_spec)
    results = database.open(results_spec)
    windowed = readings.withColumn("window_start", bucket_start("read_time", WINDOW_S))
    batch, affected_partitions = materialize_and_measure(
        reduce_by_key(windowed.select(*state_spec.columns)),
        state=F.collect_set(state.partition),
        results=F.collect_set(results.partition),
    )
    state.rewrite(
        lambda stored: reduce_by_key(stored.unionByName(batch)),
        affected_partitions["state"],
    )

    windows = batch.select("window_start").distinct()
    updates = summarise(
        state.read(affected_partitions["state"]).join(
            windows, "window_start", "left_semi"
        )
    )
    results.rewrite(
        lambda stored: stored.join(windows, "window_start", "left_anti").unionByName(
            updates
        ),
        affected_partitions["results"],
    )
