"""Current timetable selection and schedule adherence metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import evaluate_once
from kerbside.functions.quantiles import lower_median, quantiles
from kerbside.functions.times import MICROS_PER_SECOND, period_of_day, seconds_between
from kerbside.operators.joins import look_up
from kerbside.trips.tracks import TRACK

# Service class for each day of the week, Monday to Sunday.
SERVICE_CLASSES = ["wkd", "wkd", "wkd", "wkd", "wkd", "sat", "sun"]

# Maximum difference between a visit and its matched scheduled time.
MATCH_TOLERANCE_S = 1800
# Inclusive delay bounds within which a vehicle counts as on time.
EARLY_S, LATE_S = -60, 300
# Quantile of observed running times that the timetable should allow for.
PLANNING_QUANTILE = 0.85

MS_PER_DAY = 86_400_000

_BUCKETS_PER_DAY = 8
_MICROS_PER_BUCKET = MS_PER_DAY * 1000 // _BUCKETS_PER_DAY

_TIMED_STOP_KEYS = ["route_tag", "direction_name", "stop_tag"]


def current_cells(schedules: DataFrame) -> DataFrame:
    """Return the scheduled stop times in each route's latest timetable.

    Superseded rows remain in the table and are identified by ``last_extracted``. Skipped stops
    have negative times and are excluded. A service day may extend through the next calendar day.
    """
    latest_extracts = schedules.groupBy("route_tag").agg(
        F.max("last_extracted").alias("last_extracted")
    )
    is_valid = F.col("stop_tag").isNotNull() & F.col("epoch_time").between(
        0, 2 * MS_PER_DAY - 1
    )
    return look_up(
        schedules.filter(is_valid),
        latest_extracts,
        ["route_tag", "last_extracted"],
        "left_semi",
    )


def compute_service_spans(schedule: DataFrame) -> DataFrame:
    """Compute departure count, service span and max headway per timed stop and service class."""
    group_keys = ["route_tag", "service_class", "direction_name", "stop_tag"]
    departure_ms = F.col("epoch_time")
    # Each window partition contains one stop's distinct departure times for a service day.
    headway = departure_ms - F.lag(departure_ms).over(
        Window.partitionBy(*group_keys).orderBy(departure_ms)
    )
    return (
        schedule.select(*group_keys, departure_ms)
        .distinct()
        .withColumn("gap", headway)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("departures"),
            F.min(departure_ms).alias("first_ms"),
            F.max(departure_ms).alias("last_ms"),
            F.max("gap").alias("max_gap_ms"),
        )
    )


def filter_timed_stops(stops: DataFrame, schedule: DataFrame) -> DataFrame:
    """Keep stops whose tag appears in the timetable, since delay is undefined at other stops."""
    timed_stop_tags = schedule.select(F.col("stop_tag").alias("tag")).distinct()
    return look_up(stops, timed_stop_tags, "tag", "left_semi")


def compute_visit_delays(
    visits: DataFrame, directions: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Match each visit to the nearest scheduled stop time, adding ``due_time`` and ``delay_s``.

    Visits with no match within ``MATCH_TOLERANCE_S`` are dropped. Ties go to the earlier time.

    The timetable repeats weekly, so it is not expanded by date. Instead it is grouped into one
    row per timed stop and time-of-day bucket, listing the scheduled times within tolerance of
    that bucket and the weekdays on which they apply. Each visit joins to at most one such row.
    """
    tolerance = MATCH_TOLERANCE_S * MICROS_PER_SECOND
    due_micros = F.col("epoch_time").cast("long") * 1000
    buckets = F.sequence(
        *(
            F.floor((due_micros + offset) / _MICROS_PER_BUCKET)
            for offset in (-tolerance, tolerance)
        )
    )
    stop_time = F.struct(
        (due_micros - F.col("part") * _MICROS_PER_BUCKET).alias("due"),
        F.floor(F.col("part") / _BUCKETS_PER_DAY).cast("int").alias("days_later"),
        "service_class",
    )
    bucketed_schedule = (
        schedule.withColumn("part", F.explode(buckets))
        .groupBy(
            *_TIMED_STOP_KEYS,
            F.pmod("part", F.lit(_BUCKETS_PER_DAY)).alias("part_of_day"),
        )
        .agg(F.collect_set(stop_time).alias("calls"))
    )

    micros_of_day = F.pmod(F.unix_micros("visit_time"), F.lit(MS_PER_DAY * 1000))
    direction_lookup = directions.select(
        F.col("tag").alias("direction_tag"), "route_tag", "direction_name"
    )
    bucketed_visits = visits.join(direction_lookup, "direction_tag").withColumns(
        {
            "part_of_day": F.floor(micros_of_day / _MICROS_PER_BUCKET),
            "at": micros_of_day % _MICROS_PER_BUCKET,
            "weekday": F.weekday("visit_time"),
        }
    )

    def is_match(candidate: Column) -> Column:
        service_day = F.pmod(F.col("weekday") - candidate["days_later"], F.lit(7))
        in_service = candidate["service_class"] == F.get(
            F.lit(SERVICE_CLASSES), service_day
        )
        return (F.abs(F.col("at") - candidate["due"]) <= tolerance) & in_service

    def sort_key(candidate: Column) -> Column:
        return F.struct(
            F.abs(F.col("at") - candidate["due"]), candidate["due"].alias("due")
        )

    nearest_due = F.array_min(F.transform(F.filter("calls", is_match), sort_key))["due"]
    delay_micros = F.col("late_micros")
    return (
        look_up(bucketed_visits, bucketed_schedule, [*_TIMED_STOP_KEYS, "part_of_day"])
        .withColumn("late_micros", evaluate_once(F.col("at") - nearest_due))
        .filter(delay_micros.isNotNull())
        .select(
            *visits.columns,
            "route_tag",
            F.timestamp_micros(F.unix_micros("visit_time") - delay_micros).alias(
                "due_time"
            ),
            (delay_micros / MICROS_PER_SECOND).alias("delay_s"),
        )
    )


def summarise_punctuality(delays: DataFrame) -> DataFrame:
    """Compute early, on-time and late visit counts and mean delay per route and day."""
    delay = F.col("delay_s")
    return delays.groupBy("route_tag", F.to_date("visit_time").alias("visit_date")).agg(
        F.count("*").alias("visits"),
        F.count_if(delay < EARLY_S).alias("early"),
        F.count_if(delay.between(EARLY_S, LATE_S)).alias("on_time"),
        F.count_if(delay > LATE_S).alias("late"),
        F.avg(delay).alias("mean_delay_s"),
    )


def compute_running_times(delays: DataFrame) -> DataFrame:
    """Compare scheduled and observed running times between consecutive timed stops.

    Results are grouped by direction and period of day. ``needed_s`` is the observed running time
    at ``PLANNING_QUANTILE``. A negative ``slack_s`` means the timetable allows too little time;
    a large positive value means vehicles run early or must wait.
    """
    # Each window partition contains one row per timed stop in a single direction.
    track_window = Window.partitionBy(*TRACK).orderBy("stop_order", "stop_key")
    observed_quantiles = quantiles("took_s", [0.5, PLANNING_QUANTILE])
    return (
        delays.filter(F.col("stop_order").isNotNull())
        .withColumn(
            "next",
            F.lead(F.struct("stop_tag", "visit_time", "due_time")).over(track_window),
        )
        .withColumn("took_s", seconds_between("visit_time", "next.visit_time"))
        .withColumn("allowed_s", seconds_between("due_time", "next.due_time"))
        .filter((F.col("took_s") > 0) & (F.col("allowed_s") > 0))
        .groupBy(
            "direction_tag",
            F.col("stop_tag").alias("stop_tag1"),
            F.col("next.stop_tag").alias("stop_tag2"),
            period_of_day("due_time").alias("period"),
        )
        .agg(
            F.count("*").alias("runs"),
            lower_median("allowed_s").alias("scheduled_s"),
            observed_quantiles[0].alias("typical_s"),
            observed_quantiles[1].alias("needed_s"),
        )
        .withColumn("slack_s", F.col("scheduled_s") - F.col("needed_s"))
    )
