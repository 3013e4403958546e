"""Score each trip by how far its path, pace and stopping deviate from a baseline.

The baseline is unsupervised: the median and median absolute deviation (MAD) of each measure, both
robust to outliers. Each trip is compared with others on its direction, falling back to the whole
network when the sample is too small. Pace is first normalized by the network-wide slowdown for
that hour and day type (weekday or weekend).

Scores are one-sided and cover only the part of the route that was travelled, so a trip is not
flagged just because an outage or a short turn truncated it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.anomalies.positions import (
    build_direction_paths,
    detect_off_route_readings,
)
from kerbside.functions.quantiles import lower_median
from kerbside.functions.times import day_type, seconds_between
from kerbside.network.graph import Network, build_ride_edges, get_stop_positions
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize
from kerbside.trips.movement import add_trip_steps
from kerbside.trips.segmentation import TRIP_ROW_ORDER, prepare_trip_readings
from kerbside.trips.tracks import TRACK, Tracks
from kerbside.trips.visits import VISIT_DISTANCE_THRESHOLD, stop_times

MIN_PEERS = 10
STANDING_M_PER_S = 0.5
CRAWLING_M_PER_S = 2.0
# Steps above this speed are GPS errors and are excluded from distance and pace.
JUMP_M_PER_S = 30.0

# Conventional outlier threshold for robust z-scores.
ANOMALY_SCORE_THRESHOLD = 3.5

# Scale factor from MAD to standard deviation, assuming a normal distribution.
_SIGMA_PER_MAD = 1.4826

_TRIP_KEYS = ["vehicle_id", "trip_id"]
_PACE_COLUMN = "seconds_per_km"


@dataclass(frozen=True)
class Measure:
    """A trip metric where higher is worse. Deviations below ``noise`` never flag a trip."""

    name: str
    aspect: str
    noise: float


MEASURES = (
    Measure("distance_meters", "path", noise=300.0),
    Measure("bypassed_stops", "path", noise=1.5),
    Measure("readings_off_route", "path", noise=0.75),
    Measure(_PACE_COLUMN, "pace", noise=10.0),
    Measure("crawled_s", "pace", noise=60.0),
    Measure("halted_s", "stopping", noise=60.0),
)
ASPECTS = tuple(dict.fromkeys(measure.aspect for measure in MEASURES))

# Quantization steps per unit of noise. Quantizing keeps exact medians cheap.
_STEPS_PER_NOISE_UNIT = 20


def measure_trips(
    readings: DataFrame, directions: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return one row per trip with its first direction and ``MEASURES`` (null if unavailable).

    ``halted_s`` is the time spent stationary mid-trip. Layovers at either terminus are expected and
    are excluded from both it and ``seconds_per_km``, the pace while moving. ``bypassed_stops``
    counts the stops skipped between the first and last visited stops.
    """
    trip_readings = materialize(prepare_trip_readings(readings))
    step_m, step_s = F.col("step_m"), F.col("step_s")
    is_moving = step_m >= STANDING_M_PER_S * step_s
    steps = add_trip_steps(trip_readings).withColumn(
        "moved_at", F.when(is_moving, F.col("read_time"))
    )
    steps = TRIP_ROW_ORDER.within("trip_id").with_extent(
        steps, "moved_at", "set_off", "arrived"
    )
    is_halted = ~is_moving & F.col("read_time").between(
        F.col("set_off"), F.col("arrived")
    )
    is_valid_move = is_moving & (step_m <= JUMP_M_PER_S * step_s)
    is_crawling = is_moving & (step_m < CRAWLING_M_PER_S * step_s)
    total_distance_m = F.sum(F.when(is_valid_move, step_m))
    movement_stats = steps.groupBy(*_TRIP_KEYS).agg(
        F.min(F.struct("read_time", "direction_tag"))["direction_tag"].alias(
            "direction_tag"
        ),
        total_distance_m.alias("distance_meters"),
        seconds_between("trip_id", F.max("read_time")).alias("duration_s"),
        F.try_divide(
            1000 * F.sum(F.when(is_valid_move, step_s)), total_distance_m
        ).alias(_PACE_COLUMN),
        F.sum(F.when(is_crawling, step_s).otherwise(0)).alias("crawled_s"),
        F.sum(F.when(is_halted, step_s).otherwise(0)).alias("halted_s"),
    )

    stop_sort_key = F.struct("stop_order", "visit_time")
    visit_key = F.when(F.col("nearest_d") < VISIT_DISTANCE_THRESHOLD, stop_sort_key)
    # Each window partition holds one row per stop of a single direction.
    track_window = Window.partitionBy(*TRACK)
    first_visit = F.min(visit_key).over(track_window)
    last_visit = F.max(visit_key).over(track_window)
    bypassed_counts = (
        stop_times(Tracks.from_trip_rows(trip_readings), directions, stops)
        .withColumn(
            "bypassed",
            stop_sort_key.between(first_visit, last_visit) & visit_key.isNull(),
        )
        .groupBy(*_TRIP_KEYS)
        .agg(F.count_if("bypassed").alias("bypassed_stops"))
    )

    paths = build_direction_paths(
        Network(build_ride_edges(directions, stops), get_stop_positions(stops))
    )
    keyed_by_trip = trip_readings.withColumnsRenamed(
        {"trip_id": "reading_key", "vehicle_id": "id"}
    )
    off_route_counts = (
        detect_off_route_readings(keyed_by_trip, paths)
        .groupBy("vehicle_id", "reading_key")
        .count()
    )
    output_columns = [
        "direction_tag",
        "duration_s",
        *(measure.name for measure in MEASURES),
    ]
    return (
        movement_stats.join(bypassed_counts, _TRIP_KEYS, "left")
        .join(
            off_route_counts.toDF(*_TRIP_KEYS, "readings_off_route"), _TRIP_KEYS, "left"
        )
        .fillna({"readings_off_route": 0})
        .select(*_TRIP_KEYS, *output_columns)
    )


def score_trips(trip_measures: DataFrame) -> DataFrame:
    """Add a robust z-score per aspect, their maximum as ``score``, and an anomaly flag.

    ``reason`` is the measure with the highest z-score, and ``unusual`` is true when that score
    exceeds ``ANOMALY_SCORE_THRESHOLD``.
    """
    trip_measures = materialize(trip_measures)
    quantized_measures = F.inline(F.array(*map(_quantize_measure, MEASURES)))
    values = _normalize_pace_for_traffic(trip_measures).select(
        *_TRIP_KEYS, "direction_tag", quantized_measures
    )
    values = materialize(values.filter(F.col("value").isNotNull()))
    direction_baselines = _compute_baseline_stats(
        values, ["direction_tag", "measure"], "own"
    ).filter(F.col("own.peers") >= MIN_PEERS)
    with_baselines = look_up(
        values, direction_baselines, ["direction_tag", "measure"], "left"
    )
    with_baselines = look_up(
        with_baselines,
        _compute_baseline_stats(values, ["measure"], "overall"),
        "measure",
    )

    baseline = F.coalesce("own", "overall")
    sigma = F.hypot(_SIGMA_PER_MAD * baseline["mad"], F.lit(_STEPS_PER_NOISE_UNIT))
    z_score = F.greatest(F.col("value") - baseline["median"], F.lit(0)) / sigma
    scores = with_baselines.groupBy(*_TRIP_KEYS).agg(
        *(
            F.max(F.when(F.col("aspect") == aspect, z_score)).alias(f"{aspect}_score")
            for aspect in ASPECTS
        ),
        F.max(z_score).alias("score"),
        F.max(F.struct(z_score, "measure"))["measure"].alias("reason"),
    )
    return trip_measures.join(scores, _TRIP_KEYS).withColumn(
        "unusual", F.col("score") > ANOMALY_SCORE_THRESHOLD
    )


def _normalize_pace_for_traffic(trip_measures: DataFrame) -> DataFrame:
    """Divide pace by the median ratio of pace to direction median for its day type and hour."""
    pace = F.col(_PACE_COLUMN)
    hour_keys = ["day_type", "hour"]
    with_hour = trip_measures.withColumns(
        {
            "day_type": day_type("trip_id"),
            "hour": F.hour("trip_id"),
            "rounded": F.rint(pace),
        }
    )
    median_paces = with_hour.groupBy("direction_tag").agg(
        lower_median("rounded").alias("usual")
    )
    traffic_factors = (
        look_up(with_hour, median_paces, "direction_tag")
        .withColumn("percent", F.rint(F.try_divide(100 * pace, F.col("usual"))))
        .groupBy(*hour_keys)
        .agg(
            lower_median("percent").alias("percent"), F.count("percent").alias("peers")
        )
        .filter((F.col("peers") >= MIN_PEERS) & (F.col("percent") > 0))
    )
    normalized_pace = F.coalesce(100 * pace / F.col("percent"), pace)
    return look_up(with_hour, traffic_factors, hour_keys, "left").withColumn(
        _PACE_COLUMN, normalized_pace
    )


def _quantize_measure(measure: Measure) -> Column:
    return F.struct(
        F.lit(measure.name).alias("measure"),
        F.lit(measure.aspect).alias("aspect"),
        F.rint(F.col(measure.name) * (_STEPS_PER_NOISE_UNIT / measure.noise))
        .cast("long")
        .alias("value"),
    )


def _compute_baseline_stats(
    values: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    medians = values.groupBy(*keys).agg(lower_median("value").alias("median"))
    agg_exprs = [lower_median("deviation").alias("mad"), F.count("*").alias("peers")]
    return (
        look_up(values, medians, keys)
        .withColumn("deviation", F.abs(F.col("value") - F.col("median")))
        .groupBy(*keys)
        .agg(F.struct(F.min("median").alias("median"), *agg_exprs).alias(output_column))
    )
