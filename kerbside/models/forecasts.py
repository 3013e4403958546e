"""Forecasts of trip and leg times, trained before a cut-off and tested after it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.quantiles import lower_median
from kerbside.functions.times import day_type, wall_clock
from kerbside.models.evaluation import Evaluation
from kerbside.models.factors import Factor, FactorModel
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize
from kerbside.trips.tracks import TRACK

UPPER_QUANTILE = 0.9

_TIME_OF_WEEK_COLS = ["day_type", "hour"]

# Direction is fitted twice because its first estimate is confounded by its operating hours.
TRIP_FACTORS = (
    Factor(["direction_tag"]),
    Factor(_TIME_OF_WEEK_COLS, caution=2),
    Factor(["direction_tag"], caution=1),
)

LEG_FACTORS = (
    Factor(_TIME_OF_WEEK_COLS, caution=20),
    Factor(["stop_tag1", "stop_tag2"], caution=2),
)


def evaluate_trip_duration_forecast(trips: DataFrame, cutoff: datetime) -> Evaluation:
    """Forecast duration from direction and start time for trips starting at or after the cut-off.

    The metrics compare the error with a baseline that always predicts the direction's median.
    """
    trips = materialize(
        trips.select(
            *TRACK,
            "trip_end",
            F.col("duration_s").alias("actual_s"),
            *_time_features("trip_id"),
        )
    )
    train_df = trips.filter(F.col("trip_end") < wall_clock(cutoff))
    test_df = trips.filter(F.col("trip_id") >= wall_clock(cutoff))
    forecasts = FactorModel.fit(train_df, "actual_s", TRIP_FACTORS).predict(
        test_df, "predicted_s"
    )

    median = lower_median("actual_s").alias("median_s")
    with_baseline = look_up(
        forecasts,
        train_df.groupBy("direction_tag").agg(median),
        "direction_tag",
        "left",
    ).withColumn("baseline_s", F.coalesce("median_s", train_df.agg(median).scalar()))
    return Evaluation.of(
        with_baseline,
        ["vehicle_id", "trip_id", "direction_tag", "actual_s", "predicted_s"],
        **_error_metrics(),
    )


def evaluate_leg_time_forecast(legs: DataFrame, cutoff: datetime) -> Evaluation:
    """Forecast leg times, with an upper bound, for trips starting at or after the cut-off.

    ``upper_s`` should cover the fraction ``UPPER_QUANTILE`` of legs; ``coverage`` is the observed
    fraction. The baseline always predicts the median of all training legs.
    """
    legs = legs.withColumnRenamed("travel_s", "actual_s")
    legs = materialize(legs.select("*", *_time_features("depart_time")))
    train_df = legs.filter(F.col("trip_id") < wall_clock(cutoff))
    test_df = legs.filter(F.col("trip_id") >= wall_clock(cutoff))
    model = FactorModel.fit(train_df, "actual_s", LEG_FACTORS)
    forecasts = model.predict(test_df, "predicted_s").withColumns(
        {
            "upper_s": F.col("predicted_s")
            * model.overrun(train_df, "actual_s", UPPER_QUANTILE),
            "baseline_s": train_df.agg(lower_median("actual_s")).scalar(),
        }
    )
    return Evaluation.of(
        forecasts,
        [*TRACK, "stop_order", "actual_s", "predicted_s", "upper_s"],
        **_error_metrics(),
        coverage=F.avg((F.col("actual_s") <= F.col("upper_s")).cast("int")),
    )


def _time_features(time_col: str) -> list[Column]:
    return [day_type(time_col).alias("day_type"), F.hour(time_col).alias("hour")]


def _error_metrics() -> dict[str, Column]:
    return {
        "tested": F.count("*"),
        "mean_abs_error_s": F.avg(F.abs(F.col("predicted_s") - F.col("actual_s"))),
        "baseline_error_s": F.avg(F.abs(F.col("baseline_s") - F.col("actual_s"))),
    }
