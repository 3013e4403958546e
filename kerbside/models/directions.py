"""Infer a reading's direction from its route, position and heading."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.times import wall_clock
from kerbside.models.evaluation import Evaluation
from kerbside.network.lookups import get_direction_routes
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize

CELLS_PER_DEGREE = 200
SECTOR_DEGREES = 45

# Join keys for matching readings within a route, from most to least specific.
_FALLBACK_KEYS = (["cell", "sector"], ["sector"], ["cell"], [])


def infer_directions(
    readings_df: DataFrame, directions_df: DataFrame, cutoff: datetime
) -> Evaluation:
    """Predict a route direction for each reading that is unlabelled or at or after ``cutoff``.

    The prediction is the most common direction among the most similar training readings. Counts
    are kept in DataFrames, so routes can have any number of directions and cover any area.
    ``accuracy`` is measured on the held-out readings whose true direction is known.
    """
    candidates_df = get_direction_routes(directions_df).withColumn(
        "known_tag", F.col("direction_tag")
    )
    heading = F.when(F.col("heading") >= 0, F.col("heading") % 360)
    cell = F.array(
        *(F.floor(F.col(axis) * CELLS_PER_DEGREE) for axis in ("lat", "lon"))
    )
    features_df = (
        readings_df.filter(is_valid_position() & F.col("read_time").isNotNull())
        .join(candidates_df, ["route_tag", "direction_tag"], "left")
        .withColumns({"cell": cell, "sector": F.floor(heading / SECTOR_DEGREES)})
    )
    is_training = F.col("known_tag").isNotNull() & (
        F.col("read_time") < wall_clock(cutoff)
    )

    # Add every direction with a count of 0, so routes unseen in training still get a prediction.
    counts_df = materialize(
        features_df.filter(is_training)
        .groupBy("route_tag", "cell", "sector", "known_tag")
        .count()
        .unionByName(
            candidates_df.select("route_tag", "known_tag"), allowMissingColumns=True
        )
        .fillna({"count": 0})
    )

    inference_df = features_df.filter(~is_training)
    prediction_cols = []
    for feature_cols in _FALLBACK_KEYS:
        join_keys = ["route_tag", *feature_cols]
        prediction_cols.append(f"guess_{len(prediction_cols)}")
        votes_df = counts_df.groupBy(*join_keys, "known_tag").agg(
            F.sum("count").alias("votes")
        )
        most_common = F.min(F.struct(-F.col("votes"), "known_tag"))["known_tag"].alias(
            prediction_cols[-1]
        )
        inference_df = look_up(
            inference_df,
            votes_df.groupBy(*join_keys).agg(most_common),
            join_keys,
            "left",
        )

    predictions_df = inference_df.select(
        "reading_key",
        "route_tag",
        "known_tag",
        F.coalesce(*prediction_cols).alias("predicted_tag"),
    ).filter(F.col("predicted_tag").isNotNull())
    return Evaluation.of(
        predictions_df,
        predictions_df.columns,
        tested=F.count("known_tag"),
        accuracy=F.avg((F.col("predicted_tag") == F.col("known_tag")).cast("int")),
    )
