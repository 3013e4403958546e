"""Cluster directions by their hourly usage profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.clustering import k_means
from kerbside.sources.scratch import materialize

MIN_READINGS = 30
DEFAULT_NUM_CLUSTERS = 4

_HOURS = range(24)


def build_hourly_profiles(readings: DataFrame, directions: DataFrame) -> DataFrame:
    """Build each direction's ``profile``: the fraction of its readings in each hour of the day.

    Directions with fewer than ``MIN_READINGS`` readings are excluded.
    """
    hourly_counts = (
        readings.groupBy("direction_tag", F.hour("read_time").alias("hour"))
        .count()
        .dropna()
    )
    hourly_fractions = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.zeroifnull(F.col("counts")[hour]) / F.col("readings"),
    )
    return (
        hourly_counts.groupBy("direction_tag")
        .agg(
            F.sum("count").alias("readings"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("readings") >= MIN_READINGS)
        .join(
            directions.select(F.col("tag").alias("direction_tag")),
            "direction_tag",
            "left_semi",
        )
        .select("direction_tag", "readings", hourly_fractions.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each direction's k-means cluster and its squared distance from the centroid.

    Clusters are numbered in order of their smallest direction tag. Fewer than ``num_clusters``
    are returned only if there are fewer distinct profiles.
    """
    # Initialise the clusters by peak hour and peak height.
    peak = F.array_max("profile")
    init_key = F.struct(F.array_position("profile", peak), F.floor(peak * 10))
    assignments = k_means(
        materialize(profiles), "profile", len(_HOURS), num_clusters, init_key
    )

    min_tags = assignments.groupBy("cluster").agg(F.min("direction_tag").alias("tag"))
    sorted_clusters = min_tags.agg(
        F.sort_array(F.collect_list(F.struct("tag", "cluster")))["cluster"]
    )
    cluster_id = F.array_position(sorted_clusters.scalar(), F.col("cluster")) - 1
    return assignments.select(
        "direction_tag",
        "readings",
        cluster_id.cast("int").alias("cluster_id"),
        "squared_distance",
    )
