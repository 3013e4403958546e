"""Deterministic k-means clustering.

Random initialization tends to miss small, distinct clusters and makes the result depend on
partitioning. Instead, the caller supplies a coarse grouping, which is merged into initial
centroids by Ward's method. Lloyd's algorithm then refines them until convergence, with one
aggregation per iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances below this are floating-point noise.
_SAME_POINT_TOLERANCE = 1e-20


def k_means(
    points: DataFrame, vector_col: str, num_dims: int, k: int, coarse_group: Column
) -> DataFrame:
    """Add each row's ``cluster`` and its ``squared_distance`` from that cluster's centroid.

    ``vector_col`` names a column of arrays of length ``num_dims``. ``coarse_group`` must have a
    low, fixed cardinality. There are ``k`` clusters unless there are fewer distinct vectors.
    ``points`` is scanned once per iteration, so materialize it first.
    """
    mean_vector = F.array(*(F.avg(F.col(vector_col)[i]) for i in range(num_dims)))
    groups = sorted(
        points.groupBy(coarse_group).agg(F.count("*"), mean_vector).collect()
    )
    sizes = [size for _, size, _ in groups] or [1]
    centroids = _merge_closest_clusters(
        sizes, [centroid for *_, centroid in groups] or [[0.0] * num_dims], k
    )

    farthest_point = F.max(F.struct("squared_distance", vector_col))
    # Each iteration lowers the total squared distance, so assignments cannot cycle.
    while True:
        assignments = _with_nearest_centroid(points, vector_col, centroids)
        clusters = sorted(
            assignments.groupBy("cluster").agg(mean_vector, farthest_point).collect()
        )
        max_squared_distance, outlier = max(
            (farthest for *_, farthest in clusters), default=(0.0, None)
        )
        if len(clusters) < k and max_squared_distance > _SAME_POINT_TOLERANCE:
            centroids = [
                *(centroids[cluster] for cluster, *_ in clusters),
                np.array(outlier),
            ]
        elif all(
            np.square(centroids[c] - mean).sum() <= _SAME_POINT_TOLERANCE
            for c, mean, _ in clusters
        ):
            return assignments
        else:
            centroids = [np.array(mean) for _, mean, _ in clusters]


def _merge_closest_clusters(
    sizes: list[int], means: list[list[float]], k: int
) -> list[np.ndarray]:
    """Repeatedly merge the pair of clusters with the lowest Ward cost until at most k remain."""
    weights = np.array(sizes, float)
    centroids = np.array(means)
    while len(weights) > k:
        cost = np.square(centroids[:, None] - centroids).sum(axis=2) / (
            1 / weights[:, None] + 1 / weights
        )
        np.fill_diagonal(cost, np.inf)
        pair = list(np.unravel_index(cost.argmin(), cost.shape))
        merged = np.average(centroids[pair], axis=0, weights=weights[pair])
        centroids = np.vstack([np.delete(centroids, pair, axis=0), merged])
        weights = np.append(np.delete(weights, pair), weights[pair].sum())
    return list(centroids)


def _with_nearest_centroid(
    points: DataFrame, vector_col: str, centroids: list[np.ndarray]
) -> DataFrame:
    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared_distance"), cluster_id.alias("cluster")
        )

    nearest = F.array_min(F.transform(F.array(*map(F.lit, centroids)), score_centroid))
    return points.select("*", F.inline(F.array(nearest)))
