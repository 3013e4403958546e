"""Spatial join of two sets of positions within a radius."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import cartesian_m, distance_m
from kerbside.session import broadcast_limit, get_group_limit
from kerbside.sources.scratch import materialize_and_measure

_CELL_COLS = ["_cell_x", "_cell_y", "_cell_z"]

# Added to the search radius so that rounding in the grid coordinates does not drop any pairs.
_TOLERANCE_M = 0.01

# Conservative in-memory size of a right row after replication to eight cells.
_BYTES_PER_RIGHT_ROW = 8 * 128


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    left_position: tuple[str, str],
    right_position: tuple[str, str],
    radius_m: float,
    how: str = "inner",
    right_rows: int | None = None,
) -> DataFrame:
    """Join rows whose positions are at most ``radius_m`` apart, adding ``distance_meters``.

    Positions name (lat, lon) columns and must be valid; the sides must not share column names.

    Space is divided into cubic grid cells one search diameter wide. Each left row belongs to one
    cell and each right row is replicated to the cells its radius overlaps (at most eight), giving
    an equi-join that compares each pair at most once. Put the larger table on the left. Unlike a
    lat/lon grid, a 3D grid needs no special handling at the poles or the antimeridian.

    Spark's size estimate ignores this replication, so the join strategy is hinted explicitly. The
    right side is broadcast only if its row count is given as ``right_rows`` and is small.

    A skewed cell produces many pairs from few bytes, which adaptive query execution does not
    detect. Its left rows are therefore salted across tasks and its right rows replicated per salt.
    """
    padded_radius = radius_m + _TOLERANCE_M
    width = 2 * padded_radius
    for cell_col, coord in zip(_CELL_COLS, cartesian_m(*left_position)):
        left = left.withColumn(cell_col, F.floor(coord / width))
    for cell_col, coord in zip(_CELL_COLS, cartesian_m(*right_position)):
        cells = F.sequence(
            F.floor((coord - padded_radius) / width),
            F.floor((coord + padded_radius) / width),
        )
        right = right.withColumn(cell_col, F.explode(cells))
    distance = distance_m(*left_position, *right_position)

    def join_cells(
        left: DataFrame, right: DataFrame, keys: list[str], strategy: str
    ) -> DataFrame:
        renamed = right.withColumnsRenamed(
            {key: f"{key}_reached" for key in keys}
        ).hint(strategy)
        same_cell = [F.col(key) == F.col(f"{key}_reached") for key in keys]
        return (
            left.join(renamed, [*same_cell, distance <= radius_m], how)
            .withColumn("distance_meters", distance)
            .drop(*keys, *(f"{key}_reached" for key in keys))
        )

    max_broadcast_rows = broadcast_limit(left.sparkSession) // _BYTES_PER_RIGHT_ROW
    strategy = (
        "merge"
        if right_rows is None or right_rows > max_broadcast_rows
        else "broadcast"
    )
    skewed_cells, num_salt_buckets = _find_skewed_cells(left, right)
    if not num_salt_buckets:
        return join_cells(left, right, _CELL_COLS, strategy)

    def salt_skewed_rows(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            df.join(skewed_cells, _CELL_COLS).withColumn("_share", salt).drop("_shares")
        )
        # Salt buckets are hash-partitioned, so use extra partitions to reduce collisions.
        return salted_df.repartition(2 * num_salt_buckets, *_CELL_COLS, "_share")

    salted_left = salt_skewed_rows(
        left, F.pmod(F.xxhash64(*left.columns), F.col("_shares"))
    )
    salted_right = salt_skewed_rows(
        right, F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    unskewed_dfs = (
        df.join(skewed_cells, _CELL_COLS, "left_anti") for df in (left, right)
    )
    return join_cells(*unskewed_dfs, _CELL_COLS, strategy).unionByName(
        join_cells(salted_left, salted_right, [*_CELL_COLS, "_share"], "merge")
    )


def _find_skewed_cells(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame | None, int]:
    """Return the cells with too many pairs for one task, and the total number of salt buckets.

    ``_shares`` holds each cell's bucket count. Only cells with many right rows are considered: a
    cell with few right rows and very many left rows is also large in bytes, so Spark splits it
    automatically. As a result, this check rarely scans the larger side.
    """
    limit = get_group_limit(left.sparkSession)
    dense_df = right.groupBy(*_CELL_COLS).agg(F.count("*").alias("_right"))
    dense_df = dense_df.filter(F.col("_right") > math.isqrt(limit))
    if dense_df.isEmpty():
        return None, 0
    num_salts = F.least(F.count("*"), F.ceil(F.sum("_right") / limit)).alias("_shares")
    cells = (
        left.join(dense_df, _CELL_COLS)
        .groupBy(*_CELL_COLS)
        .agg(num_salts)
        .filter(F.col("_shares") > 1)
    )
    skewed_cells, metrics = materialize_and_measure(cells, shares=F.sum("_shares"))
    return skewed_cells, metrics["shares"] or 0
