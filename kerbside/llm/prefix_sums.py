"""Compute ordered prefix sums over an entire table without a global window."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.scratch import materialize, materialize_and_measure

# Caps the list of range boundaries held by every task. Past this limit, ranges get larger instead.
_MAX_RANGES = 1 << 18


def with_prefix_sums(
    df: DataFrame, sort_key: Column, **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``value_cols``, named after its keyword.

    Only the keys and values are range-partitioned, to get each partition's first key and totals.
    Each row then finds its range by binary search and adds the totals of the preceding ranges to
    a running sum within its own. Full rows are shuffled only once, and the output is sorted.

    ``df`` is read more than once and must not change between reads. ``sort_key`` must be unique,
    which also keeps the ranges balanced even if its leading fields are skewed.
    """
    num_partitions = get_shuffle_partitions(df)
    keyed_df = df.withColumns({"_key": sort_key, **value_cols})
    ranges = _compute_ranges(
        keyed_df.select("_key", *value_cols), num_partitions, list(value_cols)
    )

    ranged_df = _with_range(keyed_df, ranges, num_partitions)
    range_window = Window.partitionBy("_range")
    range_offsets = F.get(ranges, F.col("_range"))
    sums = {
        name: range_offsets[name] + _sum_before(name, range_window)
        for name in value_cols
    }
    return (
        ranged_df.repartitionById(num_partitions, "_range")
        .withColumns(sums)
        .drop("_key", "_range")
    )


def sort_into_balanced_partitions(
    df: DataFrame, sort_key: Column, size: Column, target: int
) -> DataFrame:
    """Sort rows into partitions of nearly equal total ``size``, each about ``target`` or less.

    Spark's range partitioning balances row counts and ignores row size. Here the boundaries come
    from prefix sums over just the keys and sizes. Rows with equal keys share a partition. The
    partition count is a multiple of the core count, so no core idles in the last wave of tasks.
    """
    size_per_key = df.groupBy(sort_key.alias("key")).agg(F.sum(size).alias("size"))
    sizes, metrics = materialize_and_measure(size_per_key, total=F.sum("size"))
    total_size = metrics["total"] or 1
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores * math.ceil(total_size / target / num_cores), _MAX_RANGES
    )

    midpoint = F.col("offset") + F.col("size") / 2
    offsets_df = with_prefix_sums(sizes, F.col("key"), offset=F.col("size"))
    starts = offsets_df.groupBy(
        F.floor(midpoint * num_partitions / (total_size + 1))
    ).agg(F.min("key").alias("_key"))
    ranged_df = _with_range(
        df.withColumn("_key", sort_key),
        _collect_range_starts(starts.select("_key")),
        num_partitions,
    )
    sorted_df = ranged_df.repartitionById(
        num_partitions, "_range"
    ).sortWithinPartitions("_key")
    return sorted_df.drop("_key", "_range")


def _with_range(keyed_df: DataFrame, ranges: Column, max_ranges: int) -> DataFrame:
    """Add ``_range`` by binary search: the index of the last range starting at or before ``_key``."""
    ranged_df = keyed_df.withColumn("_range", F.lit(0))
    for bit in reversed(range((max_ranges - 1).bit_length())):
        candidate = F.col("_range") + (1 << bit)
        at_or_after_start = F.col("_key") >= F.get(ranges, candidate)["_key"]
        ranged_df = ranged_df.withColumn(
            "_range", F.when(at_or_after_start, candidate).otherwise(F.col("_range"))
        )
    return ranged_df


def _compute_ranges(
    keyed_df: DataFrame, max_ranges: int, col_names: list[str]
) -> Column:
    """Return a sorted array of up to ``max_ranges`` ranges with their first keys and prefix sums."""
    totals = (
        keyed_df.repartitionByRange(max_ranges, "_key")
        .groupBy(F.spark_partition_id())
        .agg(
            F.min("_key").alias("_key"),
            *(F.sum(name).alias(name) for name in col_names)
        )
    )
    global_window = Window.partitionBy()
    starts = totals.select(
        "_key", *(_sum_before(name, global_window).alias(name) for name in col_names)
    )
    return _collect_range_starts(starts)


def _collect_range_starts(starts: DataFrame) -> Column:
    collected_df = starts.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("ranges")
    )
    return materialize(collected_df).scalar()


def _sum_before(col_name: str, window: Window) -> Column:
    preceding_rows = window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col_name).over(preceding_rows), F.lit(0))
