"""Joins that handle key skew and avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import add_seconds, time_bucket
from kerbside.operators.partitioning import fits_one_task
from kerbside.session import broadcast_limit
from kerbside.sources.scratch import materialize

# Conservative in-memory size of one value in a broadcast row, or of one Bloom filter word.
_BROADCAST_BYTES = 64
# Each key sets three bits in one 64-bit word, giving a false positive rate of about 2%.
_KEYS_PER_WORD = 6
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
# Whether each join type returns unmatched left rows.
_KEEPS_UNMATCHED = dict(
    inner=False, left_semi=False, left=True, left_anti=True, full_outer=True
)


def look_up(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed table with a lookup derived from an aggregation or join.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits
    a hot key across several tasks, but only if both sides come directly from a shuffle. A
    lookup already partitioned on the join key would prevent that, so it is rebalanced.
    """
    return facts.join(lookup.hint("rebalance"), on, how)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into possible matches for ``keys`` and definite non-matches.

    Rows are tested against a Bloom filter of the keys, without a shuffle. The filter is capped at
    the broadcast limit, so very large key sets produce more false positives. Null keys match.
    """
    key_cols = keys.columns
    if fits_one_task(df) or df.select(*key_cols).dtypes != keys.dtypes:
        return df, df.limit(0)
    max_words = broadcast_limit(df.sparkSession) // _BROADCAST_BYTES
    num_words = min(keys.count() // _KEYS_PER_WORD, max_words) + 1
    key_hash = F.xxhash64(*key_cols)
    word_idx = F.pmod(F.shiftright(key_hash, _WORD_SHIFT), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.join(
        F.broadcast(materialize(bloom_filter)), word_idx == F.col("_word"), "left"
    )
    might_match = bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask)
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )


def join_with_bloom_filter(
    large_df: DataFrame, small_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table with a much smaller one, shuffling only rows that might match.

    Both sides are read more than once.
    """
    on = list(on)
    if fits_one_task(large_df):
        return large_df.join(small_df, on, how)
    max_broadcast_values = broadcast_limit(large_df.sparkSession) // _BROADCAST_BYTES
    if (
        how != "full_outer"
        and small_df.count() * len(small_df.columns) <= max_broadcast_values
    ):
        return large_df.join(F.broadcast(small_df), on, how)
    candidate_df, unmatched_df = split_by_keys(large_df, small_df.select(*on))
    joined = candidate_df.join(small_df, on, how)
    return (
        joined.unionByName(unmatched_df, allowMissingColumns=True)
        if _KEEPS_UNMATCHED[how]
        else joined
    )


def join_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    horizon_s: int,
) -> DataFrame:
    """Add the time of the first same-key event at or after each probe (a forward as-of join).

    ``event_time`` is null if no event follows within ``horizon_s`` seconds. Probes and events
    are unioned and sorted once per key and time bucket, which avoids a many-to-many join and
    distributes a hot key over as many tasks as it has buckets.
    """
    bucket_s = 2 * horizon_s
    first_bucket = time_bucket(add_seconds(event_time, F.lit(-horizon_s)), bucket_s)
    probe_buckets = F.sequence(first_bucket, time_bucket(event_time, bucket_s))
    event_rows = events.select(
        *keys, event_time, F.explode(probe_buckets).alias("_bucket")
    )
    probe_rows = probes.withColumn("_bucket", time_bucket(probe_time, bucket_s))

    descending_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(
            F.coalesce(event_time, probe_time).desc(),
            F.col(probe_time).asc_nulls_first(),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_horizon = F.col(event_time) <= add_seconds(probe_time, F.lit(horizon_s))
    return (
        probe_rows.unionByName(event_rows, allowMissingColumns=True)
        .withColumn(event_time, F.min(event_time).over(descending_window))
        .filter(F.col(probe_time).isNotNull())
        .withColumn(event_time, F.when(within_horizon, F.col(event_time)))
        .drop("_bucket")
    )


def join_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    bucket_s: int = 3600,
) -> DataFrame:
    """Join each point to the same-key intervals that contain its time, bounds inclusive.

    A point is compared only with intervals overlapping its time bucket, not its key's full history.
    """
    overlapping_buckets = F.sequence(
        time_bucket(start, bucket_s), time_bucket(end, bucket_s)
    )
    return (
        points.withColumn("_bucket", time_bucket(time, bucket_s))
        .join(
            intervals.withColumn("_bucket", F.explode(overlapping_buckets)),
            [*keys, "_bucket"],
        )
        .filter(F.col(time).between(F.col(start), F.col(end)))
        .drop("_bucket")
    )
