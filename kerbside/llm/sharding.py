"""Split rows into contiguous shards of nearly equal size using global prefix sums of bytes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.frames import materialize_with_metrics, text_bytes, restore_columns
from kerbside.llm.prefix_sums import with_prefix_sums

ID_BYTES = 8


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return F.octet_length(text_bytes()).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame,
    shard_count: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's zero-based ``shard`` and ``slot`` (its position within the shard).

    Rows are sorted by ``order_by`` and split at equal intervals of cumulative size. Each row is
    assigned by its midpoint, so a shard differs from the target size by at most the largest row.
    A shard may be empty if a row exceeds the target. The trailing shards of a tiny table may
    also be empty, because the target is rounded up to whole bytes.

    Null keys sort first and ties are broken by size. Duplicate rows each get a slot and may land
    in different shards. Empty input gives empty output. Existing ``shard`` and ``slot`` columns
    are overwritten, and all other columns are preserved.

    Args:
        size: Row size in bytes, ``stored_size`` by default. Null or less than 1 counts as 1.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    size = F.greatest(stored_size() if size is None else size.cast("long"), F.lit(1))
    columns = {"key": F.struct(*order_by), "size": size}
    materialized_df, metrics = materialize_with_metrics(
        df, columns, bytes=F.sum("size")
    )
    target_bytes = math.ceil((metrics["bytes"] or 1) / shard_count)

    offsets_df = with_prefix_sums(
        materialized_df,
        F.struct("key", "size", "row_id"),
        offset=F.col("size"),
        rank=F.lit(1),
    )
    sharded_df = offsets_df.withColumn(
        "shard", F.expr(f"int((offset + size div 2) div {target_bytes})")
    )
    # Small enough to broadcast: at most one row per shard.
    first_ranks_df = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    slot = F.col("rank") - F.col("first_rank")
    return restore_columns(
        sharded_df.join(first_ranks_df, "shard"), shard=F.col("shard"), slot=slot
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
