"""Deduplicate rows by key and upsert batches into a keyed table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName
from kerbside.operators.joins import join_with_bloom_filter


def keep_greatest(
    rows: DataFrame, key: Sequence[str], rank: Sequence[ColumnOrName], **totals: Column
) -> DataFrame:
    """Keep the row with the highest ``rank`` per key, never mixing values from different rows.

    ``totals`` adds aggregates over all rows with that key. This runs as an aggregation, so hot
    keys are partially aggregated before the shuffle.
    """
    return _keep_one_per_key(F.max_by, rows, key, rank, totals)


def keep_min_per_key(
    rows: DataFrame, key: Sequence[str], rank: Sequence[ColumnOrName], **totals: Column
) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key. See ``keep_greatest``."""
    return _keep_one_per_key(F.min_by, rows, key, rank, totals)


def _keep_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    rank: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*rank)).alias("_winner")
    return (
        rows.groupBy(*key)
        .agg(selected_row, *(agg_expr.alias(name) for name, agg_expr in totals.items()))
        .select(*key, "_winner.*", *totals)
        .select(*rows.columns, *totals)
    )


def merge_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str], *, insert: bool = True
) -> DataFrame:
    """Return the target after upserting a batch, whose keys must be unique.

    The batch may contain any subset of the target's columns. Supplied values overwrite existing
    ones, even when null, and NaN is stored as null. An omitted column keeps its value, or is null
    in an inserted row. With ``insert=False``, keys missing from the target are ignored. Most
    target rows with no match in the batch are not shuffled.
    """
    unknown_cols = sorted(set(batch.columns) - set(target.columns))
    if unknown_cols:
        raise ValueError(f"the batch has columns that the table lacks: {unknown_cols}")
    key = list(key)
    batch = nan_to_null(batch)
    if insert and len(batch.columns) == len(target.columns):
        unchanged_df = join_with_bloom_filter(
            target, batch.select(*key), key, "left_anti"
        )
        return unchanged_df.unionByName(batch).select(*target.columns)

    update_cols = [name for name in batch.columns if name not in key]
    updates = batch.select(*key, F.struct(*update_cols).alias("_new"))
    new_values = F.col("_new")
    update_exprs = {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        join_with_bloom_filter(target, updates, key, "full_outer" if insert else "left")
        .withColumns(update_exprs)
        .select(*target.columns)
    )


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return rows.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )
