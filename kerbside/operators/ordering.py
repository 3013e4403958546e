"""Skew-safe window functions that avoid sending a hot key to a single task.

A regular window sorts all rows of a key in one task. ``Ordering.prepare`` first counts the rows
per key and range-partitions keys above the group limit into consecutive slices, identified by an
extra column. The operators below then run their window per slice and propagate values across
slice boundaries through a table with one summary row per slice. If no key exceeds the limit they
use regular windows, and consecutive ones share a single shuffle. Both paths give the same results.

Slices remain valid after filtering, and for any ordering with the same sort order and extra keys.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.operators.partitioning import fits_one_task
from kerbside.session import get_group_limit
from kerbside.sources.scratch import materialize

_SLICE = "_slice"
_UNSLICED_ID = -1


def _is_sliced(df: DataFrame) -> bool:
    """Return True if ``Ordering.prepare`` found a hot key in this DataFrame."""
    return _SLICE in df.columns


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` (must be non-null) and sorted ascending by ``order``."""

    keys: Sequence[str]
    order: Sequence[str]

    def within(self, *keys: str) -> "Ordering":
        """Return an ordering with additional partition keys and the same sort order."""
        return Ordering([*self.keys, *keys], self.order)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Split keys that are too large for one task into slices.

        Unless the whole input is estimated to fit in one task, this triggers a count job over
        the key columns, so pass a stored or materialized DataFrame.
        """
        group_limit = get_group_limit(df.sparkSession)
        if fits_one_task(df):
            return df
        hot_key_counts = (
            df.groupBy(*self.keys).count().filter(F.col("count") > group_limit)
        )
        hot_row_count = hot_key_counts.agg(F.sum("count")).first()[0]
        if not hot_row_count:
            return df

        keys = list(self.keys)
        hot_keys = materialize(hot_key_counts.select(*keys))
        # Range boundaries are sampled, so materialize the slices to keep their IDs stable.
        sliced_df = materialize(
            df.join(hot_keys, keys, "left_semi")
            .repartitionByRange(
                math.ceil(2 * hot_row_count / group_limit), *keys, *self.order
            )
            .withColumn(_SLICE, F.spark_partition_id())
        )
        unsliced_df = df.join(hot_keys, keys, "left_anti").withColumn(
            _SLICE, F.lit(_UNSLICED_ID)
        )
        return unsliced_df.unionByName(sliced_df)

    def prepare_derived(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Prepare a DataFrame reduced from a prepared ``source_df`` with the same keys.

        No key has gained rows, so this is a no-op unless the source was sliced.
        """
        return self.prepare(materialize(df)) if _is_sliced(source_df) else df

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous`` and ``next`` structs with the given columns of the adjacent rows.

        A struct is null if there is no such row.
        """
        values = F.struct(*columns)
        window = self._window(df)
        previous_row = F.lag(values).over(window)
        next_row = F.lead(values).over(window)
        if _is_sliced(df):
            sort_key = F.struct(*self.order)
            df = self._with_carry(
                df,
                {
                    "first": F.min_by(values, sort_key),
                    "last": F.max_by(values, sort_key),
                },
                before=F.lag("last").over(self._slices),
                after=F.lead("first").over(self._slices),
            )
            previous_row = F.coalesce(previous_row, "_carry.before")
            next_row = F.coalesce(next_row, "_carry.after")
        return df.withColumns({"previous": previous_row, "next": next_row}).drop(
            "_carry"
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of a non-null ``value``, including the current row."""
        running_window = self._window(df).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sum = F.sum(value).over(running_window)
        if _is_sliced(df):
            df = self._with_carry(
                df,
                {"total": F.sum(value)},
                before=F.sum("total").over(self._earlier_slices),
            )
            running_sum += F.coalesce("_carry.before", F.lit(0))
        return df.withColumn(output_col, running_sum).drop("_carry")

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.with_running_sum(df, output_col, F.lit(1))

    def with_latest_mark(
        self, df: DataFrame, output_col: str, is_marked: Column
    ) -> DataFrame:
        """Add the timestamp of the latest marked row at or before each row's timestamp.

        The timestamp is the first ``order`` column; rows with equal timestamps get the same value.
        """
        timestamp = F.col(self.order[0])
        mark_time = F.when(is_marked, timestamp)
        latest_mark = F.max(mark_time).over(self._groups(df).orderBy(timestamp))
        if _is_sliced(df):
            later_slices = self._earlier_slices.orderBy(F.desc(_SLICE))
            df = self._with_carry(
                df,
                {"first": F.min(mark_time), "last": F.max(mark_time)},
                before=F.max("last").over(self._earlier_slices),
                after=F.min("first").over(later_slices),
            )
            tie_in_later_slice = F.when(F.col("_carry.after") == timestamp, timestamp)
            latest_mark = F.greatest(
                latest_mark, F.col("_carry.before"), tie_in_later_slice
            )
        return df.withColumn(output_col, latest_mark).drop("_carry")

    def with_extent(
        self, df: DataFrame, column: str, min_col: str, max_col: str
    ) -> DataFrame:
        """Add the minimum and maximum of ``column`` for each key."""
        low, high = (
            agg_func(column).over(self._groups(df)) for agg_func in (F.min, F.max)
        )
        if _is_sliced(df):
            all_slices = Window.partitionBy(*self.keys)
            df = self._with_carry(
                df,
                {"low": F.min(column), "high": F.max(column)},
                low=F.min("low").over(all_slices),
                high=F.max("high").over(all_slices),
            )
            low = F.coalesce("_carry.low", low)
            high = F.coalesce("_carry.high", high)
        return df.withColumns({min_col: low, max_col: high}).drop("_carry")

    def in_pages(
        self, df: DataFrame, output_col: str, value: Column, page_size: int
    ) -> DataFrame:
        """Collect each key's values into sorted arrays of at most ``page_size``, one per row.

        ``partial`` is false if a row holds all the values of its key.
        """
        slice_id = (
            F.col(_SLICE) if _is_sliced(df) else F.lit(_UNSLICED_ID).alias(_SLICE)
        )
        # Every key or slice is within the group limit, which bounds the size of this list.
        sorted_values = F.sort_array(F.collect_list(value)).alias(output_col)
        collected_df = df.groupBy(*self.keys, slice_id).agg(sorted_values)
        page_starts = F.sequence(F.lit(1), F.size(output_col), F.lit(page_size))
        return collected_df.select(
            *self.keys,
            ((F.col(_SLICE) != _UNSLICED_ID) | (F.size(output_col) > page_size)).alias(
                "partial"
            ),
            F.transform(page_starts, lambda i: F.slice(output_col, i, page_size)).alias(
                output_col
            ),
        ).withColumn(output_col, F.explode_outer(output_col))

    def _groups(self, df: DataFrame) -> WindowSpec:
        return Window.partitionBy(*self.keys, *([_SLICE] if _is_sliced(df) else []))

    def _window(self, df: DataFrame) -> WindowSpec:
        return self._groups(df).orderBy(*self.order)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._slices.rowsBetween(Window.unboundedPreceding, -1)

    def _with_carry(
        self,
        df: DataFrame,
        slice_aggregates: Mapping[str, Column],
        **carry_exprs: Column
    ) -> DataFrame:
        """Add a ``_carry`` struct of cross-slice values computed from per-slice aggregates."""
        slice_keys = [*self.keys, _SLICE]
        carry = F.struct(*(expr.alias(name) for name, expr in carry_exprs.items()))
        carry_df = (
            df.filter(F.col(_SLICE) != _UNSLICED_ID)
            .groupBy(*slice_keys)
            .agg(*(expr.alias(name) for name, expr in slice_aggregates.items()))
            .select(*slice_keys, carry.alias("_carry"))
        )
        return df.join(materialize(carry_df), slice_keys, "left")
