"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time
is the cumulative size of its queue up to and including that document, divided by the source's
target size. Sorting by finish time interleaves the queues so that every prefix holds the sources
in their target proportions. The output mix is the longest prefix that fits the budget.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.frames import (
    build_lookup_table,
    materialize_with_metrics,
    restore_columns,
    word_count,
)
from kerbside.llm.prefix_sums import with_prefix_sums
from kerbside.sources.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    sort_key = F.struct(F.col("source").isNull().alias("last"), "source")
    ranked = with_prefix_sums(sources, sort_key, rank=F.lit(1))
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        F.col("rank") % len(weight_cycle),
    )
    return ranked.select("source", weight.alias("weight"))


class SourceMixer:
    """Samples a weighted mix from a table with ``doc_id`` and ``source`` columns.

    Scheduling sorts only sizes and keys. A null source is treated as its own source, null ids are
    allowed, and null sizes count as 0. Duplicate rows are separate documents. Ties in finish time
    are broken by source, so the same rows and seed give the same mix regardless of partitioning.
    A source without a positive weight or size gets a target of 0 and contributes nothing. Empty
    input gives an empty mix. Documents are never truncated: one larger than its source's target
    finishes after the other sources have met theirs, so it is selected only if budget remains,
    and it blocks the documents queued behind it.

    Args:
        weights: A ``weight`` per ``source``. Null and non-finite weights are ignored. If a
            source has several weights, the largest is used.
        size: Document size in budget units. Defaults to the word count of ``text``.
        budget: Hard limit on the total size of the mix. Defaults to the total input size.
        max_passes: Maximum number of times a document can be sampled. A source's target is capped
            at this multiple of its size, and the excess is redistributed to the others by weight.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size: Column | None = None,
        budget: int | None = None,
        max_passes: int = 3,
        seed: int = 0,
    ) -> None:
        if max_passes < 1:
            raise ValueError("max_passes must be at least 1")
        size = F.greatest(word_count() if size is None else size.cast("long"), F.lit(0))
        columns = {"queue": _source_join_key(), "doc_id": F.col("doc_id"), "size": size}
        self._docs, metrics = materialize_with_metrics(
            docs, columns, size=F.sum("size")
        )
        self._budget = (metrics["size"] or 0) if budget is None else budget
        self._turns = F.array(
            *(_sampling_order(pass_index, seed) for pass_index in range(max_passes))
        )
        self._sources = _allocate_source_budgets(
            self._docs, weights, self._budget, max_passes
        )
        self._schedule = self._serve()

    def decisions(self) -> DataFrame:
        """Return every input row with ``source_size``, its source's ``target`` and its ``copies``.

        These overwrite input columns of the same name. Each source is scheduled in order, so its
        last turn is a cutoff for all its documents, which avoids shuffling the text.
        """
        sources = _build_source_lookup(
            self._sources.join(self._last_turns(), "queue", "left")
        )
        copies = F.size(F.filter(self._turns, lambda turn: turn <= F.col("last_turn")))
        return restore_columns(
            self._docs.join(sources, "queue"),
            source_size=F.col("source_size"),
            target=F.col("target"),
            copies=copies,
        )

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, in no particular order."""
        selected_turns = F.filter(self._turns, lambda turn: turn <= F.col("last_turn"))
        joined = self._docs.join(_build_source_lookup(self._last_turns()), "queue")
        return restore_columns(joined.select("row", F.explode(selected_turns)))

    def in_order(self) -> DataFrame:
        """Return ``documents`` in training order; ``mix_offset`` sums all preceding sizes."""
        mix_offsets = self._schedule.select("turn.row_id", "mix_offset")
        ordered = self._docs.join(mix_offsets, "row_id").orderBy("mix_offset", "size")
        return restore_columns(ordered, mix_offset=F.col("mix_offset"))

    def _last_turns(self) -> DataFrame:
        return self._schedule.groupBy("queue").agg(F.max("turn").alias("last_turn"))

    def _serve(self) -> DataFrame:
        """Build the schedule: the turns that fit the budget, ordered by virtual finish time."""
        turns = self._docs.select("queue", "size", F.explode(self._turns).alias("turn"))
        # Use a single prefix sum across all queues so that a hot source causes no partition skew.
        queued = materialize(
            with_prefix_sums(turns, F.struct("queue", "turn"), at=F.col("size"))
        )
        queue_starts = queued.groupBy("queue").agg(F.min("at").alias("head"))
        active_sources = _build_source_lookup(
            queue_starts.join(self._sources.filter(F.col("target") > 0), "queue")
        )

        finish_time = (F.col("at") - F.col("head") + F.col("size")) / F.col("target")
        sort_key = F.struct(finish_time.alias("finish"), "queue", "turn")
        merged = with_prefix_sums(
            queued.join(active_sources, "queue"), sort_key, mix_offset=F.col("size")
        )
        return merged.filter(F.col("mix_offset") + F.col("size") <= self._budget)


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``. Nulls compare equal inside a struct."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _build_source_lookup(df: DataFrame) -> DataFrame:
    return build_lookup_table(df, F.octet_length("queue.source"))


def _sampling_order(pass_index: int, seed: int) -> Column:
    """Return a document's turn: its sort key within its queue for one pass.

    The row id only breaks ties between interchangeable rows.
    """
    sample_hash = F.xxhash64(F.lit(seed), F.lit(pass_index), "doc_id", "size").alias(
        "draw"
    )
    return F.struct(F.lit(pass_index).alias("pass"), sample_hash, "row_id")


def _allocate_source_budgets(
    docs: DataFrame, weights: DataFrame, budget: int, max_passes: int
) -> DataFrame:
    """Compute each source's size and budget share, redistributing any share above its capacity."""
    sizes = docs.groupBy("queue").agg(F.sum("size").alias("source_size"))
    raw_weights = weights.select(
        _source_join_key().alias("queue"), F.col("weight").cast("double")
    )
    finite_weights = raw_weights.filter(F.col("weight") < math.inf)
    max_weights = finite_weights.groupBy("queue").agg(F.max("weight").alias("weight"))
    weighted = sizes.join(max_weights, "queue", "left")
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    capacity = F.col("source_size") * max_passes
    budget_per_weight = 0.0
    while True:
        is_capped = capacity <= budget_per_weight * F.col("weight")
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_budget_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_budget_per_weight <= budget_per_weight:
            break
        budget_per_weight = next_budget_per_weight
    target = F.least(capacity.cast("double"), budget_per_weight * F.col("weight"))
    return sources.select("queue", "source_size", target.alias("target"))
