"""Language-model scoring by online logistic context mixing.

Four hashed-context predictors each estimate the odds of the next bit from counts over the training
corpus. A logistic mixer combines them, using a weight set gated on the confidence of the longest
contexts, and an adaptive probability map refines the result.

Training scans the texts once and materializes how often each byte follows each history. It then
makes two passes over those counts, shuffling only partial aggregates. The first counts the nibbles
in each context. The second counts the leave-one-out predictions for every bit. From those totals,
one task per weight set fits the weights that minimise the coding cost of the whole corpus.

During scoring, the weights and the map are updated online, using each byte only after it is scored.
They are reset for each text, so its score is a valid probability that is independent of other rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from kerbside.llm import key_counts
from kerbside.llm.batches import MEGABYTE, scanned_for_python, slice_by_size
from kerbside.llm.bit_models import (
    NIBBLES,
    PATTERNS,
    WEIGHT_SETS,
    Mixer,
    Symbols,
    add_counts,
    add_patterns,
    best_weights,
    compute_cell_indices,
    bucket_offsets,
    held_out_levels,
    predictor_table,
)
from kerbside.llm.frames import text_bytes, with_fields
from kerbside.llm.texts import TextMeasures, TextBatch, iter_text_batches
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.scratch import materialize

TABLE_BYTES = 72 * MEGABYTE

_CELL_DTYPE = np.dtype(np.uint32)
# Tasks flush their counts before exceeding this many input bytes, so that no cell overflows.
_BYTES_PER_TALLY = 1 << 30
# Number of slices that the predictor counts are split into for aggregation.
_TABLE_SLICES = 512
_CHUNK_BYTES = 1 << 14
_LEARNING_RATE = 0.002
# The mixer is updated after each segment of a text. Segments grow, and beyond the full-rate size
# the learning rate decays in inverse proportion to the segment size.
_INITIAL_SEGMENT_SIZE = 128
_FULL_RATE_SEGMENT_SIZE = 256
_MAX_SEGMENT_SIZE = 8192

# Updates a count array in place, given ``Symbols`` keys and their frequencies.
CountUpdater = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: the predictor table and the mixer's initial state for each text."""

    table: Broadcast
    mixer: Mixer
    extra_bits: int

    @classmethod
    def fit(
        cls, docs: DataFrame, table_bytes: int = TABLE_BYTES
    ) -> "ContextMixingModel":
        """Train the predictors and the mixer on every bit of every ``text``.

        Training is deterministic regardless of row order. With no documents, every byte costs eight
        bits. The history counts are materialized in the shared scratch directory. They are smaller
        than the input for prose, but several times larger for random characters.

        Args:
            table_bytes: Maximum size of the predictor table, on the driver and in each worker. The
                actual size is 34 MB times a power of two, regardless of corpus size. A larger
                table has fewer hash collisions.
        """
        extra_bits = extra_bits_for(table_bytes)
        sc = docs.sparkSession.sparkContext
        texts_df = scanned_for_python(docs).select(text_bytes().alias("text"))
        counts_df = materialize(
            texts_df.mapInArrow(_count_keys, key_counts.KEY_COUNTS_SCHEMA)
        )
        shape = (_TABLE_SLICES, _cell_count(extra_bits) // _TABLE_SLICES)
        count_fn = partial(add_counts, extra_bits=extra_bits)
        slices = _aggregate_counts(
            counts_df, count_fn, shape, odds=predictor_table, levels=held_out_levels
        )

        levels = sc.broadcast(_CopyOnUnpickle(_assemble_table(slices["levels"], shape)))
        fitted = _aggregate_counts(
            counts_df,
            lambda counts, keys, times: add_patterns(
                counts, keys, times, levels.value, extra_bits
            ),
            (WEIGHT_SETS, PATTERNS),
            weights=best_weights,
        )
        levels.destroy()
        weights = {
            set_id: _decompress_cells(blob, np.float64)
            for set_id, blob in fitted["weights"].items()
        }
        table = sc.broadcast(_CopyOnUnpickle(_assemble_table(slices["odds"], shape)))
        return cls(table, Mixer.starting_from(weights), extra_bits)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (log10 probability) and ``bits_per_byte`` columns for each full text.

        Texts are normalized to words with A-Z lower-cased, single spaces, and a terminator byte.
        Null or blank text has only the terminator. The new columns replace any with the same names.
        Identical texts get identical scores, and empty input gives empty output. Scoring itself
        needs no shuffle. A long text uses about 20 times its size in worker memory.
        """
        return with_fields(scanned_for_python(docs), self.measures().column())

    def measures(self) -> TextMeasures:
        """Return the metrics that ``score`` adds, for jobs that already read texts in Python."""
        table = self.table
        mixer = self.mixer
        extra_bits = self.extra_bits

        def compute_scores(texts: TextBatch) -> dict:
            _reuse_freed_memory()
            symbols = Symbols(texts)
            nats = compute_text_costs(table.value, mixer, symbols, extra_bits)
            return {
                "score": -nats / math.log(10),
                "bits_per_byte": nats / math.log(2) / np.diff(symbols.offsets),
            }

        return TextMeasures(compute_scores, "score double, bits_per_byte double")


def extra_bits_for(table_bytes: int) -> int:
    """How often the smallest table, of 34 MB, can be doubled within a size."""
    doublings = (
        table_bytes // (_cell_count(0) * _CELL_DTYPE.itemsize)
    ).bit_length() - 1
    if doublings < 0:
        raise ValueError("table_bytes must allow for the smallest table, of 34 MB")
    return doublings


def compute_text_costs(
    table: np.ndarray, start: Mixer, symbols: Symbols, extra_bits: int
) -> np.ndarray:
    """Return each text's cost in nats, scoring segment by segment with one mixer lane per text."""
    lengths = np.diff(symbols.offsets)
    mixer = start.copies(len(lengths))
    nats = np.zeros(len(lengths))
    offset, segment_size = 0, _INITIAL_SEGMENT_SIZE
    while (remaining := lengths - offset).max(initial=0) > 0:
        rate = _LEARNING_RATE * min(1, _FULL_RATE_SEGMENT_SIZE / segment_size)
        has_more = remaining > segment_size
        is_last = (0 < remaining) & (remaining <= segment_size)
        # Skip the weight update on a lane's last segment, since the lane is then discarded.
        for active, lane_rate in (
            (np.flatnonzero(has_more), rate),
            (np.flatnonzero(is_last), 0),
        ):
            sizes = np.minimum(remaining[active], segment_size)
            for chunk in slice_by_size(sizes, _CHUNK_BYTES):
                lanes, starts = active[chunk], symbols.offsets[active[chunk]] + offset
                keys = [
                    symbols.keys[pos : pos + size]
                    for pos, size in zip(starts, sizes[chunk])
                ]
                predictions = table.take(
                    compute_cell_indices(np.concatenate(keys), extra_bits), mode="clip"
                )
                nats[lanes] += mixer.code(predictions, lanes, sizes[chunk], lane_rate)
        offset = offset + segment_size
        segment_size = min(segment_size + _INITIAL_SEGMENT_SIZE, _MAX_SEGMENT_SIZE)
    return nats


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _reuse_freed_memory()
    chunks = (
        texts
        for batch in filter(len, batches)
        for texts in iter_text_batches(batch["text"])
    )
    return key_counts.encode_key_counts(Symbols(texts).keys for texts in chunks)


def _aggregate_counts(
    counted: DataFrame, tally: CountUpdater, shape: tuple[int, int], **results: Callable
) -> dict[str, dict[int, bytes]]:
    """Aggregate all keys into a count array and apply the ``results`` functions to non-zero rows.

    Each task pre-aggregates its own keys. The partial counts are summed and passed to the functions
    one array row at a time, so the full counts are never gathered on one machine. Returns the
    compressed outputs, keyed by result name and row index.
    """

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[1], np.int64)
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                total += _decompress_cells(counts)
        yield _compress_cells(
            key[0].as_py(), **{name: func(total) for name, func in results.items()}
        )

    partials_df = counted.mapInArrow(
        partial(_accumulate_partition_counts, tally, shape), "piece int, counts binary"
    )
    grouped = partials_df.repartitionById(
        get_shuffle_partitions(counted), "piece"
    ).groupBy("piece")
    schema = ", ".join(["piece int", *(f"{name} binary" for name in results)])
    rows = grouped.applyInArrow(merge_counts, schema).collect()
    return {name: {row["piece"]: row[name] for row in rows} for name in results}


def _accumulate_partition_counts(
    tally: CountUpdater, shape: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush_counts() -> Iterator[pa.RecordBatch]:
        for slice_id, slice_counts in enumerate(counts):
            if slice_counts.any():
                yield _compress_cells(slice_id, counts=slice_counts)
                slice_counts.fill(0)

    _reuse_freed_memory()
    counts = np.zeros(shape, np.uint32)
    bytes_since_flush = 0
    for keys, frequencies in key_counts.decode_key_counts(batches):
        num_bytes = int(frequencies.sum())
        if bytes_since_flush + num_bytes > _BYTES_PER_TALLY:
            yield from flush_counts()
            bytes_since_flush = 0
        tally(counts.ravel(), keys, frequencies)
        bytes_since_flush += num_bytes
    yield from flush_counts()


def _reuse_freed_memory() -> None:
    """Make the worker retain up to 62 MB of freed memory, avoiding page faults on every chunk.

    glibc retains twice the size of the largest freed block under 32 MB. This allocation is never
    touched, so it costs nothing with other allocators.
    """
    np.empty(31 * MEGABYTE, np.uint8)


@dataclass(frozen=True)
class _CopyOnUnpickle:
    """Unpickles as a copy of an array. NumPy puts copies on huge pages, which speed up lookups."""

    cells: np.ndarray

    def __reduce__(self) -> tuple:
        return np.array, (self.cells,)


def _assemble_table(slices: dict[int, bytes], shape: tuple[int, int]) -> np.ndarray:
    table = np.zeros(shape, _CELL_DTYPE)
    for slice_id, compressed in slices.items():
        table[slice_id] = _decompress_cells(compressed)
    return table.ravel()


def _cell_count(extra_bits: int) -> int:
    return int(bucket_offsets(extra_bits)[-1]) * NIBBLES


def _compress_cells(slice_id: int, **cells: np.ndarray) -> pa.RecordBatch:
    compressed = {
        name: [zstandard.compress(array.tobytes(), 1)] for name, array in cells.items()
    }
    return pa.record_batch({"piece": pa.array([slice_id], pa.int32()), **compressed})


def _decompress_cells(compressed: bytes, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), kind)
