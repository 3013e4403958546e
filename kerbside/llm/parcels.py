"""Route ids back to the word blocks that requested them, packed into a few large rows.

One row per dictionary entry would use several times the disk space, so entries are shuffled as
compressed payloads (the ``parcel`` column). One payload per block would shrink to a single entry
once a corpus has more blocks than a batch has entries. Instead, each batch is split into at most
``FAN_OUT`` payloads, one per block range, and later stages split each range down to single blocks.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import (
    MEGABYTE,
    coalesce_batches,
    from_list_array,
    to_list_array,
    sizes_to_offsets,
)
from kerbside.operators.partitioning import get_shuffle_partitions

FAN_OUT = 256

# Maps a task's rows to batches of entries: a ``block``, a ``position`` in it, and its ``ids``.
EntryProducer = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PAYLOAD_SCHEMA = "block int, parcel binary"


def build_block_payloads(
    df: DataFrame, sender: EntryProducer, block_count: int
) -> DataFrame:
    """Apply ``sender`` to ``df`` and pack its entries into (``block``, ``parcel``) rows.

    Up to ``FAN_OUT`` blocks need no shuffle. Each additional factor of ``FAN_OUT`` adds one
    shuffle of the payloads.
    """
    spans = blocks_per_stage(block_count)
    num_partitions = get_shuffle_partitions(df)
    payloads = df.mapInArrow(
        partial(_produce_payloads, sender, spans[0]), _PAYLOAD_SCHEMA
    )
    for span, next_span in itertools.pairwise(spans):
        # A wide range is spread over several tasks. Route by source partition rather than by
        # payload, because a retried task may group its entries into different payloads.
        range_width = F.least(F.lit(span), block_count - F.col("block"))
        salted_block = F.col("block") + F.pmod(
            F.xxhash64(F.spark_partition_id()), range_width
        )
        routed = payloads.withColumn(
            "task", (salted_block * num_partitions / block_count).cast("int")
        )
        shuffled = routed.repartitionById(num_partitions, "task").sortWithinPartitions(
            "block"
        )
        payloads = shuffled.mapInArrow(
            partial(_produce_payloads, _unpack_batches, next_span), _PAYLOAD_SCHEMA
        )
    return payloads


def blocks_per_stage(block_count: int) -> list[int]:
    """Return the number of blocks a payload covers at each stage. The last is always 1."""
    spans = [1]
    while spans[0] * FAN_OUT < block_count:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def packed(entries: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """Encode one payload per non-empty range of ``span`` blocks, keyed by its first ``block``."""
    blocks, positions = entries["block"].to_numpy(), entries["position"].to_numpy()
    order = np.argsort(blocks.astype(np.int64) << 32 | positions)
    blocks, positions, ids = blocks[order], positions[order], entries["ids"].take(order)
    range_starts, sizes = np.unique(blocks - blocks % span, return_counts=True)
    parts = itertools.starmap(slice, itertools.pairwise(sizes_to_offsets(sizes)))
    payloads = [
        _encode_payload(blocks[part], positions[part], ids[part]) for part in parts
    ]
    return pa.record_batch(
        {"block": range_starts, "parcel": pa.array(payloads, pa.binary())}
    )


def opened(parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Decode a batch of payloads into entries. This is the inverse of ``packed``."""
    decoded = zip(*map(_decode_payload, parcels["parcel"].to_pylist()))
    blocks, positions, sizes, values = map(np.concatenate, decoded)
    ids = to_list_array(values, sizes_to_offsets(sizes))
    return pa.record_batch({"block": blocks, "position": positions, "ids": ids})


def _produce_payloads(
    sender: EntryProducer, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (packed(entries, span) for entries in sender(batches))


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(opened, coalesce_batches(batches, 4 * MEGABYTE))


def _encode_payload(
    blocks: np.ndarray, positions: np.ndarray, ids: pa.ListArray
) -> bytes:
    """Serialize entries as int32 values, split them into byte planes and compress with zstd.

    The layout is the entry count, the delta-encoded blocks, positions and offsets, then the ids.
    """
    values, offsets = from_list_array(ids)
    deltas = [np.diff(array, prepend=0) for array in (blocks, positions, offsets[1:])]
    buffer = np.concatenate([[len(positions)], *deltas, values]).astype("<i4")
    return zstandard.compress(buffer.view(np.uint8).reshape(-1, 4).T.tobytes())


def _decode_payload(parcel: bytes) -> tuple[np.ndarray, ...]:
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(4, -1)
    buffer = np.frombuffer(byte_planes.T.tobytes(), "<i4")
    block_deltas, position_deltas, sizes, values = np.split(
        buffer[1:], buffer[0] * np.arange(1, 4)
    )
    return (
        block_deltas.cumsum(dtype=np.int32),
        position_deltas.cumsum(dtype=np.int32),
        sizes,
        values,
    )
