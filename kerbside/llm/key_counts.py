"""Encode highly repetitive 64-bit keys as compressed rows of distinct keys and their counts.

Each task sorts a bounded number of keys at a time, so a key may appear in several rows. Its partial
counts sum to its total number of occurrences.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

KEY_COUNTS_SCHEMA = "counted binary"

KEYS_PER_SORT = 1 << 24
# Small enough that data derived from one row's keys fits in the CPU cache.
_KEYS_PER_ROW = 1 << 12
_ROWS_PER_BATCH = 1 << 7


def encode_key_counts(
    arrays: Iterable[np.ndarray], keys_per_sort: int = KEYS_PER_SORT
) -> Iterator[pa.RecordBatch]:
    """Count the keys in ``arrays`` as ``KEY_COUNTS_SCHEMA`` batches. Empty input yields nothing."""
    buffer = np.empty(keys_per_sort, np.uint64)
    num_buffered = 0
    for keys in arrays:
        while len(keys):
            chunk, keys = np.split(keys, [len(buffer) - num_buffered])
            buffer[num_buffered : num_buffered + len(chunk)] = chunk
            num_buffered += len(chunk)
            if num_buffered == len(buffer):
                yield from _sort_and_count_keys(buffer)
                num_buffered = 0
    if num_buffered:
        yield from _sort_and_count_keys(buffer[:num_buffered])


def decode_key_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and counts of each row produced by ``encode_key_counts``."""
    for batch in batches:
        for compressed in batch["counted"].to_pylist():
            planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
                12, -1
            )
            deltas = planes[:8].T.ravel().view("<u8")
            counts = planes[8:].T.ravel().view("<u4")
            yield deltas.cumsum(), counts


def _sort_and_count_keys(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys.sort()
    offsets = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    chunks = (
        offsets[i : i + _KEYS_PER_ROW + 1]
        for i in range(0, len(offsets) - 1, _KEYS_PER_ROW)
    )
    rows = [_compress_key_counts(keys[chunk[:-1]], np.diff(chunk)) for chunk in chunks]
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        yield pa.record_batch({"counted": rows[start : start + _ROWS_PER_BATCH]})


def _compress_key_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them together with their counts.

    Deltas and counts are small, so they compress well when split into byte planes.
    """
    arrays = np.diff(keys, prepend=np.uint64(0)).astype("<u8"), counts.astype("<u4")
    planes = (
        array.view(np.uint8).reshape(len(array), -1).T.tobytes() for array in arrays
    )
    return zstandard.compress(b"".join(planes), 1)
