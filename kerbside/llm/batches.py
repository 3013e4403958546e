"""Helpers for size-bounded Arrow batches, which keep Python worker memory low."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.partitioning import repartition_if_small
from kerbside.session import configure_session

MEGABYTE = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Configure the session, limiting Arrow batches to 4 MB unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * MEGABYTE))
    return configure_session(spark)


def prepare_for_python(df: DataFrame) -> DataFrame:
    """Prepare for an expensive Python stage: use small batches and spread rows over all cores."""
    use_small_batches(df.sparkSession)
    return repartition_if_small(df)


def scanned_for_python(df: DataFrame) -> DataFrame:
    """Prepare a table scan like ``prepare_for_python``, with no shuffle if each core has a file."""
    parallelism = use_small_batches(df.sparkSession).sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= parallelism else repartition_if_small(df)


def release_memory() -> None:
    """Release this worker's unused memory to the operating system.

    Arrow and NumPy use separate allocators, and neither reuses memory the other retains. Workers
    are reused across tasks, so they would otherwise hold both peaks from all earlier jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def group_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into lists, yielding each once it reaches ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches to at least ``min_bytes`` each. The last may be smaller."""
    return map(pa.concat_batches, group_batches(batches, min_bytes))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total size of about ``limit`` each."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Inverse of ``to_list_array``."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
