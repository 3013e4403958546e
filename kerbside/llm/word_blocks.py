"""Join the words of a corpus with a table without shuffling every occurrence.

Documents are packed into dictionary-encoded blocks of a few million words. Each block stores its
documents as positions in a dictionary of its distinct words. Only the dictionaries are grouped and
joined. The documents are staged in the shared folder until the joined values are mapped back to
their positions. Even the most frequent word is only one row per block, which avoids key skew.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.batches import (
    MEGABYTE,
    from_list_array,
    to_list_array,
    sizes_to_offsets,
    release_memory,
    group_batches,
    slice_by_size,
)
from kerbside.llm.frames import restore_columns
from kerbside.llm.storage import create_output_folder, new_file, open_file
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.scratch import new_scratch_path

BLOCK_BYTES = 48 * MEGABYTE

SplitFn = Callable[[pa.Array], dict[str, pa.Array]]
ArrangeFn = Callable[[pa.RecordBatch], pa.Array]
CombineFn = Callable[[pa.Array, np.ndarray, np.ndarray], Mapping[str, Sequence]]

_WORDS_PER_CHUNK = 1 << 18
# Parquet v2 delta-encodes the ascending positions and sorted words.
_DELTA_ENCODING_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class WordBlocks:
    """The words of a DataFrame, packed into dictionary-encoded blocks.

    Args:
        words: An array of strings, or the input to ``split``.
        row: A struct of passthrough columns that ``combine`` returns alongside its results.
        counted: Whether a row's words are included in ``count``. Defaults to all rows.
        split: Runs on the executors and returns the ``words``, plus any extra per-row values,
            which ``combine`` passes through as results.

    Attributes:
        entries: One row per ``block`` and distinct ``word``, with its ``position`` and ``count`` in
            that block. Every block includes the empty word, so that blocks containing only empty
            texts are not dropped.
        block_count: Exclusive upper bound on block ids. The ids have few gaps, so blocks can be
            partitioned evenly.
    """

    def __init__(
        self,
        df: DataFrame,
        words: Column,
        row: Column,
        counted: Column | None = None,
        split: SplitFn | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        spark = df.sparkSession
        self._folder = create_output_folder(spark, new_scratch_path(spark, "words"))
        counted = F.lit(True) if counted is None else counted.eqNullSafe(True)
        input_df = df.select(
            row.alias("row"), words.alias("words"), counted.alias("counted")
        )
        self._row_field = input_df.schema["row"]
        pack_partition = partial(
            _pack_blocks, folder=self._folder, split=split, block_bytes=block_bytes
        )
        entries_ddl = "attempt long, turn int, position int, word string, count long"
        entries_df = input_df.mapInArrow(pack_partition, entries_ddl)
        entries_df.write.options(**_DELTA_ENCODING_OPTIONS).parquet(
            f"{self._folder}/entries"
        )
        stored_df = spark.read.schema(entries_ddl).parquet(f"{self._folder}/entries")

        bounds = stored_df.agg(
            F.min("attempt"), F.max("attempt"), F.max("turn")
        ).first()
        min_attempt, max_attempt, max_block_index = (value or 0 for value in bounds)
        self._attempts = range(min_attempt, max_attempt + 1)
        self.block_count = len(self._attempts) * (max_block_index + 1)
        block_id = (
            F.col("turn") * len(self._attempts) + F.col("attempt") - min_attempt
        ).cast("int")
        self.entries = stored_df.select(
            block_id.alias("block"), "position", "word", "count"
        )

    def combine(
        self,
        joined_df: DataFrame,
        arrange_fn: ArrangeFn,
        combine_fn: CombineFn,
        result_ddl: str,
    ) -> DataFrame:
        """Map the values joined to the entries back to the input rows and compute per-row results.

        Args:
            joined_df: Rows with a ``block`` column. Together they must cover all of that block's
                entries.
            arrange_fn: Converts one block's joined rows to one value per dictionary position.
            combine_fn: Receives those values, the flattened positions of a batch of the block's
                rows, and the row offsets.
            result_ddl: DDL schema of the result columns.
        """
        folder = self._folder
        attempts = self._attempts
        result_schema = StructType.fromDDL(result_ddl)
        schema = StructType([self._row_field, *result_schema]).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def unpack_block(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            values = arrange_fn(pa.concat_batches(list(batches)))
            release_memory()
            block_index, attempt_index = divmod(key[0].as_py(), len(attempts))
            with open_file(f"{folder}/{attempts[attempt_index]}-{block_index}") as file:
                block = pq.ParquetFile(file)
                for row_group in range(block.num_row_groups):
                    (batch,) = block.read_row_group(
                        row_group, use_threads=False
                    ).to_batches()
                    columns = dict(zip(batch.column_names, batch.columns))
                    columns |= combine_fn(values, *from_list_array(batch["positions"]))
                    yield pa.record_batch(columns).select(schema.names).cast(
                        arrow_schema
                    )
            del values
            release_memory()

        # Blocks cost far more to process than their shuffle size suggests, so their partitions
        # must not be coalesced.
        by_block = joined_df.repartitionById(
            get_shuffle_partitions(joined_df), "block"
        ).groupBy("block")
        combined_df = by_block.applyInArrow(unpack_block, schema)
        return restore_columns(
            combined_df, **{name: F.col(name) for name in result_schema.names}
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    split: SplitFn | None,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        derived_cols = split(batch["words"]) if split else {"words": batch["words"]}
        word_lists = derived_cols["words"]
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        words = to_list_array(
            word_lists.flatten().dictionary_encode(), sizes_to_offsets(lengths)
        )
        # Copy these columns, because they share a buffer with the input texts.
        passthrough_cols = {
            name: batch[name].take(np.arange(len(batch))) for name in ("row", "counted")
        }
        return pa.record_batch(passthrough_cols | derived_cols | {"words": words})

    # Name blocks by task attempt id, so that a retry never mixes its files with stale ones.
    attempt_id = TaskContext.get().taskAttemptId()
    release_memory()
    for block_index, block_batches in enumerate(
        group_batches(map(encode_batch, filter(len, batches)), block_bytes)
    ):
        release_memory()
        entries = _write_block(block_batches, f"{folder}/{attempt_id}-{block_index}")
        block_batches.clear()
        release_memory()
        entries = entries.add_column(
            0, "attempt", [np.full(len(entries), attempt_id, np.int64)]
        )
        entries = entries.add_column(
            1, "turn", [np.full(len(entries), block_index, np.int32)]
        )
        yield from entries.to_batches(max_chunksize=1 << 16)


def _write_block(batches: list[pa.RecordBatch], uri: str) -> pa.Table:
    """Write batches using one dictionary, most frequent words first, and return its entries."""
    dictionaries = [
        batch["words"].values.dictionary.cast(pa.binary()) for batch in batches
    ]
    merged = pa.concat_arrays([*dictionaries, pa.array([b""])]).dictionary_encode()
    release_memory()
    index_maps = np.split(
        merged.indices.to_numpy(), np.cumsum(list(map(len, dictionaries)))
    )
    frequencies, counts = np.zeros((2, len(merged.dictionary)), np.int64)
    for batch, index_map in zip(batches, index_maps):
        word_indices = batch["words"].values.indices.to_numpy()
        lengths = batch["words"].value_lengths()
        is_counted = np.repeat(batch["counted"].to_numpy(zero_copy_only=False), lengths)
        frequencies[index_map] += np.bincount(word_indices, minlength=len(index_map))
        counts[index_map] += np.bincount(
            word_indices[is_counted], minlength=len(index_map)
        )

    # Giving frequent words small positions and sorting rare words helps both files compress.
    entries = pa.table(
        {"word": merged.dictionary, "count": counts, "uses": frequencies}
    )
    order = pc.sort_indices(
        entries, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    position = np.empty(len(order), np.int32)
    position[order] = np.arange(len(order))
    release_memory()

    passthrough_schema = batches[0].drop_columns(["words", "counted"]).schema
    schema = passthrough_schema.append(pa.field("positions", pa.list_(pa.int32())))
    encoding = {"positions.list.element": "BYTE_STREAM_SPLIT"}
    options = {
        "compression": "zstd",
        "use_dictionary": False,
        "column_encoding": encoding,
    }
    with new_file(uri) as file, pq.ParquetWriter(file, schema, **options) as writer:
        for batch, index_map in zip(batches, index_maps):
            words = batch["words"]
            positions = to_list_array(
                position[index_map][words.values.indices.to_numpy()], words.offsets
            )
            output_batch = batch.select(passthrough_schema.names).append_column(
                "positions", positions
            )
            for row_slice in slice_by_size(
                words.value_lengths().to_numpy(), _WORDS_PER_CHUNK
            ):
                writer.write_batch(output_batch[row_slice])

    words = merged.dictionary.take(order).view(pa.string())
    return pa.table(
        {"position": position[order], "word": words, "count": counts[order]}
    )
