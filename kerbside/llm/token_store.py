"""Store a tokenised corpus as a folder of shards, each a wavelet matrix in one compressed file.

The shards form a single sequence of token ids: documents sorted by ascending ``doc_id``, each
followed by an end-of-document token. The same files support reading documents, random access by
position, and counting and locating a token, so no separate index is needed.

A shard file is a single-row Arrow stream in a checksummed Zstandard frame, with list columns
``doc_ids``, ``lengths`` and ``planes``. The ``manifest`` Parquet table records the files and their
order. It is written last, and any files it does not list are orphans from retried tasks.
"""

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import (
    MEGABYTE,
    from_list_array,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    use_small_batches,
)
from kerbside.llm.prefix_sums import sort_into_balanced_partitions, with_prefix_sums
from kerbside.llm.sharding import ID_BYTES
from kerbside.llm.storage import create_output_folder, new_file, open_file
from kerbside.llm.tokenizer import CachingEncoder, load_tokenizer, make_word_encoder
from kerbside.llm.wavelet import BitPlane, WaveletMatrix
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.files import SharedPath
from kerbside.sources.scratch import materialize

END_ID = 0

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"
# Target bytes of text per encoding task. Larger tasks get a higher word cache hit rate.
_TASK_BYTES = 128 * MEGABYTE


@dataclass(frozen=True)
class TokenShard:
    """The contents of one shard file. ``offsets`` holds each document's start in ``matrix``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def save(self, uri: str) -> None:
        columns = {
            "doc_ids": self.doc_ids,
            "lengths": pa.array(np.diff(self.offsets)),
            "planes": pa.array(
                [plane.packed for plane in self.matrix.planes], pa.large_binary()
            ),
        }
        row = pa.record_batch(
            {name: to_list_array(v, [0, len(v)]) for name, v in columns.items()}
        )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        with (
            new_file(uri) as file,
            compressor.stream_writer(file, closefd=False) as zstd_writer,
            pa.ipc.new_stream(zstd_writer, row.schema) as stream,
        ):
            stream.write_batch(row)

    @classmethod
    def load(cls, uri: str) -> "TokenShard":
        with open_file(uri) as file:
            content = zstandard.ZstdDecompressor().stream_reader(file).readall()
        row = pa.ipc.open_stream(content).read_next_batch()
        offsets = sizes_to_offsets(row["lengths"].flatten().to_numpy())
        planes = [
            BitPlane(bits, int(offsets[-1]))
            for bits in row["planes"].flatten().to_pylist()
        ]
        return cls(row["doc_ids"].flatten(), offsets, WaveletMatrix(planes))


class TokenStore:
    """A folder of token shards. Every read is a Spark job whose tasks load one shard at a time.

    Attributes:
        manifest: One row per shard: ``file``, ``start`` position, ``n_tokens`` and ``n_documents``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = SharedPath(spark, folder).uri()
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._folder}/manifest"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str | None = None,
        end_id: int = END_ID,
        shard_tokens: int = 1 << 23,
    ) -> "TokenStore":
        """Tokenise each full ``text`` into a new folder, in shards of up to ``shard_tokens`` tokens.

        A longer document gets its own shard instead of being split. Null or empty text encodes to
        just ``end_id``. Null document ids sort first, and rows with duplicate ids are all stored,
        ordered by text hash. Other columns are ignored, and empty input gives a store with no shards.
        """
        spark = use_small_batches(docs.sparkSession)
        tokenizer = load_tokenizer(tokenizer_path)
        id_dtype = np.min_scalar_type(max(tokenizer.get_vocab_size() - 1, end_id))
        encode_words = make_word_encoder(spark, tokenizer)
        output_uri = create_output_folder(spark, folder)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = _encode(
                batches, CachingEncoder(encode_words), id_dtype.type(end_id)
            )
            for shard_index, batch in enumerate(
                _rebatch_into_shards(encoded, shard_tokens)
            ):
                yield _write_shard(batch, output_uri, shard_index)

        text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        df = docs.select(
            F.col("doc_id").cast("long"), text, F.xxhash64("text").alias("tie")
        )
        size = F.octet_length("text") + ID_BYTES
        sorted_df = sort_into_balanced_partitions(
            df, F.struct("doc_id", "tie"), size, _TASK_BYTES
        )
        shards_df = sorted_df.mapInArrow(
            write_shards, "file string, n_tokens long, n_documents long"
        )
        manifest_df = with_prefix_sums(
            materialize(shards_df), F.col("file"), start=F.col("n_tokens")
        )
        manifest_df.hint("rebalance").write.parquet(f"{output_uri}/manifest")
        return cls(spark, output_uri)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and ``ids``, end token included."""

        def read_documents(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            ids = shard.matrix.to_array()
            for doc_slice in slice_by_size(np.diff(shard.offsets), MEGABYTE):
                offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                chunk_ids = ids[offsets[0] : offsets[-1]].astype(np.int32)
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard_start + offsets[:-1],
                    "ids": to_list_array(chunk_ids, offsets - offsets[0]),
                }

        return self._read(
            self.manifest, read_documents, "doc_id long, start long, ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Decode all shards and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

        The checksum is computed over the token ids as little-endian unsigned 32-bit integers.
        """

        def compute_checksums(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            documents = np.split(shard.matrix.to_array(), shard.offsets[1:-1])
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in documents],
            }

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return self._read(self.manifest, compute_checksums, schema)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``id`` at each ``position`` in [start, stop), reading only overlapping shards."""

        def read_range(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            end = min(stop, shard_start + len(shard.matrix))
            for chunk_start in range(max(start, shard_start), end, 1 << 16):
                positions = np.arange(chunk_start, min(chunk_start + (1 << 16), end))
                yield {
                    "position": positions,
                    "id": shard.matrix.access(positions - shard_start),
                }

        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._read(
            self.manifest.filter(overlaps_range), read_range, "position long, id long"
        )

    def counts(self, ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each given token ``id`` across the store."""
        unique_ids = sorted(set(ids))

        def count_tokens(shard: TokenShard, _: int) -> Iterator[dict]:
            token_counts = [
                shard.matrix.rank(token_id, shard.offsets[-1:])[0]
                for token_id in unique_ids
            ]
            yield {
                "id": np.array(unique_ids, np.int64),
                "count": np.array(token_counts, np.int64),
            }

        shard_counts_df = self._read(self.manifest, count_tokens, "id long, count long")
        return shard_counts_df.groupBy("id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            yield {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._read(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def _read(
        self,
        shards_df: DataFrame,
        process_shard: Callable[[TokenShard, int], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self._folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = TokenShard.load(f"{folder}/{entry['file']}")
                yield from map(pa.record_batch, process_shard(shard, entry["start"]))

        return shards_df.repartition(get_shuffle_partitions(shards_df)).mapInArrow(
            read_shards, schema
        )


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, end_id: np.integer
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ids, offsets = from_list_array(encoder.encode(batch["text"]))
        terminated_ids = np.insert(ids.astype(end_id.dtype), offsets[1:], end_id)
        id_lists = to_list_array(terminated_ids, offsets + np.arange(len(offsets)))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(np.arange(len(batch))), "ids": id_lists}
        )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_size(
            batch["ids"].value_lengths().to_numpy(), shard_tokens
        )
        yield from (batch[shard_slice] for shard_slice in full_slices)
        pending = [batch[last_slice]]
    yield from pending


def _write_shard(
    batch: pa.RecordBatch, folder: str, shard_index: int
) -> pa.RecordBatch:
    """Write one shard under a name that sorts in corpus order and is unique to this task attempt."""
    ids, offsets = from_list_array(batch["ids"])
    file_name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.tokens"
    TokenShard(batch["doc_id"], offsets, WaveletMatrix.of(ids)).save(
        f"{folder}/{file_name}"
    )
    return pa.record_batch(
        {"file": [file_name], "n_tokens": [len(ids)], "n_documents": [len(batch)]}
    )
