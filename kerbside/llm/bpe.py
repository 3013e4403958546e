"""Byte-level BPE that tokenizes each distinct word once.

Spark splits the texts into words, which are packed into ``WordBlocks``. The block dictionaries are
partitioned and sorted by word. In a single pass, each task deduplicates its words, tokenizes them,
and joins the token ids back to each word's block positions. Sharing one shuffle uses half the disk
space of a separate word table and join. The ids are sent back to their blocks as per-block payloads
(see ``parcels``). Decoding joins the ids with the vocabulary.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    from_binary_array,
    prepare_for_python,
    coalesce_batches,
    sizes_to_offsets,
    release_memory,
)
from kerbside.llm.frames import restore_columns
from kerbside.llm.parcels import opened, build_block_payloads
from kerbside.llm.tokenizer import (
    WordEncoder,
    concat_token_ids,
    load_tokenizer,
    pieces,
    split_words,
    make_word_encoder,
)
from kerbside.llm.word_blocks import BLOCK_BYTES, WordBlocks


class BpeCodec:
    """Encodes and decodes exactly as the tokenizers library does, adding no special tokens.

    Both operations return one row per input row regardless of the other columns, so null ids and
    duplicate rows are preserved, and empty input gives empty output. The output column replaces the
    source column and any input column with the same name. Long texts are not chunked, so a text's
    words and token ids must fit in task memory together.
    """

    def __init__(self, tokenizer_path: str | None = None) -> None:
        self._tokenizer = load_tokenizer(tokenizer_path)

    def encode(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Encode each full ``text`` as token ``ids``. Null or empty text produces no tokens."""
        row = F.struct("*").withField("ids", F.lit(True)).dropFields("text")
        blocks = WordBlocks(
            prepare_for_python(docs), split_words(), row, block_bytes=block_bytes
        )
        entries_df = (
            blocks.entries.drop("count")
            .repartition("word")
            .sortWithinPartitions("word")
        )
        encode = partial(
            _encode_entries, make_word_encoder(docs.sparkSession, self._tokenizer)
        )
        return blocks.combine(
            build_block_payloads(entries_df, encode, blocks.block_count),
            _ids_by_position,
            lambda *args: {"ids": concat_token_ids(*args)},
            "ids array<int>",
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each ``ids`` array to ``text``. A null or empty array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Each row's
        distinct ids are broadcast-joined with the fixed-size vocabulary, so its token pieces stay
        adjacent and are concatenated in the same task without a shuffle.
        """
        vocab_df = F.broadcast(df.sparkSession.createDataFrame(pieces(self._tokenizer)))
        row = F.struct("*").withField("text", F.lit(True)).dropFields("ids")
        ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
        # Attach the source row to its first id only, which marks the row boundary.
        header = F.array(F.struct(row.alias("row"), ids.alias("ids"))).alias("first")
        tokens_df = df.select(
            F.inline(F.arrays_zip(header, F.array_distinct(ids).alias("id")))
        )
        joined_df = tokens_df.join(vocab_df, "id", "left")
        schema = StructType([joined_df.schema["first"].dataType["row"]]).add(
            "text", StringType()
        )
        return restore_columns(
            joined_df.mapInArrow(_concat_pieces, schema), text=F.col("text")
        )

    def round_trip(self, docs: DataFrame, keep_ids: bool = False) -> DataFrame:
        """Encode and decode each ``text``, replacing it with a token count and checksums.

        Adds ``n_tokens``, ``ids_sha256`` (of the comma-separated decimal ids), ``decoded_sha256``
        (of the decoded text in UTF-8) and, if ``keep_ids`` is set, ``token_ids``.
        """
        ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
        summary = {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(ids_csv, 256),
        }
        if keep_ids:
            summary["token_ids"] = F.col("ids")
        decoded_df = self.decode(self.encode(docs).withColumns(summary))
        return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def _encode_entries(
    encode_words: WordEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each entry's word with its token ``ids``. Entries must be sorted by word."""

    def find_word_starts(entries: pa.RecordBatch) -> np.ndarray:
        return pc.run_end_encode(entries["word"]).run_ends.to_numpy()[:-1]

    for entries in _rebatch_by_group(batches, find_word_starts):
        words = entries["word"].dictionary_encode()
        ids = encode_words(words.dictionary).take(words.indices)
        yield entries.drop_columns("word").append_column("ids", ids)


def _ids_by_position(parcels: pa.RecordBatch) -> pa.ListArray:
    entries = opened(parcels)
    return entries["ids"].take(np.argsort(entries["position"].to_numpy()))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group of adjacent rows is split across batches."""
    buffer = []
    for batch in coalesce_batches(batches, 4 * MEGABYTE):
        release_memory()
        starts = find_group_starts(batch)
        if len(starts) and (buffer or starts[-1]):
            yield pa.concat_batches([*buffer, batch[: starts[-1]]])
            buffer, batch = [], batch[starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def find_row_starts(tokens: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(tokens["first"].is_valid().to_numpy(zero_copy_only=False))

    for tokens in _rebatch_by_group(batches, find_row_starts):
        row, ids = tokens["first"].take(find_row_starts(tokens)).flatten()
        ordered_pieces = tokens["piece"].take(
            pc.index_in(ids.flatten(), value_set=tokens["id"])
        )
        data, offsets = from_binary_array(ordered_pieces)
        raw_texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().to_numpy())]
        ).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )
        yield pa.record_batch({"row": row, "text": texts})
