"""Align two tokenizations of the same text for cross-tokenizer distillation.

Both token sequences decode to the same bytes. A hash table maps each B token's end offset to its
index and is probed with the end offsets of the A tokens. The shared offsets split both sequences
into *groups* that decode to the same bytes. A *link* is a pair of tokens with the same end offset.
Tokens are never empty, so each group has exactly one link: its last A token and its last B token.

Tokenizer A is a byte-level BPE, and B is a SentencePiece model. Both receive the text with a
leading space and treat special token strings as plain text.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    from_binary_array,
    from_list_array,
    to_list_array,
    release_memory,
    scanned_for_python,
    slice_by_size,
)
from kerbside.llm.frames import restore_columns, with_fields
from kerbside.llm.piece_model import SPACE_MARK, PieceModel
from kerbside.llm.texts import offsets_to_span_ids, span_sums
from kerbside.llm.tokenizer import (
    CachingEncoder,
    load_tokenizer,
    pieces,
    make_word_encoder,
)
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize

# Encoding uses many times the input size in memory, so batches are encoded in chunks.
_ENCODE_CHUNK_BYTES = MEGABYTE
# Align texts in chunks small enough for the end-offset hash table to fit in the CPU cache.
_CHUNK_BYTES = MEGABYTE // 8
# A link is packed into one integer, with the B token id in this many low bits.
_ID_BITS = 32
# Delimiters that follow an id in serialized groups: between ids of one tokenizer, between the
# A and B ids, between groups, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class Alignment:
    """Alignment groups for a batch of texts, built from both tokenizers' ids and token lengths.

    Attributes:
        a_ids, b_ids: Flattened token ids, split into texts by ``a_offsets`` and ``b_offsets``.
        a_cuts, b_cuts: Start index of each group in those ids, followed by the last group's end.
        offsets: Index of each text's first group, followed by the total number of groups.
    """

    def __init__(
        self,
        a: pa.ListArray,
        b: pa.ListArray,
        a_lengths: np.ndarray,
        b_lengths: np.ndarray,
    ) -> None:
        (self.a_ids, self.a_offsets), (self.b_ids, self.b_offsets) = from_list_array(
            a
        ), from_list_array(b)
        a_ends = np.cumsum(a_lengths[self.a_ids])
        b_ends = np.cumsum(b_lengths[self.b_ids])
        b_index = (
            pc.index_in(a_ends, value_set=pa.array(b_ends)).fill_null(-1).to_numpy()
        )
        a_index = np.flatnonzero(b_index >= 0)
        self.a_cuts = np.append(0, a_index + 1)
        self.b_cuts = np.append(0, b_index[a_index] + 1)
        self.offsets = np.searchsorted(self.a_cuts, self.a_offsets)

    def groups(self) -> pa.ListArray:
        """Return each text's groups as structs of token id lists ``a`` and ``b``."""
        grouped_ids = [
            to_list_array(self.a_ids, self.a_cuts),
            to_list_array(self.b_ids, self.b_cuts),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(grouped_ids, ["a", "b"]), self.offsets
        )

    def links(self) -> pa.ListArray:
        """Return each text's token id pairs that share an end offset, packed into integers."""
        a = self.a_ids[self.a_cuts[1:] - 1]
        b = self.b_ids[self.b_cuts[1:] - 1]
        return to_list_array(a.astype(np.int64) << _ID_BITS | b, self.offsets)

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``.

        ``id_strings`` is a lookup table of every token id formatted with each separator.
        """
        indices = np.empty(len(self.a_ids) + len(self.b_ids), np.int32)
        stride = len(_SEPARATORS)
        b_before = self.b_cuts[offsets_to_span_ids(self.a_cuts)]
        a_before = self.a_cuts[offsets_to_span_ids(self.b_cuts) + 1]
        indices[np.arange(len(self.a_ids)) + b_before] = stride * self.a_ids
        indices[np.arange(len(self.b_ids)) + a_before] = stride * self.b_ids
        text_offsets = self.a_offsets + self.b_offsets
        indices[self.a_cuts[1:] + self.b_cuts[:-1] - 1] += 1
        indices[self.a_cuts[1:] + self.b_cuts[1:] - 1] += 2
        indices[text_offsets[1:][np.diff(text_offsets) > 0] - 1] += 1
        return _concat_spans(id_strings, indices, text_offsets)


@dataclass(frozen=True)
class AlignedCorpus:
    """Token links for every row of a table, materialized once for downstream statistics."""

    _rows: DataFrame

    @cached_property
    def pairs(self) -> DataFrame:
        """The vocabulary mapping: each linked ``a_id`` and ``b_id`` pair with its ``count``.

        ``best`` flags the pairs with the highest ``count`` for their B id, including ties. One
        token in a link is always a suffix of the other, so regardless of corpus size, the number
        of pairs is roughly bounded by the total size of the two vocabularies in bytes.
        """
        partial_counts = self._rows.select("links").mapInArrow(
            _count_links, "link long, count long"
        )
        counts = materialize(
            partial_counts.groupBy(
                F.shiftright("link", _ID_BITS).alias("a_id"),
                (F.col("link") % (1 << _ID_BITS)).alias("b_id"),
            ).agg(F.sum("count").alias("count"))
        )
        max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
        is_best = (F.col("count") == F.col("highest")).alias("best")
        return look_up(counts, max_counts, "b_id").select(
            "a_id", "b_id", "count", is_best
        )

    def per_document(self) -> DataFrame:
        """Return the rows with alignment statistics replacing ``text`` and any same-named columns.

        The statistics are the token counts (``n_a``, ``n_b``), ``n_groups`` and ``n_links``;
        ``n_best``, the number of links whose pair is flagged ``best``; ``count_sum``, the sum of
        pair counts over all links; and ``groups_sha256``, a digest of the groups serialized as
        ``a1,a2|b1;a3|b2,b3``. A text without tokens gets zeros and an empty digest. ``pairs`` is
        bounded in size and is broadcast to avoid shuffling the links.
        """
        pairs = self.pairs.toArrow()
        a, b, counts, is_best = (column.to_numpy() for column in pairs.columns)
        pair_index = pd.Index(a << _ID_BITS | b)
        broadcast = self._rows.sparkSession.sparkContext.broadcast(
            (pair_index, counts, is_best)
        )

        def score_links(links: pa.Array) -> pa.Array:
            release_memory()
            (pair_index, counts, is_best), (flat_links, offsets) = (
                broadcast.value,
                from_list_array(links),
            )
            positions = pair_index.get_indexer(flat_links)
            sums = [
                span_sums(is_best[positions], offsets),
                span_sums(counts[positions], offsets),
            ]
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        scored = with_fields(
            self._rows, F.arrow_udf(score_links, "n_best long, count_sum long")("links")
        )
        stat_columns = (
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
        return restore_columns(scored, **{name: F.col(name) for name in stat_columns})


class TokenAligner:
    """Aligns whole texts within their partitions, without a shuffle.

    A text has no tokens if it is null, empty or does not round-trip through both tokenizers.
    Each input row produces one output row, so duplicates are preserved and counted, other columns
    may hold any data, and empty input produces empty output. A long text uses about 40 times its
    size in worker memory.
    """

    def __init__(self, a_path: str | None = None, b_path: str | None = None) -> None:
        self._a = load_tokenizer(a_path, special_tokens=False)
        self._b = PieceModel(b_path)

    def align(self, docs: DataFrame) -> DataFrame:
        """Add each text's alignment ``groups``, replacing any existing column of that name."""
        fields = "groups array<struct<a: array<int>, b: array<int>>>"
        groups = self._column(
            docs.sparkSession, lambda alignment: {"groups": alignment.groups()}, fields
        )
        return with_fields(scanned_for_python(docs), groups)

    def link(self, docs: DataFrame) -> AlignedCorpus:
        """Align every text and materialize its links and a digest of its groups."""
        ids = range(max(self._a.get_vocab_size(), len(self._b.pieces)))
        id_strings = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS]
        )

        def summarize(alignment: Alignment) -> dict:
            links = alignment.links()
            serialized = alignment.written(id_strings).to_pylist()
            return {
                "n_a": np.diff(alignment.a_offsets),
                "n_b": np.diff(alignment.b_offsets),
                "n_groups": np.diff(alignment.offsets),
                "n_links": links.value_lengths().cast(pa.int64()),
                "groups_sha256": [
                    hashlib.sha256(s).hexdigest() if s else "" for s in serialized
                ],
                "links": links,
            }

        count_fields = "n_a long, n_b long, n_groups long, n_links long"
        fields = f"{count_fields}, groups_sha256 string, links array<long>"
        row = (
            F.struct("*").withField("n_a", F.lit(True)).dropFields("text").alias("row")
        )
        summary = self._column(docs.sparkSession, summarize, fields).alias("found")
        aligned = scanned_for_python(docs).select(row, summary).select("row", "found.*")
        return AlignedCorpus(materialize(aligned))

    def _column(
        self, spark: SparkSession, report: Callable[[Alignment], dict], fields: str
    ) -> Column:
        """Align ``text`` and apply ``report``, returning a struct column with schema ``fields``."""
        encode_a = make_word_encoder(spark, self._a)
        a_pieces = pieces(self._a).sort_by("id")["piece"].combine_chunks()
        broadcast = spark.sparkContext.broadcast((a_pieces, self._b))

        def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            a_pieces, model = broadcast.value
            token_lengths = [
                pc.binary_length(vocab).to_numpy() for vocab in (a_pieces, model.pieces)
            ]
            a_encoder = CachingEncoder(encode_a)
            b_encoder = CachingEncoder(model.encode_words, split=model.word_bounds)

            def align_chunk(texts: pa.Array) -> Iterator[pa.RecordBatch]:
                a = a_encoder.encode(texts)
                b = b_encoder.encode(texts)
                for chunk in _slice_texts(texts, _CHUNK_BYTES):
                    is_lossless = pc.and_(
                        pc.equal(
                            _concat_spans(a_pieces, *from_list_array(a[chunk])),
                            texts[chunk],
                        ),
                        pc.equal(
                            _concat_spans(model.pieces, *from_list_array(b[chunk])),
                            texts[chunk],
                        ),
                    )
                    valid_ids = (
                        pc.if_else(is_lossless, ids[chunk], pa.scalar([], a.type))
                        for ids in (a, b)
                    )
                    yield pa.record_batch(report(Alignment(*valid_ids, *token_lengths)))

            for texts in batches:
                for chunk in _slice_texts(texts, _ENCODE_CHUNK_BYTES):
                    yield pa.concat_batches(
                        list(align_chunk(texts[chunk]))
                    ).to_struct_array()
                release_memory()

        text = F.col("text")
        prefixed_text = F.when(
            (text != "") & ~text.contains(SPACE_MARK), F.concat(F.lit(" "), text)
        )
        valid_text = F.coalesce(F.try_validate_utf8(prefixed_text), F.lit(""))
        return F.arrow_udf(align_batches, fields)(valid_text.cast("binary"))


def _slice_texts(texts: pa.Array, size: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), size)


def _concat_spans(
    strings: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``strings`` at ``indices`` and concatenate them within each span of ``offsets``."""
    data, byte_offsets = from_binary_array(strings.take(indices))
    return to_binary_array(data, byte_offsets[offsets])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each link within a partition."""
    totals = pd.Series([], pd.Index([], np.int64), np.int64)
    for batch in batches:
        counts = pd.Series(from_list_array(batch["links"])[0]).value_counts(sort=False)
        totals = pd.concat([totals, counts]).groupby(level=0, sort=False).sum()
        release_memory()
    yield pa.record_batch({"link": totals.index.to_numpy(), "count": totals.to_numpy()})
