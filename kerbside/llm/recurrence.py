"""Detect boilerplate lines that recur across unrelated documents, and score lines by bigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import sizes_to_offsets, scanned_for_python
from kerbside.llm.frames import text_bytes
from kerbside.llm.texts import (
    GOLDEN_MULTIPLIER,
    LINE_FEED,
    TextBatch,
    iter_text_batches,
    offsets_to_span_ids,
    span_sums,
)

# A line is boilerplate if it appears in at least this many families (near-duplicate clusters).
MIN_FAMILIES = 4
# Longer recurring lines are treated as quotations rather than notices or site templates.
MAX_BOILERPLATE_WORDS = 40

# The ASCII case bit in each of eight bytes.
_CASE_MASK = np.uint64(0x2020202020202020)


class Lines:
    """The non-blank lines in a batch of texts.

    Attributes:
        offsets: Index of each text's first line, followed by the total line count.
        text, numbers, words: Each line's text index, zero-based line number and word count.
    """

    def __init__(self, texts: TextBatch) -> None:
        self._bounds = np.append(0, np.flatnonzero(texts.data == LINE_FEED) + 1)
        self._word_bounds = np.searchsorted(texts.word_starts, self._bounds)
        self._filled = np.flatnonzero(np.diff(self._word_bounds))
        first_lines = np.searchsorted(self._bounds, texts.offsets)
        self.offsets = np.searchsorted(self._filled, first_lines)
        self.text = offsets_to_span_ids(self.offsets)
        self.numbers = self._filled - first_lines[self.text]
        self.words = np.diff(self._word_bounds)[self._filled]

        # Case-insensitive bigram hashes: each word combined with the previous word in its line.
        self._first_words = sizes_to_offsets(self.words)
        word_hashes = (texts.word_endings | _CASE_MASK) * GOLDEN_MULTIPLIER
        prev_hashes = np.roll(word_hashes ^ word_hashes >> 29, 1)
        prev_hashes[self._first_words[:-1]] = 0
        bigram_hashes = (word_hashes + prev_hashes) * GOLDEN_MULTIPLIER
        self._pairs = (bigram_hashes ^ bigram_hashes >> 32).view(np.int64)

    def brief_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram hashes and per-line offsets. Lines too long for boilerplate are empty."""
        is_short = self.words <= MAX_BOILERPLATE_WORDS
        return self._pairs[np.repeat(is_short, self.words)], sizes_to_offsets(
            self.words * is_short
        )

    def keys(self) -> np.ndarray:
        """Return a hash of each line that is stable across texts."""
        return span_sums(self._pairs, self._first_words)

    def families(self) -> np.ndarray:
        """Return each line's family: its text's bigram MinHash, shared by most near-duplicates."""
        line_counts = np.diff(self.offsets)
        starts = self._first_words[self.offsets[:-1][line_counts > 0]]
        return np.repeat(
            np.minimum.reduceat(self._pairs, starts), line_counts[line_counts > 0]
        )


def count_line_families(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """Estimate how many unrelated texts in the corpus contain each of a bounded set of line keys.

    Duplicates of one page must not make its lines look like boilerplate, so a line's total count
    is divided by its count in its largest family. That gives 1 for any number of duplicates.
    Each task pre-aggregates by line and family, so only partial counts are shuffled.
    """
    key_index = pd.Index(np.unique(keys))

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in (
            Lines(texts)
            for batch in batches
            for texts in iter_text_batches(batch["text"])
        ):
            line_batch = pa.record_batch(
                {"key": lines.keys(), "family": lines.families()}
            )
            yield line_batch.filter(
                key_index.get_indexer(line_batch["key"].to_numpy()) >= 0
            )

    texts_df = scanned_for_python(docs).select(text_bytes().alias("text"))
    by_family = texts_df.mapInArrow(find_occurrences, "key long, family long").groupBy(
        "key", "family"
    )
    family_count = F.floor(F.sum("count") / F.max("count"))
    counts_by_key = dict(by_family.count().groupBy("key").agg(family_count).collect())
    return np.array([counts_by_key.get(key, 1) for key in keys.tolist()], np.int64)


@dataclass(frozen=True)
class StockWording:
    """Boilerplate bigrams (``pairs``) and the fraction of their occurrences in boilerplate lines."""

    pairs: pd.Index
    shares: np.ndarray

    @classmethod
    def learn(
        cls, pairs: np.ndarray, offsets: np.ndarray, is_boilerplate: np.ndarray
    ) -> tuple["StockWording", np.ndarray]:
        """Fit a model on labelled lines and return it with each line's leave-one-out score."""
        codes, unique_bigrams = pd.factorize(pairs)
        in_boilerplate = is_boilerplate[offsets_to_span_ids(offsets)]
        counts = np.bincount(codes)
        boilerplate_counts = np.bincount(codes, in_boilerplate)
        leave_one_out_scores = (boilerplate_counts[codes] - in_boilerplate) / (
            counts[codes] - 0.5
        )
        seen = boilerplate_counts > 0
        model = cls(
            pd.Index(unique_bigrams[seen]), (boilerplate_counts / (counts + 0.5))[seen]
        )
        return model, _span_means(leave_one_out_scores, offsets)

    def of(self, pairs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score each line from 0 to 1 by how closely its bigrams match known boilerplate."""
        return _span_means(
            np.append(self.shares, 0)[self.pairs.get_indexer(pairs)], offsets
        )


def _span_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    return np.bincount(offsets_to_span_ids(offsets), values, len(sizes)) / np.maximum(
        sizes, 1
    )
