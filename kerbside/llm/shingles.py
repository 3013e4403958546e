"""Word shingle sets and exact Jaccard similarity for a batch of texts."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from kerbside.llm.batches import sizes_to_offsets
from kerbside.llm.texts import (
    GOLDEN_MULTIPLIER,
    TextBatch,
    ascii_lowercase,
    offsets_to_span_ids,
)

# Maximum number of cells of the text-by-shingle matrix to multiply at once.
_CHUNK_CELLS = 1 << 21


class Shingles:
    """The distinct shingles of ``width`` words in each text, with A-Z lower-cased.

    A shorter text has a single shingle of all its words. A null or blank text has none.

    Attributes:
        codes: Dictionary code of each shingle, comparable only within the batch.
        offsets: Index of each text's first shingle, followed by the total shingle count.
    """

    def __init__(self, raw_texts: pa.Array, width: int) -> None:
        texts = TextBatch(ascii_lowercase(raw_texts))
        words = texts.words().dictionary_encode()
        self._vocabulary = words.dictionary
        word_codes = words.indices.to_numpy()
        word_counts = np.diff(texts.word_offsets)
        shingle_offsets = sizes_to_offsets(
            np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
        )
        text_ids = offsets_to_span_ids(shingle_offsets)
        starts = (
            np.arange(len(text_ids)) + (texts.word_offsets - shingle_offsets)[text_ids]
        )

        # Extend the shingles one word at a time; word code 0 is padding.
        codes = np.zeros(len(text_ids), np.int64)
        self._steps = []
        for shift in range(width):
            in_bounds = starts + shift < texts.word_offsets[text_ids + 1]
            next_words = (word_codes.take(starts + shift, mode="clip") + 1) * in_bounds
            codes, step = pd.factorize(codes * (len(self._vocabulary) + 1) + next_words)
            self._steps.append(step)

        packed_keys = np.sort(text_ids << 32 | codes)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        self.codes = packed_keys & 0xFFFFFFFF
        self.offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each shingle's words, stable across batches."""
        words = [b"", *self._vocabulary.to_pylist()]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.zeros(1, np.uint64)
        for step in self._steps:
            prefix_codes, word_codes = np.divmod(step, len(words))
            hashes = (
                hashes[prefix_codes] + word_hashes[word_codes]
            ) * GOLDEN_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes[self.codes]

    def similar_pairs(self, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of texts with Jaccard similarity of at least ``min_percent``."""
        text_ids = offsets_to_span_ids(self.offsets)
        sizes = self.sizes
        is_shared = np.bincount(self.codes)[self.codes] > 1
        shared_counts = np.bincount(text_ids[is_shared], minlength=len(sizes))
        is_candidate = (sizes > 0) & (100 * shared_counts >= min_percent * sizes)
        mask = is_shared & is_candidate[text_ids]
        candidates = np.flatnonzero(is_candidate)
        rows = np.searchsorted(candidates, text_ids[mask])
        intersection = _count_pairwise_overlaps(
            len(candidates), rows, pd.factorize(self.codes[mask])[0]
        )
        union = sizes[candidates, None] + sizes[candidates] - intersection
        left, right = np.nonzero(np.triu(100 * intersection >= min_percent * union, 1))
        return candidates[left], candidates[right]


def _count_pairwise_overlaps(
    num_rows: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of rows in a binary matrix given in coordinate form."""
    overlaps = np.zeros((num_rows, num_rows), np.int64)
    chunk_width = _CHUNK_CELLS // max(num_rows, 1)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros((num_rows, min(chunk_width, num_columns - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
