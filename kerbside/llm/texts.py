"""Vectorised text processing on NumPy byte and word arrays, and Spark columns built on it."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    from_binary_array,
    slice_by_size,
)
from kerbside.llm.frames import text_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LINE_FEED = ord("\n")
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Fibonacci hashing multiplier: 2 ** 64 over the golden ratio. A product's high bits are well mixed.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBatch:
    """A batch of texts stored as one UTF-8 byte array, each terminated by a line feed.

    Attributes:
        data: The concatenated bytes. No word or line spans two texts.
        offsets: Start offset of each text in ``data``, followed by the length of ``data``.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.offsets = from_binary_array(terminated)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        """Mask of bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def _word_edges(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.in_word, prepend=False))

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_edges[0::2]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_edges[1::2]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_starts, self.offsets)

    def words(self) -> pa.Array:
        words_and_gaps = to_binary_array(
            self.data, np.append(self._word_edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    @cached_property
    def word_codes(self) -> np.ndarray:
        """Dictionary code of each word, comparable only within the batch."""
        return self.words().dictionary_encode().indices.to_numpy().astype(np.int64)

    @cached_property
    def word_endings(self) -> np.ndarray:
        """The last eight bytes of each word packed into an integer, stable across batches."""
        unused_bits = (
            64 - 8 * np.minimum(self.word_ends - self.word_starts, 8)
        ).astype(np.uint64)
        return (
            preceding_bytes(self.data)[self.word_ends] << unused_bits
        ) >> unused_bits

    def echoed_words(self) -> np.ndarray:
        """Return a mask of words that equal the previous word in the same text."""
        keys = (
            offsets_to_span_ids(self.word_offsets) * len(self.word_codes)
            + self.word_codes
        )
        return np.diff(keys, prepend=-1) == 0

    def repeated_words(self, width: int = 3) -> np.ndarray:
        """Return a mask of words in any n-gram of ``width`` words that repeats within its text."""
        codes = self.word_codes
        text_ids = offsets_to_span_ids(self.word_offsets)
        num_ngrams = max(len(codes) - width + 1, 0)
        keys = text_ids[:num_ngrams]
        for shift in range(width):
            keys = pd.factorize(keys * len(codes) + codes[shift : shift + num_ngrams])[
                0
            ]
        in_bounds = text_ids[:num_ngrams] == text_ids[width - 1 :]
        is_repeated = in_bounds & (
            np.bincount(keys[in_bounds], minlength=num_ngrams)[keys] > 1
        )
        mask = np.zeros(len(codes), bool)
        for shift in range(width):
            mask[shift : shift + num_ngrams] |= is_repeated
        return mask

    def count_bytes(
        self, byte_classes: Sequence[bytes], offsets: np.ndarray
    ) -> np.ndarray:
        """Count the bytes in each disjoint class, one row per span. Spans must partition ``data``."""
        class_lookup = np.full(256, len(byte_classes), np.uint8)
        for class_id, members in enumerate(byte_classes):
            class_lookup[list(members)] = class_id
        num_spans = len(offsets) - 1
        width = len(byte_classes) + 1
        bin_ids = np.repeat(np.arange(num_spans) * width, np.diff(offsets))
        bin_ids += np.frombuffer(
            self.data.tobytes().translate(class_lookup.tobytes()), np.uint8
        )
        return np.bincount(bin_ids, minlength=num_spans * width).reshape(
            num_spans, width
        )[:, :-1]


def offsets_to_span_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the span that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values within each span. Empty spans sum to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[offsets])


def preceding_bytes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes before each position as a big-endian integer."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def ascii_lowercase(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z in a string or binary array, leaving all other characters unchanged."""
    return pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))


def iter_text_chunks(texts: pa.Array) -> Iterable[pa.Array]:
    """Yield chunks of whole texts, about a megabyte each, to bound the size of derived arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (texts[chunk_slice] for chunk_slice in slice_by_size(sizes, MEGABYTE))


def iter_text_batches(texts: pa.Array) -> Iterable[TextBatch]:
    """Yield a ``TextBatch`` for each chunk from ``iter_text_chunks``."""
    return map(TextBatch, iter_text_chunks(texts))


@dataclass(frozen=True)
class TextMeasures:
    """Text metrics: ``function`` returns one value per text for each of ``fields``, in order."""

    function: Callable[[TextBatch], Mapping[str, Sequence]]
    fields: str

    def of(self, texts: pa.Array) -> pa.RecordBatch:
        chunk_metrics = (
            dict(self.function(chunk)) for chunk in iter_text_batches(texts)
        )
        return pa.concat_batches(
            [pa.record_batch(metrics) for metrics in chunk_metrics]
        )

    def column(self) -> Column:
        """Return a metrics struct, treating null text as empty. Only ``text`` is sent to Python."""

        def compute_metrics(texts: pa.Array) -> pa.Array:
            return self.of(texts).to_struct_array()

        return F.arrow_udf(compute_metrics, self.fields)(text_bytes())
