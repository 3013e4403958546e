"""Word-level encoding with byte-level BPE tokenizers, so that repeated words are encoded once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
resulting boundaries. This module splits words only where that regex is guaranteed to split,
regardless of Unicode version, and the tokenizer still pre-tokenizes each word. The token ids of a
text are therefore exactly the concatenated token ids of its words.
"""

import itertools
import json
import os
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.batches import (
    to_binary_array,
    from_binary_array,
    from_list_array,
    to_list_array,
    sizes_to_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Punctuation that is split from the preceding letters to reduce the number of distinct words.
_PUNCTUATION = ".,;:!?"
# Leading whitespace, then either letters up to punctuation or everything up to the next whitespace.
_WORD_PATTERN = rf"(?U)\s*+(?:\p{{L}}++(?:(?![{_PUNCTUATION}、。，])\S*+)?+|\S++)|\s++"
# Every whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_WORDS_PER_TEXT = 128

WordEncoder = Callable[[pa.Array], pa.ListArray]
# Maps the bytes and offsets of a batch of texts to word offsets.
WordSplitter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def load_tokenizer(path: str | None = None, special_tokens: bool = True) -> Tokenizer:
    """Load a tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Truncation and padding are disabled. Raises ``ValueError`` if
    the tokenizer cannot be applied word by word. If ``special_tokens`` is false, special token
    strings are encoded as plain text.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    )
    if not special_tokens:
        # The library's own flag for this is lost when the tokenizer is serialized for a task.
        config = json.loads(tokenizer.to_str())
        config["added_tokens"] = [t for t in config["added_tokens"] if not t["special"]]
        tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_cross_word_tokens = any(
        token.lstrip
        or token.rstrip
        or re.search(rf"[\s{_PUNCTUATION}、。，]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_plain_byte_level
        or tokenizer.normalizer is not None
        or has_cross_word_tokens
    ):
        raise ValueError("only plain byte-level tokenizers can be applied word by word")
    return tokenizer


def split_words(text_col: str = "text") -> Column:
    """Split text into words that concatenate back to the original. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text_col, F.lit("")), F.lit(_WORD_PATTERN), 0
    )


def make_word_encoder(spark: SparkSession, tokenizer: Tokenizer) -> WordEncoder:
    """Return an executor-side function that encodes each word without adding special tokens."""
    vocabulary = pieces(tokenizer)
    piece_sizes = np.zeros(pc.max(vocabulary["id"]).as_py() + 1, np.int32)
    piece_sizes[vocabulary["id"]] = pc.binary_length(vocabulary["piece"])
    broadcast = spark.sparkContext.broadcast((tokenizer, piece_sizes))
    return lambda words: _encode_words(*broadcast.value, words)


def concat_token_ids(
    word_token_ids: pa.ListArray, word_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the token ids of each text's words. Each text is a span of ``word_indices``."""
    token_ids, token_offsets = from_list_array(word_token_ids)
    # View the ids as binary so that each word needs only one contiguous copy.
    data, byte_offsets = from_binary_array(
        to_binary_array(token_ids, token_offsets * token_ids.itemsize).take(
            word_indices
        )
    )
    return to_list_array(
        data.view(token_ids.dtype), byte_offsets[offsets] // token_ids.itemsize
    )


def pieces(tokenizer: Tokenizer) -> pa.Table:
    """Return a table of each vocabulary ``id`` and its raw bytes (``piece``)."""
    # The vocabulary maps printable bytes to themselves and the rest to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    code_point_pairs = itertools.chain(
        zip(printable, printable), enumerate(non_printable, 256)
    )
    char_to_byte = {chr(code_point): byte for code_point, byte in code_point_pairs}

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    vocabulary = tokenizer.get_vocab()
    token_ids = pa.array(vocabulary.values(), pa.int32())
    return pa.table(
        {
            "id": token_ids,
            "piece": pa.array(map(token_to_bytes, vocabulary), pa.binary()),
        }
    )


class CachingEncoder:
    """Encodes batches of texts within one task, caching token ids for up to ``max_words`` words."""

    def __init__(
        self,
        encode_words: WordEncoder,
        max_words: int = 1 << 20,
        split: WordSplitter | None = None,
    ) -> None:
        self._encode_words = encode_words
        self._max_words = max_words
        self._split = split or _word_bounds
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null, valid UTF-8."""
        data, offsets = from_binary_array(texts)
        word_offsets = self._split(data, offsets)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        # Build the hash table from the batch's words and probe it with the larger cache.
        batch_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = encoded.dictionary.take(misses)
        token_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if (
            len(token_ids) <= self._max_words
            and token_ids.nbytes <= 64 * self._max_words
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        word_indices = encoded.indices.to_numpy()
        return concat_token_ids(
            token_ids.take(cache_indices),
            word_indices,
            np.searchsorted(word_offsets, offsets),
        )


def _encode_words(
    tokenizer: Tokenizer, piece_sizes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode words. For speed, those the tokenizer is guaranteed to split are sent as one text."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    data, offsets = from_binary_array(words)
    starts = offsets[:-1]
    padded = np.append(data, [np.uint8(0)] * 2)
    can_concat = (padded[starts] == ord(" ")) & ~np.isin(
        padded[starts + 1], list(_WHITESPACE_LEAD_BYTES)
    )
    can_concat &= (np.diff(offsets) > 1) & (np.arange(len(words)) % _WORDS_PER_TEXT > 0)
    id_chunks = [np.empty(0, np.int32)]
    for start, stop in itertools.pairwise([*starts[~can_concat].tolist(), len(data)]):
        text = str(data[start:stop], "utf-8")
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        id_chunks.append(np.array(encoding.ids, np.int32))
    token_ids = np.concatenate(id_chunks)
    byte_offsets = sizes_to_offsets(piece_sizes[token_ids])
    if byte_offsets[-1] != len(data):
        raise ValueError("the tokenizer's pieces do not add up to the text")
    return to_list_array(token_ids, np.searchsorted(byte_offsets, offsets))


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split between texts, before the last space of a run, and between a letter and punctuation."""
    raw_bytes = data.tobytes()

    def is_in(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~is_in(_WHITESPACE_LEAD_BYTES)[1:]
    is_boundary[1:-1] |= (
        is_in(string.ascii_letters.encode())[:-1] & is_in(_PUNCTUATION.encode())[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
