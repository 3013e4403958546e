"""Apply SentencePiece models word by word so that repeated words are encoded only once.

These models do not pre-tokenize text. However, no token can span a byte pair that is not adjacent
in any vocabulary piece, so splitting the text at such pairs leaves the token ids unchanged.
"""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from kerbside.llm.tokenizer import TOKENIZER_DIR_ENV_VAR

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker. A literal occurrence in the input is indistinguishable from a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model
# overrides only that setting.
_WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Repeated spaces, a ligature and a tab, all of which a normalizing model would change.
_NORMALIZATION_PROBE = "  \N{LATIN SMALL LIGATURE FI}\t "


class PieceModel:
    """A SentencePiece model, loaded by default from ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    The caller is responsible for adding the leading space. Models that normalize text are rejected.

    Attributes:
        pieces: The bytes of each piece, indexed by token id.
    """

    def __init__(self, path: str | None = None) -> None:
        model_proto = Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL_FILE)
        ).read_bytes()
        self._processor = SentencePieceProcessor(
            model_proto=model_proto + _WITHOUT_LEADING_SPACE
        )
        pieces = list(map(self._bytes_of, range(len(self._processor))))
        if (
            b"".join(
                pieces[token_id]
                for token_id in self._processor.encode(_NORMALIZATION_PROBE)
            )
            != _NORMALIZATION_PROBE.encode()
        ):
            raise ValueError(
                "only models that keep every byte can be applied word by word"
            )
        self.pieces = pa.array(pieces, pa.binary())

        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        byte_pairs = {pair for piece in pieces for pair in itertools.pairwise(piece)}
        self._inseparable[*zip(*byte_pairs)] = True

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets at text boundaries and between characters that no piece spans."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        texts = words.cast(pa.large_string()).to_pylist()
        return pa.array(
            self._processor.encode(texts, num_threads=1), pa.list_(pa.int32())
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()
