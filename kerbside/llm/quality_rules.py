"""Quality rules: repetition checks and line-level boilerplate detection.

A conditional random field (CRF) labels a document's lines as a sequence, so ambiguous lines follow
their neighbours. It needs no annotated data or phrase list, because weak labels come from the
corpus: lines that recur across unrelated texts are boilerplate, and those that do not are content.
The recurrence count is not a feature, so the CRF must learn what boilerplate looks like and can
generalize to unseen lines. Obvious noise is labelled from its shape features.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import (
    to_binary_array,
    from_list_array,
    to_list_array,
    sizes_to_offsets,
    scanned_for_python,
)
from kerbside.llm.crf import UNLABELLED, LinearChainCrf
from kerbside.llm.frames import bounded_sample, with_fields
from kerbside.llm.recurrence import (
    MIN_FAMILIES,
    Lines,
    StockWording,
    count_line_families,
)
from kerbside.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    WHITE_SPACE,
    TextMeasures,
    TextBatch,
    span_sums,
)

CONTENT, BOILERPLATE = 0, 1

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?\"')"

# Initial weight of each line feature (features range from 0 to 1); positive favours boilerplate.
# These weights also apply wherever the corpus provides no training signal.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "length": -2.0,
    "ends_sentence": -0.5,
    "at_edge": 0.0,
    "digits": 1.0,
    "capitals": 4.0,
    "exclamations": 2.0,
    "symbols": 7.0,
    "echoes": 7.0,
    "repeats": 1.0,
    "duplicate": 5.0,
    "stock_wording": 5.0,
}

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"
)
_EXAMPLE_SCHEMA = (
    "lines array<struct<shape: array<double>, key: long, pairs: array<long>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Filters documents by quality. The rules are applied in a single pass with no shuffle.

    Attributes:
        field: The CRF that labels lines as content or boilerplate.
        wording: The phrase model learned from recurring lines.
        min_words: Minimum word count to pass the base checks.
        max_repeat_percent: Maximum percent of words in repeated trigrams to pass the base checks.
        min_content_share: Minimum fraction of characters in content lines to keep a text that
            passes the base checks.
    """

    field: LinearChainCrf
    wording: StockWording
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 1000,
        max_lines: int = 48,
        **thresholds: float
    ) -> "QualityRules":
        """Train the CRF on up to ``max_lines`` consecutive lines from each sampled text.

        At most ``max_documents`` texts are sampled. Their lines are labelled by how often they
        recur across all of ``docs``. Without training data, the CRF keeps the ``PRIOR_WEIGHTS``.
        """

        def extract_examples(texts: TextBatch) -> dict:
            return _LineFeatures(texts).examples(max_lines)

        sample = bounded_sample(
            docs.select("doc_id", "text"), max_documents, "doc_id", "text"
        )
        sequences = TextMeasures(extract_examples, _EXAMPLE_SCHEMA).column()["lines"]
        sequences = sample.select(sequences).toArrow()[0].combine_chunks()
        shape_features, keys, pairs = sequences.flatten().flatten()
        shape_features = from_list_array(shape_features)[0].reshape(
            -1, len(PRIOR_WEIGHTS) - 1
        )

        is_short = pairs.value_lengths().to_numpy() > 0
        family_counts = np.ones(len(keys), np.int64)
        family_counts[is_short] = count_line_families(docs, keys.to_numpy()[is_short])
        phrase_model, phrase_scores = StockWording.learn(
            *from_list_array(pairs), family_counts >= MIN_FAMILIES
        )

        emission = np.outer(list(PRIOR_WEIGHTS.values()), [-0.5, 0.5])
        crf = LinearChainCrf(emission, transition=np.eye(2)).fitted(
            np.column_stack([shape_features, phrase_scores]),
            sizes_to_offsets(sequences.value_lengths().to_numpy()),
            _assign_weak_labels(shape_features, family_counts),
        )
        return cls(crf, phrase_model, **thresholds)

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics and the filter decision for each ``text``.

        Words are split on ASCII whitespace and lines on line feeds. The new columns overwrite
        input columns of the same name:

        - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and ``SYMBOLS``.
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words in a trigram that occurs at least twice in the text.
        - ``boilerplate_lines``: zero-based indices of the boilerplate lines.
        - ``content_share``: the fraction of ``word_chars`` in content lines.
        - ``base_failed`` and ``kept``: the results of applying the configured thresholds.

        Null or blank text gets all-zero metrics and is not kept. The decision depends only on the
        text, so duplicate rows get the same result. Empty input gives empty output. Long texts
        are not truncated and need about 20 times their size in worker memory.
        """
        return with_fields(scanned_for_python(docs), self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``assess`` marks as kept, leaving their columns unchanged."""
        return scanned_for_python(docs).where(self._verdict()["kept"])

    def _verdict(self) -> Column:
        return TextMeasures(self._judge, _ASSESSMENT_SCHEMA).column()

    def _judge(self, texts: TextBatch) -> dict:
        lines = _LineFeatures(texts)
        phrase_scores = self.wording.of(*lines.brief_pairs())
        features = np.column_stack([lines.shapes(), phrase_scores])
        is_boilerplate = self.field.decode(features, lines.offsets) == BOILERPLATE
        n_words, n_chars, n_repeats = map(
            lines.per_text, (lines.words, lines.chars, lines.repeats)
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )
        content_share = lines.per_text(lines.chars * ~is_boilerplate) / np.maximum(
            n_chars, 1
        )
        boilerplate_indices = np.flatnonzero(is_boilerplate)
        return {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": lines.per_text(lines.symbols),
            "n_dup_lines": lines.per_text(lines.duplicate),
            "n_repeat_words": n_repeats,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": to_list_array(
                lines.numbers[boilerplate_indices],
                np.searchsorted(boilerplate_indices, lines.offsets),
            ),
        }


def strip_boilerplate() -> Column:
    """Return ``text`` with its boilerplate lines removed. Use on the output of ``assess``."""
    lines = F.split("text", "\n")
    content_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "boilerplate_lines"
    )
    return F.transform(
        F.array(lines),
        lambda doc_lines: F.array_join(
            F.transform(content_indices, lambda i: doc_lines[i]), "\n"
        ),
    )[0]


class _LineFeatures(Lines):
    """The lines of a text batch, with the counts used to build their shape features."""

    def __init__(self, texts: TextBatch) -> None:
        super().__init__(texts)
        bounds = self._bounds
        word_bounds = self._word_bounds
        non_blank = self._filled
        self.repeats = span_sums(texts.repeated_words(), word_bounds)[non_blank]
        self.echoes = span_sums(texts.echoed_words(), word_bounds)[non_blank]
        self.last_byte = texts.data[texts.word_ends[word_bounds[non_blank + 1] - 1] - 1]

        uppercase = string.ascii_uppercase.encode()
        digits = string.digits.encode()
        byte_classes = [
            WHITE_SPACE + UTF8_CONTINUATION_BYTES,
            SYMBOLS,
            uppercase,
            digits,
            b"!",
        ]
        counts = texts.count_bytes(byte_classes, bounds)[non_blank].T
        excluded_bytes, self.symbols, self.capitals, self.digits, self.exclamations = (
            counts
        )
        self.chars = np.diff(bounds)[non_blank] - excluded_bytes

        line_codes = (
            to_binary_array(texts.data, bounds)
            .take(non_blank)
            .dictionary_encode()
            .indices.to_numpy()
        )
        self.duplicate = pd.Index(self.text * len(non_blank) + line_codes).duplicated()

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return span_sums(counts, self.offsets)

    def shapes(self) -> np.ndarray:
        """Return shape features: a row per line, a column per ``PRIOR_WEIGHTS`` key but the last."""
        is_text_boundary = np.diff(self.text, prepend=-1, append=-1) != 0
        features = {
            "constant": np.ones(len(self.words)),
            "length": np.log(self.words) / np.log(64),
            "ends_sentence": np.isin(self.last_byte, list(SENTENCE_ENDS)),
            "at_edge": is_text_boundary[:-1] | is_text_boundary[1:],
            "digits": self.digits / (self.chars + 1),
            "capitals": self.capitals / (self.chars + 3),
            "exclamations": self.exclamations / (self.words + 1),
            "symbols": 2 * self.symbols / (self.words + 1),
            "echoes": self.echoes / (self.words + 1),
            "repeats": self.repeats / self.words,
            "duplicate": self.duplicate,
        }
        return np.column_stack(
            [features[name] for name in list(PRIOR_WEIGHTS)[:-1]]
        ).clip(0, 1)

    def examples(self, max_lines: int) -> dict:
        """Sample consecutive ``lines`` from each text, at an offset derived from its size."""
        line_counts = np.diff(self.offsets)
        sample_sizes = np.minimum(line_counts, max_lines)
        starts = self.offsets[:-1] + self.per_text(self.chars) % (
            line_counts - sample_sizes + 1
        )
        positions = np.arange(len(self.text)) - starts[self.text]
        sample_indices = np.flatnonzero((positions >= 0) & (positions < max_lines))
        shape_features = self.shapes()
        fields = {
            "shape": to_list_array(
                shape_features.ravel(),
                np.arange(len(shape_features) + 1) * shape_features.shape[1],
            ),
            "key": self.keys(),
            "pairs": to_list_array(*self.brief_pairs()),
        }
        lines = pa.record_batch(fields).to_struct_array().take(sample_indices)
        return {
            "lines": to_list_array(lines, np.searchsorted(sample_indices, self.offsets))
        }


def _assign_weak_labels(
    shape_features: np.ndarray, family_counts: np.ndarray
) -> np.ndarray:
    """Label high-confidence lines by recurrence and noise, leaving the rest unlabelled."""
    features = dict(zip(PRIOR_WEIGHTS, shape_features.T))
    noise = np.max(
        [
            features["symbols"],
            features["capitals"],
            features["echoes"],
            features["duplicate"],
        ],
        axis=0,
    )
    is_boilerplate = (family_counts >= MIN_FAMILIES) | (noise >= 0.5)
    is_content = (family_counts == 1) & (noise < 0.15)
    return np.select([is_boilerplate, is_content], [BOILERPLATE, CONTENT], UNLABELLED)
