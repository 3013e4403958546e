"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are document-level only. The model learns which passages are informative, so a long text
is scored on all its passages, and the attention weights show which ones drove the prediction.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.attention import GatedAttention
from kerbside.llm.bag_training import train_on_bags
from kerbside.llm.batches import to_list_array, sizes_to_offsets, scanned_for_python
from kerbside.llm.frames import bounded_sample, build_lookup_table, with_fields
from kerbside.llm.texts import (
    GOLDEN_MULTIPLIER,
    UTF8_CONTINUATION_BYTES,
    TextMeasures,
    TextBatch,
    offsets_to_span_ids,
    span_sums,
)
from kerbside.sources.scratch import materialize

PASSAGE_WORDS = 64

# Score given to every text when there are no labels, so that an untrained model rejects nothing.
UNTRAINED_SCORE = 0.8

_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    UTF8_CONTINUATION_BYTES,
    *(char.encode() for char in " \t\n" + string.punctuation),
]
_LENGTH_BINS = 16
_WORD_HASH_BITS = 7
_NUM_FEATURES = len(_BYTE_CLASSES) + _LENGTH_BINS + 2**_WORD_HASH_BITS + 4


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from their text alone, in a single pass with no shuffle.

    Attributes:
        threshold: Minimum score for a document to be classified as high quality.
    """

    network: GatedAttention
    threshold: float = 0.7

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4096,
        threshold: float = 0.7,
    ) -> "QualityClassifier":
        """Train on ``labels``, which gives a ``quality`` (0 or 1) for some ``doc_id`` values.

        Training samples at most ``max_documents`` labelled ids and uses every passage of their
        rows. It is distributed, so the limit can safely be raised. Labels with null fields or no
        matching document are ignored, and multiple labels for one id are averaged. Training is
        deterministic for the same input rows.
        """

        def featurize(texts: TextBatch) -> dict:
            features, offsets = _featurize_passages(texts)
            return {
                "instances": to_list_array(features.ravel(), offsets * _NUM_FEATURES)
            }

        mean_labels = labels.groupBy("doc_id").agg(
            F.avg(F.col("quality").cast("int")).alias("label")
        )
        valid_labels = materialize(
            mean_labels.dropna().join(docs.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels = build_lookup_table(
            bounded_sample(valid_labels, max_documents, "doc_id")
        )
        labelled_docs = scanned_for_python(docs.select("doc_id", "text")).join(
            sampled_labels, "doc_id"
        )
        instances = TextMeasures(featurize, "instances array<float>").column()[
            "instances"
        ]
        bags = labelled_docs.select("label", instances.alias("instances"))
        return cls(train_on_bags(bags, _NUM_FEATURES, UNTRAINED_SCORE), threshold)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add prediction columns for each ``text``, overwriting input columns of the same name.

        ``score`` is the probability of label 1, and ``predicted`` is 1 at or above the threshold.
        ``key_passage`` is the zero-based index, among ``n_passages``, of the passage with the
        highest attention weight (the first on a tie). Null or blank text is scored as one empty
        passage. Identical texts get identical scores, and empty input gives empty output. Long
        texts are not truncated and need about 25 times their size in worker memory.
        """
        return with_fields(scanned_for_python(docs), self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows classified as high quality, leaving their columns unchanged."""
        return scanned_for_python(docs).where(self._verdict()["predicted"] == 1)

    def _verdict(self) -> Column:
        schema = "score double, predicted int, n_passages long, key_passage long"
        predict_batch = partial(_judge, network=self.network, threshold=self.threshold)
        return TextMeasures(predict_batch, schema).column()


def _judge(texts: TextBatch, network: GatedAttention, threshold: float) -> dict:
    features, offsets = _featurize_passages(texts)
    probability, attention = network.predict(features, offsets)
    # Round because the low-order bits of a matrix product depend on a row's position in its batch.
    score = probability.round(9)
    attention = attention.round(9)
    attention_order = np.lexsort((-attention, offsets_to_span_ids(offsets)))
    return {
        "score": score,
        "predicted": (score >= threshold).astype(np.int32),
        "n_passages": np.diff(offsets),
        "key_passage": attention_order[offsets[:-1]] - offsets[:-1],
    }


def _featurize_passages(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return their features and per-text offsets."""
    word_counts = np.diff(texts.word_offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = offsets_to_span_ids(offsets)
    passage_index = np.arange(len(text_ids)) - offsets[text_ids]
    first_words = (
        texts.word_offsets[text_ids]
        + passage_index * word_counts[text_ids] // passage_counts[text_ids]
    )
    first_bytes = texts.offsets[text_ids]
    first_bytes[passage_index > 0] = texts.word_starts[first_words[passage_index > 0]]
    word_bounds = np.append(first_words, texts.word_offsets[-1])
    return (
        _extract_features(texts, word_bounds, np.append(first_bytes, len(texts.data))),
        offsets,
    )


def _extract_features(
    texts: TextBatch, word_bounds: np.ndarray, byte_bounds: np.ndarray
) -> np.ndarray:
    """Return square-root-scaled features for each passage.

    These are the relative frequencies of byte classes, word lengths, hashed words and repeats,
    plus the passage's relative length.
    """
    passage_ids = offsets_to_span_ids(word_bounds)
    word_counts = np.diff(word_bounds)
    word_lengths = texts.word_ends - texts.word_starts
    word_hashes = (
        (texts.word_endings * GOLDEN_MULTIPLIER) >> (64 - _WORD_HASH_BITS)
    ).astype(np.int64)
    is_duplicate = pd.Index(
        passage_ids * len(passage_ids) + texts.word_codes
    ).duplicated()

    def histogram(values: np.ndarray, bins: int) -> np.ndarray:
        return np.bincount(
            passage_ids * bins + values, minlength=len(word_counts) * bins
        ).reshape(-1, bins)

    word_features = [
        histogram(np.minimum(word_lengths, _LENGTH_BINS) - 1, _LENGTH_BINS),
        histogram(word_hashes, 2**_WORD_HASH_BITS),
        span_sums(is_duplicate, word_bounds),
        span_sums(texts.echoed_words(), word_bounds),
        span_sums(texts.repeated_words(), word_bounds),
    ]
    ratios = [
        texts.count_bytes(_BYTE_CLASSES, byte_bounds) / np.diff(byte_bounds)[:, None],
        np.column_stack(word_features) / np.maximum(word_counts, 1)[:, None],
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(ratios), dtype=np.float32)
