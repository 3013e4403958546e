import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.attention import GatedAttention, flatten_weights
from kerbside.llm.lbfgs import minimise
from kerbside.llm.quality_classifier import UNTRAINED_SCORE, QualityClassifier
from tests.llm.corpora import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    read_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("query", [queries.quality_scores])
def test_every_row_gets_a_probability(result, corpus):
    expected = [
        (row["doc_id"], is_held_out(row["doc_id"])) for row in read_rows(corpus)
    ]
    assert_same_rows(collect_sorted_tuples(result, "doc_id", "held_out"), expected)
    for row in records(result):
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = read_rows(sample, "labels")
    scores = dict(
        collect_sorted_tuples(queries.quality_scores(spark, sample), "doc_id", "score")
    )
    for quality in (0, 1):
        held_out_ids = [
            r["doc_id"]
            for r in labels
            if is_held_out(r["doc_id"]) and r["quality"] == quality
        ]
        assert (
            np.mean([(scores[doc_id] >= 0.7) == quality for doc_id in held_out_ids])
            >= 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    text_only_docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(read_rows(sample))
    ]
    rescored_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels)
    )
    assert dict(collect_sorted_tuples(rescored_df, "doc_id", "score")) == pytest.approx(
        scores, abs=1e-8
    )


def make_text_with_junk(seed: int, passages_before: int, passages_after: int) -> str:
    return f"{prose(seed, 64 * passages_before)} {junk(4 * seed + 2, 64)} {prose(seed + 1, 64 * passages_after)}"


@pytest.fixture(scope="module")
def model(spark) -> QualityClassifier:
    texts = [
        make_text_with_junk(n, n % 5, 4 - n % 5) if n % 2 == 0 else prose(n, 320)
        for n in range(120)
    ]
    labels = spark.range(120).selectExpr("id AS doc_id", "id % 2 AS quality")
    return QualityClassifier.fit(documents(spark, texts), labels, max_documents=100)


def reference_prediction(
    network: GatedAttention, text: str | None
) -> tuple[float, int]:
    """Return a text's score and passage count, computed one passage and feature at a time."""
    data = (text or "").encode() + b"\n"
    weights = network.weights
    spans = [match.span() for match in re.finditer(rb"\S+", data)]
    words = [data[start:stop] for start, stop in spans]
    n_passages = max(math.ceil(len(spans) / 64), 1)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    word_offsets = [i * len(words) // n_passages for i in range(n_passages + 1)]
    byte_offsets = [0, *(spans[offset][0] for offset in word_offsets[1:-1]), len(data)]
    byte_classes = [range(97, 123), range(65, 91), range(48, 58), range(128, 192)]
    byte_classes += [[ord(char)] for char in " \t\n" + string.punctuation]

    encodings, attention_weights = [], []
    for i in range(n_passages):
        positions, passage_bytes = (
            range(*word_offsets[i : i + 2]),
            data[slice(*byte_offsets[i : i + 2])],
        )
        passage_words, byte_counts = [words[n] for n in positions], Counter(
            passage_bytes
        )
        length_counts = Counter(min(len(word), 16) for word in passage_words)
        hash_counts = Counter(
            int.from_bytes(w[-8:]) * 0x9E3779B97F4A7C15 % 2**64 >> 57
            for w in passage_words
        )
        feature_counts = [
            *(length_counts[n] for n in range(1, 17)),
            *(hash_counts[n] for n in range(128)),
        ]
        feature_counts.append(len(passage_words) - len(set(passage_words)))
        feature_counts.append(
            sum(n > 0 and words[n] == words[n - 1] for n in positions)
        )
        feature_counts.append(sum(n in repeated_positions for n in positions))
        ratios = [
            sum(byte_counts[byte] for byte in byte_class) / len(passage_bytes)
            for byte_class in byte_classes
        ]
        ratios += [
            *(count / max(len(passage_words), 1) for count in feature_counts),
            len(passage_words) / 64,
        ]
        scaled = (np.sqrt(ratios) - network.centre) / network.scale
        encoded = np.tanh(scaled @ weights["encoder"] + weights["encoder_bias"])
        gated = np.tanh(encoded @ weights["content"]) / (
            1 + np.exp(-encoded @ weights["gate"])
        )
        encodings.append(encoded)
        attention_weights.append(math.exp(gated @ weights["relevance"]))
    pooled = np.average(encodings, axis=0, weights=attention_weights)
    return (
        1 / (1 + math.exp(-pooled @ weights["output"] - weights["output_bias"][0])),
        n_passages,
    )


def test_scores_match_reference(spark, model):
    texts = [row["text"] for row in make_edge_case_documents()]
    actual = collect_sorted_tuples(
        model.score(documents(spark, texts)), "doc_id", "score", "n_passages"
    )
    expected = [
        (n, *reference_prediction(model.network, text)) for n, text in enumerate(texts)
    ]
    assert_same_rows(actual, expected)


def test_learns_from_one_bad_passage_among_160(spark):
    def make_long_text(n: int) -> str:
        return (
            prose(n, 64 * 160)
            if n % 2
            else make_text_with_junk(n, 7 * n % 159, 159 - 7 * n % 159)
        )

    labels = spark.range(60).selectExpr("id AS doc_id", "id % 2 AS quality")
    classifier = QualityClassifier.fit(
        documents(spark, map(make_long_text, range(60))), labels
    )
    predictions_df = classifier.score(
        documents(spark, map(make_long_text, range(100, 140)))
    )
    assert predictions_df.filter("predicted = doc_id % 2").count() >= 38


def test_attention_locates_single_bad_passage_in_long_text(spark, model):
    unseen_docs = with_clashing_columns(
        documents(spark, [make_text_with_junk(500, 18, 1), prose(600, 64 * 20)])
    )
    bad, good = records(model.score(unseen_docs).sort("doc_id"))
    assert (bad["predicted"], bad["key_passage"], bad["n_passages"]) == (0, 18, 20)
    assert good["predicted"] == 1
    assert records(model.keep(unseen_docs)) == records(unseen_docs.filter("doc_id = 1"))


def test_accepts_all_documents_when_fit_without_labels(spark):
    docs = documents(spark, [prose(0), None])
    model = QualityClassifier.fit(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        collect_sorted_tuples(model.score(docs), "score", "predicted")
        == [(UNTRAINED_SCORE, 1)] * 2
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 5, 7])
    labels = np.array([0, 1, 1])
    network = GatedAttention.untrained(np.zeros(3), np.ones(3), prior=0.5)
    network = network.with_weights(rng.normal(flatten_weights(network.weights), 0.1))

    def compute_loss() -> float:
        probability, _ = network.predict(instances, offsets)
        return -np.log(np.where(labels, probability, 1 - probability)).sum()

    loss, gradients = network.loss(instances, offsets, labels)
    assert loss == pytest.approx(compute_loss()) and list(gradients) == list(
        network.weights
    )
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        network.weights[name] += step
        loss_plus = compute_loss()
        network.weights[name] -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )
        network.weights[name] += step


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    coefficients = np.array([1.0, 30.0, 1000.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        return coefficients @ (point - optimum) ** 2, 2 * coefficients * (
            point - optimum
        )

    assert minimise(objective, np.zeros(3), evaluations=40) == pytest.approx(
        optimum, abs=1e-4
    )
