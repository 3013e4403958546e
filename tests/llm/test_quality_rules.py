import itertools
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from kerbside.llm import queries
from kerbside.llm.crf import UNLABELLED, LinearChainCrf
from kerbside.llm.quality_rules import QualityRules, strip_boilerplate
from kerbside.llm.recurrence import StockWording
from tests.llm.corpora import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples

BOILERPLATE_COLUMNS = ("doc_id", "boilerplate_lines")
OFFSETS = np.array([0, 0, 1, 6, 6, 9])


# Synthetic prose-like notices shared by the pages of a fictional site.
BOILERPLATE_NOTICES = [
    "All rights reserved.",
    "Please log in or sign up to leave a remark.",
    "Dieser Beitrag wurde von unserem Verlag geprüft und freigegeben.",
    "The views given here are those of the writer and not of the harbour board.",
]


def page(seed: int) -> tuple[str, list[int]]:
    """Return a text with two notices inserted at a random position, and their line indices."""
    rng = random.Random(seed)
    lines = prose(seed).split("\n")
    index = rng.randint(0, len(lines))
    return "\n".join(
        [*lines[:index], *rng.sample(BOILERPLATE_NOTICES, 2), *lines[index:]]
    ), [index, index + 1]


@pytest.fixture(scope="module")
def rules(spark) -> QualityRules:
    duplicates = [f"{prose(500)} {i}" for i in range(30)] + [prose(501)] * 30
    texts = [*(page(seed)[0] for seed in range(80)), *map(junk, range(12)), *duplicates]
    return QualityRules.fit(documents(spark, texts))


def reference_content_ratio(crf: LinearChainCrf, text: str | None) -> float:
    """Compute the content ratio with loop-based features and Viterbi, assuming no stock wording."""
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    best_paths, seen_lines, word_offset = None, set(), 0
    for line_index, line in enumerate(lines):
        line_words = split_words(line)
        n_words, n_chars, positions = (
            len(line_words),
            len("".join(line_words)),
            range(word_offset, word_offset + len(line_words)),
        )
        features = [
            1,
            math.log(n_words, 64),
            line_words[-1][-1] in ".!?\"')",
            line_index in (0, len(lines) - 1),
            sum("0" <= c <= "9" for c in line) / (n_chars + 1),
            sum("A" <= c <= "Z" for c in line) / (n_chars + 3),
            line.count("!") / (n_words + 1),
            2 * sum(c in "#*$%&|<>" for c in line) / (n_words + 1),
            sum(n > 0 and words[n] == words[n - 1] for n in positions) / (n_words + 1),
            sum(n in repeated_positions for n in positions) / n_words,
            line in seen_lines,
            0,
        ]
        emission_scores = np.minimum(features, 1) @ crf.emission
        next_paths = []
        for label in (0, 1):
            candidates = [
                (s + crf.transition[y, label], c)
                for y, (s, c) in enumerate(best_paths or [])
            ]
            score, content_chars = max(candidates, default=(0, 0))
            next_paths.append(
                (score + emission_scores[label], content_chars + n_chars * (label == 0))
            )
        best_paths, word_offset = next_paths, word_offset + n_words
        seen_lines.add(line)
    return max(best_paths)[1] / len("".join(words)) if lines else 0.0


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def score_label_sequences(
    crf: LinearChainCrf, features: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: sum(
            item @ crf.emission[:, label] for item, label in zip(features, labels)
        )
        + sum(crf.transition[pair] for pair in itertools.pairwise(labels))
        for labels in itertools.product(range(3), repeat=len(features))
    }


@pytest.mark.parametrize("query", [queries.line_quality])
def test_metrics_match_reference(result, corpus):
    expected = [
        (row["doc_id"], *compute_base_metrics(row["text"])) for row in read_rows(corpus)
    ]
    assert_same_rows(collect_sorted_tuples(result, *result.column_names[:7]), expected)
    for row in records(result):
        assert row["kept"] == (not row["base_failed"] and row["content_share"] >= 0.5)


def test_filter_decisions_agree_with_unseen_labels(spark, sample):
    is_good_by_id = {
        row["doc_id"]: row["quality"] == 1 for row in read_rows(sample, "labels")
    }
    base_passed_rows = [
        r for r in records(queries.line_quality(spark, sample)) if not r["base_failed"]
    ]
    confusion_matrix = Counter(
        (is_good_by_id.get(row["doc_id"]), row["kept"]) for row in base_passed_rows
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_exhaustive_search(seed):
    sample_normal = np.random.default_rng(seed).normal
    crf = LinearChainCrf(sample_normal(size=(4, 3)), sample_normal(size=(3, 3)))
    features = sample_normal(size=(9, 4))
    scores = [
        score_label_sequences(crf, sequence)
        for sequence in np.split(features, OFFSETS[1:-1])
    ]
    expected = [
        label
        for path_scores in scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert crf.decode(features, OFFSETS).tolist() == expected


def test_marginal_log_likelihood_gradient_matches_finite_differences():
    sample_normal = np.random.default_rng(0).normal
    weights = sample_normal(size=(7, 3))
    features = sample_normal(size=(9, 4))
    partial_labels = np.array(
        [2, 0, UNLABELLED, UNLABELLED, 1, 1, UNLABELLED, 2, UNLABELLED]
    )

    def log_likelihood(weights: np.ndarray) -> float:
        total = 0.0
        crf = LinearChainCrf(weights[:4], weights[4:])
        for start, stop in itertools.pairwise(OFFSETS):
            scores, labels = (
                score_label_sequences(crf, features[start:stop]),
                partial_labels[start:stop],
            )
            consistent_scores = [
                s
                for y, s in scores.items()
                if ((labels == y) | (labels == UNLABELLED)).all()
            ]
            total += np.logaddexp.reduce(consistent_scores) - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    steps = 1e-6 * np.eye(21).reshape(21, 7, 3)
    expected = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in steps
    ]
    actual = LinearChainCrf(weights[:4], weights[4:]).gradient(
        features, OFFSETS, partial_labels
    )
    assert actual.ravel() == pytest.approx(expected, abs=1e-5)


def test_labels_ambiguous_lines_by_context_and_filters_by_content_share(spark, rules):
    menu = "Home | News | Shop | Help | Jobs"
    links = "One > Two > Three > Four > Five"
    first, second = (prose(seed, 40).replace("\n", " ") for seed in (1, 2))
    text = "\n".join(
        [menu, "Contact", links, "", first, "Results", second, "All rights reserved."]
    )
    docs = with_clashing_columns(
        documents(spark, [text, f"{first}\n{junk(0, 200)}", None])
    )

    actual = records(
        rules.assess(docs).withColumn("clean", strip_boilerplate()).sort("doc_id")
    )
    assert actual[0]["boilerplate_lines"] == [0, 1, 2, 7]
    assert [row["clean"] for row in actual] == [
        f"\n{first}\nResults\n{second}",
        first,
        None,
    ]
    assert [row["kept"] for row in actual] == [True, False, False]
    assert records(rules.keep(docs)) == records(docs.where("doc_id = 0"))


def test_detects_recurring_notices_in_unseen_texts(spark, rules):
    texts, expected = zip(*map(page, range(1000, 1200)))
    actual = [
        lines
        for _, lines in collect_sorted_tuples(
            rules.assess(documents(spark, texts)), *BOILERPLATE_COLUMNS
        )
    ]
    n_errors = sum(
        len(set(lines) ^ set(expected_lines))
        for lines, expected_lines in zip(actual, expected)
    )
    assert n_errors <= 0.01 * sum(text.count("\n") + 1 for text in texts)


def test_flags_stock_wording_but_not_substring_matches_or_duplicate_pages(spark, rules):
    texts = [
        "The library keeps its old catalog in the basement near the stairs.",
        "The design update gave the old station a far brighter hall.",
        prose(500),
        prose(501),
        f"{prose(7)}\nThe views given here are those of the writer and not of the town council.",
    ]
    actual = [
        lines
        for _, lines in collect_sorted_tuples(
            rules.assess(documents(spark, texts)), *BOILERPLATE_COLUMNS
        )
    ]
    assert actual == [[], [], [], [], [texts[-1].count("\n")]]


def test_content_share_matches_reference(spark, rules):
    texts = [row["text"] for row in make_edge_case_documents()]
    rules_without_wording = replace(
        rules, wording=StockWording(pd.Index([], np.int64), np.empty(0))
    )
    actual = collect_sorted_tuples(
        rules_without_wording.assess(documents(spark, texts)), "doc_id", "content_share"
    )
    assert_same_rows(
        actual, enumerate(reference_content_ratio(rules.field, text) for text in texts)
    )
