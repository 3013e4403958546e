import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import jaccard, queries
from kerbside.llm.minhash import MinMaxHash, MinHashGrouper
from kerbside.llm.shingles import Shingles
from tests.llm.corpora import (
    documents,
    prose,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_groups(rows: list[dict], width: int) -> list[tuple]:
    """Compute the expected groups from all-pairs Jaccard similarity of the shingle sets."""
    shingle_sets = [shingle_set(row["text"], width) for row in rows]
    components = {shingles: {shingles} for shingles in shingle_sets if shingles}
    for a, b in itertools.combinations(sorted(components, key=len), 2):
        if 100 * len(a) >= 80 * len(b) and components[a] is not components[b]:
            if 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    doc_ids = defaultdict(list)
    for row, shingles in zip(rows, shingle_sets):
        if shingles and row["doc_id"] is not None:
            doc_ids[id(components[shingles])].append(row["doc_id"])
    expected = []
    for row, shingles in zip(rows, shingle_sets):
        min_id = (
            min(doc_ids[id(components[shingles])], default=None)
            if shingles
            else row["doc_id"]
        )
        expected.append((row["doc_id"], len(shingles), min_id, row["doc_id"] == min_id))
    return expected


def make_documents(texts: list[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_word_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_edited_text(rng: random.Random, length: int, num_edits: int) -> str:
    words = make_word_sequence("w", 0, length).split()
    for pos in rng.sample(range(length), num_edits):
        words[pos] = f"x{rng.random()}"
    return " ".join(words)


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of text copies shuffled to tiles in each pass."""
    counts = []
    original_with_texts = jaccard._with_texts

    def spy_with_texts(tiles, texts):
        counts.append(tiles.count())
        return original_with_texts(tiles, texts)

    monkeypatch.setattr(jaccard, "_with_texts", spy_with_texts)
    return counts


@pytest.mark.parametrize("query", [queries.similar_documents])
def test_groups_match_all_pairs_reference(result, corpus):
    assert_same_rows(
        collect_sorted_tuples(result), reference_groups(read_rows(corpus), 2)
    )


def test_deduplicates_transitively_with_inclusive_threshold(spark):
    at_threshold = [
        make_word_sequence(f"p{n}_", 0, stop) for n in range(100) for stop in (12, 14)
    ]
    below_threshold = [make_word_sequence("q", 0, 83), make_word_sequence("q", 0, 103)]
    chain = [make_word_sequence("c", start, start + 50) for start in range(0, 100, 5)]
    rows = make_documents(
        [*at_threshold, *below_threshold, *chain, "A b", "a  B", "b a", None, " ", " "]
    )
    rows += [rows[0], {"doc_id": None, "text": "a b"}]
    docs = with_clashing_columns(documents(spark, rows))
    expected = reference_groups(rows, 5)
    retained_ids = sorted(
        {doc_id for doc_id, *_, is_retained in expected if is_retained}
    )
    assert len(retained_ids) == 100 + 2 + 1 + 2 + 3
    input_rows = records(docs)
    assert records(MinHashGrouper().keep(docs).sort("doc_id")) == [
        input_rows[n] for n in retained_ids
    ]


def test_buckets_spanning_many_tiles_lose_no_matches(spark, shipped):
    rng = random.Random(0)
    # The unedited text is absent, so variants only match when their edits happen to coincide.
    variants = [make_edited_text(rng, 60, 2) for _ in range(150)]
    boilerplate = [
        f"{make_word_sequence('p', 0, 60)} {make_word_sequence(f'o{n}_', 0, 4 + n % 20)}"
        for n in range(100)
    ]
    rows = make_documents(
        [*variants, *boilerplate, *(f"{text} more" for text in boilerplate[::7])]
    )
    groups = MinHashGrouper(2, tile_shingles=600).groups(documents(spark, rows))
    assert_same_rows(collect_sorted_tuples(groups), reference_groups(rows, 2))
    assert len(shipped) == 2 and shipped[1] > 0


def test_shuffle_volume_is_bounded_for_near_duplicates_and_boilerplate(spark, shipped):
    rng = random.Random(1)
    near_duplicates = [make_edited_text(rng, 80, 1) for _ in range(1500)]
    boilerplate = [
        f"{make_word_sequence('p', 0, 60)} {make_word_sequence(f'o{n}_', 0, 10 + n % 20)}"
        for n in range(1500)
    ]
    groups = MinHashGrouper(2, tile_shingles=2000).groups(
        documents(spark, near_duplicates + boilerplate)
    )
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == [
        (n, n * (n >= 1500)) for n in range(3000)
    ]
    # A large bucket is partitioned in two ways, so no cross-tile comparisons remain.
    assert shipped[0] < 2.5 * 3000 and not any(shipped[1:])


def test_min_max_hash_estimates_jaccard_without_bias_and_with_lower_variance():
    # Each pair of texts shares 2 of its 4 distinct words, for a Jaccard similarity of 0.5.
    texts = [
        make_word_sequence(f"w{n}_", start, start + 3)
        for n in range(2000)
        for start in (0, 1)
    ]
    signatures = MinMaxHash(bands=8).signatures(Shingles(pa.array(texts), 1))
    minima, maxima = np.split(signatures, 2, axis=1)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert (minima < maxima).all()
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 64


def test_shingle_hashes_are_independent_of_batch():
    single = Shingles(pa.array([prose(0)]), 3)
    batched = Shingles(pa.array([None, prose(1), prose(0).replace(" ", "\t "), ""]), 3)
    assert sorted(single.hashes) == sorted(batched.hashes[batched.offsets[2] :])
