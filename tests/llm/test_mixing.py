import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from kerbside.llm import queries
from kerbside.llm.mixing import SourceMixer
from tests.llm.corpora import documents, read_rows, with_clashing_columns, split_words
from tests.support import assert_same_rows, records, collect_sorted_tuples


def redistribute_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while weights:
        unit_share = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, w in weights.items()
            if unit_share * w > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(unit_share * weights.pop(source), 3 * sizes[source])
    return targets


@pytest.mark.parametrize("query", [queries.source_mix])
def test_each_source_is_within_tolerance_of_capped_target(result, corpus):
    docs = [
        (r["doc_id"], r["source"], len(split_words(r["text"])))
        for r in read_rows(corpus)
    ]
    sizes = Counter()
    sampled = Counter()
    max_doc_size = Counter()
    for _, source, size in docs:
        sizes[source] += size
        max_doc_size[source] = max(max_doc_size[source], size)
    targets = redistribute_targets(sizes)

    expected = [(*row, sizes[row[1]], float(targets[row[1]])) for row in docs]
    assert_same_rows(
        collect_sorted_tuples(
            result, "doc_id", "source", "size", "source_size", "target"
        ),
        expected,
    )
    for row in records(result):
        assert row["taken"] in {row["size"] * copies for copies in range(4)}
        sampled[row["source"]] += row["taken"]
    tolerance = max(max_doc_size.values(), default=0)
    assert sizes.total() - tolerance <= sampled.total() <= sizes.total()
    for source, target in targets.items():
        assert target - max_doc_size[source] <= sampled[source] <= target + tolerance


def draw(epoch: int, doc_id: int | None, size: int) -> int:
    """Return the signed XXH64 hash chained over seed 0, the epoch, the document id and the size."""
    state = 42
    for value, width in ((0, 4), (epoch, 4), (doc_id, 8), (size, 8)):
        if value is not None:
            state = xxhash.xxh64_intdigest(
                value.to_bytes(width, "little", signed=True), state
            )
    return state - (state >> 63 << 64)


@pytest.mark.parametrize("query", [queries.source_mix])
def test_sampled_word_counts_match_reference_fair_queue(result, corpus):
    docs = [
        (r["doc_id"], r["source"], len(split_words(r["text"])))
        for r in read_rows(corpus)
    ]
    sizes, schedule = Counter(), []
    for _, source, size in docs:
        sizes[source] += size
    for source, target in redistribute_targets(sizes).items():
        source_docs = [
            (n, doc_id, size) for n, (doc_id, s, size) in enumerate(docs) if s == source
        ]
        queue = sorted(
            (e, draw(e, i, size), n, size)
            for n, i, size in source_docs
            for e in range(3)
        )
        running_size = 0
        for pos, (*_, n, size) in enumerate(queue if target else []):
            running_size += size
            schedule.append(
                (running_size / target, source is not None, source, pos, n, size)
            )

    sampled, budget = [0] * len(docs), sizes.total()
    for *_, n, size in sorted(schedule):
        if (budget := budget - size) < 0:
            break
        sampled[n] += size
    expected = [(doc[0], doc[2], word_count) for doc, word_count in zip(docs, sampled)]
    assert_same_rows(collect_sorted_tuples(result, "doc_id", "size", "taken"), expected)


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["hot"] * 600 + ["warm"] * 100 + [None] * 100 + ["unwanted"] * 20
    rows = [
        {"doc_id": n, "source": s, "text": "w " * (1 + n % 9)}
        for n, s in enumerate(sources)
    ]
    weights = spark.createDataFrame(
        [("hot", 1), ("warm", 2), (None, 1)], ["source", "weight"]
    )
    return with_clashing_columns(documents(spark, rows)), weights


def test_every_mix_prefix_maintains_target_proportions(lopsided):
    docs, weights = lopsided
    mixer = SourceMixer(docs, weights, budget=2000)
    ordered_rows = records(mixer.in_order())
    word_counts = Counter()
    for row in ordered_rows:
        assert row["mix_offset"] == word_counts.total()
        word_counts[row["source"]] += len(split_words(row["text"]))
        assert abs(word_counts["warm"] - word_counts.total() / 2) <= 9
    assert 2000 - 9 < word_counts.total() <= 2000 and not word_counts["unwanted"]
    assert mixer.documents().columns == docs.columns
    assert collect_sorted_tuples(mixer.documents(), "doc_id") == sorted(
        (row["doc_id"],) for row in ordered_rows
    )


def test_mix_depends_on_seed_but_not_partitioning(lopsided):
    docs, weights = lopsided

    def get_copy_counts(df, seed):
        return collect_sorted_tuples(
            SourceMixer(df, weights, seed=seed).decisions(), "doc_id", "copies"
        )

    repartitioned = docs.repartition(3).sortWithinPartitions(F.desc("doc_id"))
    assert (
        get_copy_counts(repartitioned, 0)
        == get_copy_counts(docs, 0)
        != get_copy_counts(docs, 1)
    )


def test_duplicate_and_invalid_weights_do_not_duplicate_rows_or_consume_budget(
    lopsided,
):
    docs, _ = lopsided
    rows = [("hot", 1.0), ("hot", 3.0), ("hot", 3.0), (None, 1.0), (None, None)]
    rows += [("warm", math.nan), ("unwanted", math.inf), ("absent", 5.0)]
    weights = docs.sparkSession.createDataFrame(rows, "source string, weight double")
    actual = Counter(
        collect_sorted_tuples(
            SourceMixer(docs, weights, budget=400).decisions(), "source", "target"
        )
    )
    assert actual == {
        ("hot", 300): 600,
        (None, 100): 100,
        ("warm", 0): 100,
        ("unwanted", 0): 20,
    }
