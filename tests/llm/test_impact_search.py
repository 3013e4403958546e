import numpy as np
import pytest
from pyspark.errors import PySparkException, PythonException

from kerbside.llm import queries
from kerbside.llm.impact_search import ImpactIndex, Shard, quantize_embeddings
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_tuples,
)


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )


def reference_top_k(
    vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int, excluded_id: int
) -> list:
    scored = [
        (n, s)
        for n, s in zip(ids.tolist(), (vectors @ query).tolist())
        if n != excluded_id
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize("query", [queries.best_matches])
def test_search_matches_brute_force_sql(result, corpus):
    assert_matches_definition(result, "best_matches", corpus)


def test_ranking_is_exact_across_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, size=(400, 5))
    index = ImpactIndex.build(table(spark, vectors), shard_components=100)
    expected = [
        (query_id, rank, *hit)
        for query_id in range(12)
        for rank, hit in enumerate(
            reference_top_k(vectors, np.arange(400), vectors[query_id], 7, query_id), 1
        )
    ]
    assert index.groups >= 20
    assert_same_rows(
        collect_sorted_tuples(
            index.search(table(spark, vectors[:12]), 7, block_queries=4)
        ),
        expected,
    )


@pytest.mark.parametrize("kind", ["dense", "sparse", "opposed", "heavy tails"])
def test_search_terminates_early_with_exact_results(spark, kind):
    rng = np.random.default_rng(1)
    normal = rng.normal(0, 300, size=(16_000, 12))
    vectors = {
        "dense": normal,
        "sparse": normal * (rng.random(normal.shape) < 0.2),
        "opposed": -np.abs(normal),
        "heavy tails": normal**3 / 1e4,
    }[kind].astype(np.int64)
    shard = Shard(
        ImpactIndex.build(table(spark, vectors)).shards.toArrow().to_batches(1)[0]
    )
    for query in np.abs(rng.normal(0, 300, size=(30, 12))).astype(np.int64):
        actual = list(zip(*shard.top(query, 5, excluded_id=shard.ids[0])))
        assert actual == reference_top_k(
            shard.vectors, shard.ids, query, 5, shard.ids[0]
        )
    assert shard.postings_read < 0.8 * 30 * np.count_nonzero(shard.vectors)


def test_raises_when_scores_overflow_int64(spark):
    vectors = table(spark, np.full((3, 4), 2**40))
    with pytest.raises(PythonException, match="64 bits"):
        ImpactIndex.build(vectors).search(vectors).collect()


def test_short_vectors_are_not_padded_to_the_longest(spark):
    padded = np.zeros((300, 5000), np.int64)
    padded[:, :4] = np.random.default_rng(2).integers(-9, 10, size=(300, 4))
    padded[0] = 7
    rows = [(0, padded[0].tolist()), *enumerate(padded[1:, :4].tolist(), 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    index = ImpactIndex.build(vectors)
    input_size = sum(len(vector) for _, vector in rows)
    assert (
        sum(
            len(values)
            for (values,) in collect_sorted_tuples(index.shards.select("components"))
        )
        <= 2 * input_size
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(3)
        for rank, hit in enumerate(
            reference_top_k(padded, np.arange(300), padded[query_id], 10, query_id), 1
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(index.search(vectors.filter("vec_id < 3"))), expected
    )


def test_excludes_rows_with_nulls_from_candidates_and_queries(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (None, [9, 9]), (3, None), (4, [9, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert collect_sorted_tuples(ImpactIndex.build(vectors).search(vectors)) == [
        (1, 1, 2, 11),
        (2, 1, 1, 11),
    ]


def test_allows_large_components_when_top_k_scores_fit_int64(spark):
    raw_vectors = np.random.default_rng(3).normal(0, 0.1, size=(300, 64))
    raw_vectors[7, 5] = 2e12
    # Vector 8's large components cancel for every query; vector 9 scores below the int64 minimum.
    raw_vectors[:3, 1:3], raw_vectors[8, 1:3], raw_vectors[9, 1] = (
        0.5,
        (4e15, -4e15),
        -4e15,
    )
    embeddings = spark.createDataFrame(
        enumerate(raw_vectors.tolist()), ["vec_id", "embedding"]
    )
    vectors = quantize_embeddings(embeddings)
    exact = np.floor(1024 * raw_vectors).astype(np.int64).astype(object)
    expected = [
        (query_id, rank, *hit)
        for query_id in range(3)
        for rank, hit in enumerate(
            reference_top_k(exact, np.arange(300), exact[query_id], 10, query_id), 1
        )
    ]
    index = ImpactIndex.build(vectors)
    query_vectors = vectors.filter("vec_id < 3")
    assert collect_sorted_tuples(index.search(query_vectors)) == expected
    with pytest.raises(PySparkException, match="64 bits"):
        index.search(query_vectors, k=299).collect()


def test_global_score_threshold_prunes_postings_without_losing_matches(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 300, size=(16_000, 12)).astype(np.int64)
    batch = (
        ImpactIndex.build(table(spark, vectors), 6000)
        .shards.limit(1)
        .toArrow()
        .to_batches()[0]
    )
    baseline, pruned = Shard(batch), Shard(batch)
    for query in rng.normal(0, 300, size=(40, 12)).astype(np.int64):
        cutoff = reference_top_k(vectors, np.arange(16_000), query, 10, -1)[-1][1]
        hits = list(zip(*baseline.top(query, 10, -1)))
        assert list(zip(*pruned.top(query, 10, -1, cutoff))) == [
            h for h in hits if h[1] >= cutoff
        ]
    assert pruned.postings_read < 0.8 * baseline.postings_read
