import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from kerbside.llm import queries, simhash
from kerbside.llm.components import find_connected_components
from kerbside.session import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from tests.llm.corpora import (
    documents,
    prose,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_pairs(fingerprints: set[int], radius: int) -> list[tuple[int, int]]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return sorted((a, b) for a, b in pairs if a < b)


def reference_groups(edges: list[tuple[int, int]]) -> dict[int, frozenset]:
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.mark.parametrize("query", [queries.near_duplicates])
def test_groups_match_all_pairs_comparison(result, corpus):
    doc_fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in read_rows(corpus)
    ]
    groups = reference_groups(reference_pairs({fp for _, fp in doc_fingerprints}, 2))

    def get_min_doc_id(fingerprint: int) -> int | None:
        group = groups.get(fingerprint, {fingerprint})
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in group and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@pytest.mark.parametrize(
    "lanes, radius, tile_size", [(1, 2, 8), (3, 3, 4096), (12, 2, 2)]
)
def test_finds_all_pairs_regardless_of_lane_count_and_tile_size(
    spark, lanes, radius, tile_size
):
    rng, fingerprints = random.Random(lanes), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]:
        for _ in range(60):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
            )
            fingerprints.add((value ^ flip_mask ^ 2**63) - 2**63)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    actual = collect_sorted_tuples(
        simhash.find_pairs_within_radius(df, radius, lanes, tile_size)
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == reference_pairs(
        fingerprints, radius
    )


def test_lane_count_grows_with_corpus_size():
    lane_counts = [
        simhash.choose_lane_count(10**power, radius=2) for power in (0, 4, 7, 10)
    ]
    assert (
        lane_counts == sorted(lane_counts)
        and lane_counts[0] == 1
        and lane_counts[-1] >= 10
    )


def test_connected_components_handle_path_and_star_graphs_across_blocks(
    spark, set_conf
):
    set_conf(GROUP_LIMIT_SETTING, 100)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 150)]
        + [(500, 501)]
    )
    nodes_by_component = defaultdict(set)
    components_df = find_connected_components(
        spark.createDataFrame(edges, ["left", "right"])
    )
    for node, component in collect_sorted_tuples(components_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        reference_groups(edges).values()
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    long_text = prose(3, 3000)
    variants = (f"{long_text} {prose(seed, 6)}" for seed in range(99))
    base_fingerprint = reference_fingerprint(long_text)
    near_duplicate = next(
        t
        for t in variants
        if (reference_fingerprint(t) ^ base_fingerprint).bit_count() in (1, 2)
    )
    expected = [
        (1, near_duplicate),
        (2, prose(1)),
        (2, prose(2)),
        (None, prose(4)),
        (3, None),
    ]
    duplicates = [
        (9, long_text),
        (None, long_text),
        (2, prose(1)),
        (None, prose(4)),
        (4, " "),
    ]
    docs = documents(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in duplicates + expected],
    )
    deduplicated_df = simhash.drop_near_duplicates(with_clashing_columns(docs))
    assert deduplicated_df.columns == with_clashing_columns(docs).columns
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )
