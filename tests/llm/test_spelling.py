import itertools
import random
import re
from collections import Counter

import pandas as pd
import pytest

from kerbside.llm import queries
from kerbside.llm.spelling import group_spelling_variants
from kerbside.llm.tries import build_trie_nodes
from kerbside.session import GROUP_LIMIT_SETTING
from tests.llm.corpora import read_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_tuples


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[a-z\xC0-\xFF]+", (text or "").encode().lower().decode())


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected variants by trying every single-character edit of every word."""
    alphabet = set("".join(counts))
    corrections = {}
    neighbours = {}
    for word, n in counts.items():
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            a + c + b[skip:]
            for a, b in splits
            for c in ["", *alphabet]
            for skip in (0, 1)
        }
        neighbours[word] = (edits & counts.keys()) - {word}
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (w, c, find_root(w), counts[w], len(neighbours[w]), counts.get(c))
        for w, c in corrections.items()
    ]


def count_frequent_words(words: list[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


@pytest.mark.parametrize("query", [queries.spelling_variants])
def test_variants_match_brute_force_reference(result, corpus):
    words = [word for row in read_rows(corpus) for word in extract_words(row["text"])]
    assert_same_rows(
        collect_sorted_tuples(result), reference_variants(count_frequent_words(words))
    )


def test_handles_dense_vocabulary_with_repeated_chars_and_ties_across_split_trie_levels(
    spark, set_conf
):
    set_conf(GROUP_LIMIT_SETTING, 20)
    rng = random.Random(0)
    words = ("".join(rng.choices("aab>é😀", k=rng.randint(1, 6))) for _ in range(900))
    counts = {word: rng.choice([1, 4, 5, 25, 125, 625]) for word in words}
    variants_df = group_spelling_variants(
        spark.createDataFrame(pd.DataFrame(counts.items()), ["word", "n"])
    )
    assert_same_rows(collect_sorted_tuples(variants_df), reference_variants(counts))


def test_handles_variant_chains_long_words_and_edge_case_rows(spark):
    long_word = "ab" * 20_000
    rows = [("color", 1), ("colour", 2), ("colour", 3), ("colours", 25), ("colorus", 1)]
    rows += [
        (long_word, 1),
        (f"{long_word[:999]}x{long_word[999:]}", 5),
        (None, 9),
        ("", 9),
        ("colors", None),
    ]
    counts_df = with_clashing_columns(
        spark.createDataFrame(rows, "given string, n long")
    )
    variants_df = group_spelling_variants(
        counts_df.drop("word").withColumnRenamed("given", "word")
    )
    long_variant = rows[6][0]
    assert collect_sorted_tuples(variants_df) == [
        (long_word, long_variant, long_variant, 1, 1, 5),
        (long_variant, None, long_variant, 5, 1, None),
        ("color", "colour", "colours", 1, 1, 5),
        ("colorus", None, "colorus", 1, 0, None),
        ("colour", "colours", "colours", 5, 2, 25),
        ("colours", None, "colours", 25, 1, None),
    ]


def test_trie_nodes_map_one_to_one_to_prefixes(spark):
    paths = [
        "".join(chars)
        for size in (1, 3, 4)
        for chars in itertools.product("abé", repeat=size)
    ]
    paths_df = spark.createDataFrame(pd.DataFrame({"path": paths, "whole": paths}))
    actual = collect_sorted_tuples(build_trie_nodes(paths_df), "whole", "depth", "node")
    prefix_nodes = {(path[: depth + 1], node) for path, depth, node in actual}
    assert len(actual) == len("".join(paths))
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len(set(dict(prefix_nodes).values()))
        == 3 + 9 + 27 + 81
    )
