"""Map rare spelling variants to a frequent word at edit distance 1.

Splitting a word at any position gives a pair of node ids: its prefix in a trie of all words, and
its suffix in a trie of all reversed words. Skipping a letter at the split gives the pair for that
deletion. Words that differ by a substitution share the pair where both skip that letter. Skipping
an inserted letter gives the same pair as a plain split of the shorter word. Using the pair as a
join key therefore finds exactly the neighbours, without comparing strings. Aggregating by key
first limits the join to one row per split instead of one per pair of neighbours.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.prefix_sums import with_prefix_sums
from kerbside.llm.tries import build_trie_nodes
from kerbside.operators.chains import find_chain_roots
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize

# ASCII letters and the upper range of Latin-1.
LETTER = r"[A-Za-z\xC0-\xFF]"

# Shorter words give too many false positives: distinct words that are one edit apart.
MIN_LENGTH = 6

_PAIR_KEYS = ["prefix", "suffix"]


def occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` letters in ``text``.

    Only A-Z are lower-cased. Null or empty text yields no words, and duplicate rows are not
    deduplicated. Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}"), 0)
    raw_word = F.col("run")
    # translate is slow, and most words are already lowercase.
    translated = F.translate(raw_word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(raw_word.rlike("[A-Z]"), translated).otherwise(raw_word)
    words_df = docs.select("doc_id", F.explode(matches).alias("run"))
    return words_df.select("doc_id", lowercased.alias("word"))


def count_words(
    words_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` from ``occurrences`` that meets both thresholds, with its count ``n``.

    Each task pre-aggregates its own words, so a very frequent word does not become a hot key.
    """
    word_count = F.count(F.when(F.length("word") >= min_length, True)).alias("n")
    return (
        words_df.groupBy("word").agg(word_count).filter(F.col("n") >= max(min_count, 1))
    )


def group_spelling_variants(counts_df: DataFrame, min_ratio: float = 5) -> DataFrame:
    """Return each ``word`` and count ``n`` with its ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is the neighbour count. ``form`` is the most frequent neighbour, with ties broken by
    code point order, provided its count ``form_n`` is at least ``min_ratio`` times the word's own;
    otherwise both are null. ``root`` is the end of the ``form`` chain, or the word itself.

    Rows with a null or empty word or without a positive count are dropped, and counts of duplicate
    words are summed. Words may be of any length and script. Other columns are ignored, and empty
    input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or words could be each other's forms"
        )
    valid_df = counts_df.filter((F.col("word") != "") & (F.col("n") > 0))
    totals_df = materialize(valid_df.groupBy("word").agg(F.sum("n").alias("n")))
    # Rank by descending frequency, so the minimum rank identifies the best candidate.
    sort_key = F.struct((-F.col("n")).alias("rarity"), "word")
    ranked_df = materialize(with_prefix_sums(totals_df, sort_key, rank=F.lit(1)))

    forms_df = ranked_df.select("rank", "word", "n").toDF("best", "form", "form_n")
    join_condition = (F.col("best") == F.col("nearest")) & (
        F.col("form_n") >= min_ratio * F.col("n")
    )
    neighbours_df = ranked_df.join(
        _find_neighbours(_build_node_pairs(ranked_df)), "rank", "left"
    )
    variants_df = materialize(look_up(neighbours_df, forms_df, join_condition, "left"))
    roots_df = find_chain_roots(
        variants_df.select("word", "form").toDF("node", "parent")
    )
    return variants_df.join(roots_df, F.col("word") == F.col("node")).select(
        "word", "form", "root", "n", F.zeroifnull("n_near").alias("n_near"), "form_n"
    )


def _build_node_pairs(ranked_df: DataFrame) -> DataFrame:
    """Return the ``prefix`` and ``suffix`` nodes at each split of a word and around each letter.

    The latter are flagged by ``skips``. Deleting any letter in a run of identical letters gives the
    same word, so only the one flagged ``first`` should count as an insertion.
    """
    # A leading sentinel separates the two tries and acts as the node of the empty prefix or suffix.
    paths = F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word"))
    )
    lengths_df = ranked_df.withColumn("length", F.length("word"))
    nodes_df = build_trie_nodes(
        lengths_df.select("rank", "length", F.posexplode(paths).alias("side", "path"))
    )

    is_forward = F.col("side") == 0
    depth = F.col("depth")
    split_position = (
        F.when(is_forward, depth).otherwise(F.col("length") - depth).alias("cut")
    )
    next_suffix = F.lead("suffix").over(Window.partitionBy("rank").orderBy("cut"))
    splits_df = (
        nodes_df.repartition("rank")
        .groupBy("rank", split_position)
        .agg(
            F.max(F.when(is_forward, F.col("node"))).alias("prefix"),
            F.max(F.when(~is_forward, F.col("node"))).alias("suffix"),
            (F.min("letter") < F.max("letter")).alias("unequal"),
        )
        .withColumn("beyond", next_suffix)
    )
    suffixes = F.posexplode(F.array("suffix", "beyond")).alias("skipped", "suffix")
    is_run_start = (F.col("unequal") | (F.col("cut") == 0)).alias("first")
    pairs_df = splits_df.select("rank", is_run_start, "prefix", suffixes).filter(
        F.col("suffix").isNotNull()
    )
    return materialize(
        pairs_df.select(
            "rank", *_PAIR_KEYS, (F.col("skipped") > 0).alias("skips"), "first"
        )
    )


def _find_neighbours(pairs_df: DataFrame) -> DataFrame:
    """For each word with neighbours, return their count ``n_near`` and minimum rank ``nearest``.

    If a word outranks all its neighbours, ``nearest`` may be its own rank.
    """
    rank = F.col("rank")
    skips_letter = F.col("skips")
    is_run_start = F.col("first")
    pair_stats_df = pairs_df.groupBy(*_PAIR_KEYS).agg(
        F.count_if(skips_letter).alias("skipping"),
        F.count_if(skips_letter & is_run_start).alias("longer"),
        F.count_if(~skips_letter).alias("shorter"),
        F.min(rank).alias("least"),
    )
    substitutions_and_deletions = (
        F.col("skipping") - 1 + F.when(is_run_start, F.col("shorter")).otherwise(0)
    )
    neighbour_count = F.when(skips_letter, substitutions_and_deletions).otherwise(
        F.col("longer")
    )
    return (
        pairs_df.join(
            pair_stats_df.filter(F.col("skipping") + F.col("shorter") > 1), _PAIR_KEYS
        )
        .groupBy(rank)
        .agg(F.sum(neighbour_count).alias("n_near"), F.min("least").alias("nearest"))
    )
