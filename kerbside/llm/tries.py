"""Assign trie node ids to a table of strings without building the trie on a single machine.

In sorted order, a string's longest common prefix with any earlier string is the one it shares with
its predecessor. Each character after that prefix creates a new node, whose id is the character's
offset in the sorted table. A shared node is the most recent one created at its depth. The ids are
therefore exact rather than hashed, and the cost is linear in the number of characters regardless
of string length.

The first three characters, the *stem*, are packed into one integer. This gives the top-level node
ids directly and partitions the rest of the trie into subtrees that are numbered independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.prefix_sums import with_prefix_sums
from kerbside.operators.ordering import Ordering
from kerbside.sources.scratch import materialize

_STEM_LETTERS, _LETTER_BITS = 3, 21
_LEVEL_ORDERING = Ordering(keys=["stem", "depth"], order=["offset"])


def build_trie_nodes(paths_df: DataFrame) -> DataFrame:
    """Explode each ``path`` into one row per character, keeping all other columns.

    Each row has the character's zero-based ``depth``, its code point (``letter``) and its trie
    ``node``. Two rows share a node if and only if their paths match up to that depth. Paths must
    be distinct and non-empty. The input is read more than once.
    """
    passthrough_cols = paths_df.drop("path").columns
    length = F.length("path").cast("long")
    offsets_df = materialize(with_prefix_sums(paths_df, F.col("path"), start=length))
    previous_df = offsets_df.select(
        (F.col("start") + length).alias("start"), F.col("path").alias("before")
    )
    chars = F.split("path", "")
    char_matches = F.zip_with(
        chars, F.split("before", ""), lambda char, prev_char: char.eqNullSafe(prev_char)
    )
    common_prefix_length = F.coalesce(
        F.array_position(char_matches, False) - 1, F.lit(0)
    )
    stem = F.lit(0).cast("long")
    depth = F.col("depth")
    for position in range(1, _STEM_LETTERS + 1):
        stem = (
            F.shiftleft(stem, _LETTER_BITS)
            + F.ascii(F.substring("path", position, 1))
            + 1
        )
    prefixes_df = offsets_df.join(previous_df, "start", "left").withColumns(
        {"shared": common_prefix_length, "stem": stem}
    )
    chars_df = materialize(
        prefixes_df.select("*", F.posexplode(chars).alias("depth", "letter")).select(
            *passthrough_cols,
            "stem",
            "depth",
            F.ascii("letter").alias("letter"),
            (F.col("start") + depth).alias("offset"),
            (depth >= F.col("shared")).alias("opens"),
        )
    )

    unused_bits = _LETTER_BITS * (_STEM_LETTERS - 1 - depth)
    stem_nodes_df = chars_df.filter(depth < _STEM_LETTERS)
    stem_nodes_df = stem_nodes_df.withColumn(
        "node", -F.call_function("shiftright", "stem", unused_bits)
    )
    subtree_nodes_df = _LEVEL_ORDERING.prepare(chars_df.filter(depth >= _STEM_LETTERS))
    subtree_nodes_df = _LEVEL_ORDERING.with_latest_mark(
        subtree_nodes_df, "node", F.col("opens")
    )
    output_cols = [*passthrough_cols, "depth", "letter", "node"]
    return stem_nodes_df.select(*output_cols).union(
        subtree_nodes_df.select(*output_cols)
    )
