"""Group similar texts that share a bucket, verifying Jaccard similarity on full shingle sets.

Buckets can be heavily skewed: near-duplicates or texts with a common passage may put a third of the
corpus in one bucket. A bucket's pairs are therefore never enumerated, yet no bucket is capped. The
search covers only edges that could still merge two connected components:

1. Overlapping buckets are merged into candidate clusters (the ``crowd`` column), so each text is
   shuffled about once instead of once per bucket. A cluster that fits in one tile, a comparison
   block of bounded size, is fully resolved there. A larger cluster is partitioned into tiles in
   two ways, one of which replicates the cluster's most central text to every tile.
2. Large clusters that still span several components are re-bucketed by their rarest shingles. This
   is the prefix filter of Xiao, Wang, Lin and Yu (2008), which has no false negatives. In the
   resulting smaller clusters, tiles outside the largest component are compared with all others.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.batches import to_list_array
from kerbside.llm.components import find_connected_components, min_component_labels
from kerbside.llm.frames import build_lookup_table
from kerbside.llm.shingles import Shingles
from kerbside.llm.texts import iter_text_chunks
from kerbside.operators.partitioning import get_shuffle_partitions
from kerbside.sources.scratch import materialize

TILE_SHINGLES = 1 << 18

# Bounds on the target number of texts per tile, regardless of text length.
_FEWEST_TEXTS, _MOST_TEXTS = 4, 512


class JaccardGroups:
    """Groups texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Args:
        texts: One row per ``node``, with its ``text``.
        tile_shingles: The tile size in shingles. Affects cost, but never the result for a bucket.
    """

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        min_percent: int,
        tile_shingles: int = TILE_SHINGLES,
    ) -> None:
        self._texts = texts
        self._width = width
        self._percent = min_percent
        self._tile_shingles = tile_shingles

    def labels(self, buckets: DataFrame) -> DataFrame:
        """Return each connected ``node`` and its ``component``. No edge within a bucket is missed.

        ``buckets`` has one row per ``bucket`` and ``node``, with the ``size`` of the node's
        shingle set. It is scanned twice.
        """
        clusters = _merge_buckets(buckets, F.count("*") > 1)
        members = build_lookup_table(clusters.select("node"))
        texts = materialize(self._texts.join(members, "node", "left_semi"))
        link_tiles = partial(_link_tiles, width=self._width, min_percent=self._percent)

        def find_edges(tiles: DataFrame) -> DataFrame:
            return _with_texts(tiles, texts).mapInArrow(
                link_tiles, "left long, right long"
            )

        anchor = F.max(F.struct("buckets", "node"))["node"].alias("anchor")
        stats = clusters.groupBy("crowd").agg(
            self._tiles_for(self._room()).alias("parts"), anchor
        )
        layout = clusters.join(
            build_lookup_table(stats.filter(F.col("parts") > 1)), "crowd", "left"
        )
        labels = build_lookup_table(
            find_connected_components(find_edges(_assign_overlapping_tiles(layout)))
        )

        oversized = _join_component_labels(layout.filter(F.col("parts") > 1), labels)
        unresolved = build_lookup_table(
            oversized.groupBy("crowd")
            .agg(_spans_multiple_components())
            .filter("divided")
        )
        if unresolved.isEmpty():
            return labels
        pending = oversized.join(unresolved, "crowd").select(
            "crowd", "node", "size", "component"
        )
        clusters = _merge_buckets(
            self._prefixes(texts.join(build_lookup_table(pending), "node")),
            _spans_multiple_components(),
        )
        new_edges = find_edges(
            self._tile_pairs(_join_component_labels(clusters, labels))
        )
        return build_lookup_table(find_connected_components(new_edges.union(labels)))

    def _room(self) -> Column:
        """Sum the members' shingle counts, clamping each to bound the number of texts per tile."""
        min_size, max_size = (
            F.lit(self._tile_shingles // n) for n in (_MOST_TEXTS, _FEWEST_TEXTS)
        )
        return F.sum(F.least(F.greatest("size", min_size), max_size))

    def _tiles_for(self, num_shingles: Column) -> Column:
        return F.ceil(num_shingles / self._tile_shingles)

    def _prefixes(self, members: DataFrame) -> DataFrame:
        """Re-bucket each cluster so that similar members of different components share a bucket.

        Consider the rarest shingle two texts have in common. Their overlap is at most either text's
        ``rest``, the count of that shingle and its more frequent ones. A text is therefore indexed
        only under shingles whose ``rest`` could meet the similarity threshold, at least against
        the smallest text containing that shingle.
        """
        percent = self._percent
        size = F.col("size")
        max_overlap = F.col("rest")
        hashes = F.arrow_udf(_make_shingle_hasher(self._width), "array<long>")("text")
        postings = members.select(
            "crowd", "node", "size", "component", F.explode(hashes).alias("of")
        )
        postings = materialize(
            postings.withColumn("bucket", F.xxhash64("crowd", "of")).drop("of")
        )
        bucket_stats = postings.groupBy("bucket").agg(
            F.count("*").alias("holders"),
            F.min(size).alias("smallest"),
            _spans_multiple_components(),
        )
        frequency_window = Window.partitionBy("crowd", "node").orderBy(
            F.desc("holders"), "bucket"
        )
        return materialize(
            postings.join(build_lookup_table(bucket_stats.filter("divided")), "bucket")
            .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
            .filter(100 * max_overlap >= percent * size)
            .filter(
                (100 + percent) * max_overlap >= percent * (size + F.col("smallest"))
            )
            .select("bucket", "node", "size", "component")
        )

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign a ``tile`` to each pair of a cluster's partitions that needs comparing.

        Members outside the largest component get negative partition ids and are paired with every
        partition. Partitions of the largest component are paired only with the negative ones.
        """
        components = members.groupBy("crowd", "component").agg(
            self._room().alias("room")
        )
        layouts = components.groupBy("crowd").agg(
            F.max(F.struct("room", "component"))["component"].alias("largest"),
            self._tiles_for(F.max("room")).alias("inner"),
            self._tiles_for(F.sum("room") - F.max("room")).alias("outer"),
        )
        is_outer = F.col("component") != F.col("largest")
        partition_id = F.when(is_outer, -1 - _salted_partition_id("outer")).otherwise(
            _salted_partition_id("inner")
        )
        max_other_id = F.when(is_outer, F.col("inner") - 1).otherwise(-1)
        other_id = F.explode(F.sequence(-F.col("outer"), max_other_id))
        paired = members.join(build_lookup_table(layouts), "crowd").withColumn(
            "other", other_id
        )
        tile = F.struct(
            "crowd", F.least(partition_id, "other"), F.greatest(partition_id, "other")
        )
        return paired.select(tile.alias("tile"), "node")


def _merge_buckets(buckets: DataFrame, condition: Column) -> DataFrame:
    """Merge overlapping buckets into clusters, returning one row per ``crowd`` and ``node``.

    The ``buckets`` column counts the cluster's buckets that contain the node. Each bucket that
    satisfies the aggregate ``condition`` is assigned to the largest bucket containing any of its
    members. This is a single step, not a transitive closure, so chance collisions cannot chain the
    whole corpus into one cluster.
    """
    sizes = buckets.groupBy("bucket").agg(
        F.count("*").alias("members"), condition.alias("wanted")
    )
    largest = (
        F.max(F.struct("members", "bucket"))
        .over(Window.partitionBy("node"))
        .alias("home")
    )
    eligible = buckets.join(build_lookup_table(sizes.filter("wanted")), "bucket")
    assignments = materialize(eligible.select("bucket", "node", "size", largest))
    clusters = build_lookup_table(
        assignments.groupBy("bucket").agg(F.max("home")["bucket"].alias("crowd"))
    )
    members = assignments.join(clusters, "bucket").groupBy("crowd", "node", "size")
    return materialize(members.agg(F.count("*").alias("buckets")))


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Return a row per member and ``tile``. Only large clusters have ``parts`` and ``anchor``."""
    num_partitions = F.col("parts")
    partition_ids = (
        F.when(
            F.col("node") == F.col("anchor"), F.sequence(F.lit(0), num_partitions - 1)
        )
        .when(
            num_partitions > 1,
            F.array(
                _salted_partition_id("parts"),
                num_partitions + _salted_partition_id("parts", salt=1),
            ),
        )
        .otherwise(F.array(F.lit(0)))
    )
    assignments = members.withColumn("part", F.explode(partition_ids))
    return assignments.select(F.struct("crowd", "part").alias("tile"), "node")


def _salted_partition_id(parts: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("crowd", "node", F.lit(salt)), F.col(parts))


def _join_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    component = F.coalesce("component", "node")
    return members.join(labels, "node", "left").withColumn("component", component)


def _spans_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("divided")


def _with_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    # Tiles are compute-heavy for their size in bytes, so their partitions must not be coalesced.
    partitioned = texts.join(build_lookup_table(tiles), "node").repartition(
        get_shuffle_partitions(tiles), "tile"
    )
    members = F.collect_list(F.struct("node", "text")).alias("members")
    return partitioned.groupBy("tile").agg(members).select("members")


def _make_shingle_hasher(width: int) -> Callable[[pa.Array], pa.Array]:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (Shingles(chunk, width) for chunk in iter_text_chunks(texts))
        return pa.concat_arrays(
            [to_list_array(s.hashes.view(np.int64), s.offsets) for s in shingle_sets]
        )

    return hash_shingles


def _link_tiles(
    batches: Iterator[pa.RecordBatch], width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield a minimal set of edges that preserves each tile's connected components."""
    for batch in batches:
        batch_edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            nodes, texts = tile.values.flatten()
            pairs = Shingles(texts, width).similar_pairs(min_percent)
            edges = nodes.to_numpy()[
                [np.arange(len(nodes)), min_component_labels(len(nodes), *pairs)],
            ]
            batch_edges.append(edges[:, edges[0] != edges[1]])
        yield pa.record_batch(list(np.hstack(batch_edges)), names=["left", "right"])
