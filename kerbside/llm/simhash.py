"""Near-duplicate detection using SimHash and an exact, tiled Hamming distance search.

Distinct fingerprints are bucketed into tiles by population count (popcount). Flipping a bit changes
the popcount by one, so two tiles are compared, using XOR and bit counts, only if their popcounts
are within the radius. Large corpora use a tighter bound: the 64 bits are split into lanes, a tile
has one popcount per lane, and the absolute differences must sum to at most the radius. More lanes
prune more tile pairs without missing a match, so the lane count affects only the cost. It grows
with the corpus, which keeps the work per fingerprint nearly constant.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import prepare_for_python, from_list_array
from kerbside.llm.components import find_connected_components
from kerbside.llm.frames import (
    build_lookup_table,
    materialize_with_row_ids,
    text_bytes,
    restore_columns,
)
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize, materialize_and_measure

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
TILE_SIZE = 4096

_CHUNK_SHINGLES = 1 << 15
_CHUNK_COMPARISONS = 1 << 16
# Lanes are added as long as a typical tile stays within these size and neighbour limits.
_MIN_TILE_SIZE = 256
_MAX_NEIGHBOURS = 1000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full ``text`` as a signed 64-bit integer.

    A-Z are lower-cased and words are split on ASCII whitespace. Each shingle of ``shingle_words``
    words, including duplicates, is joined by spaces and hashed with XXH64; a shorter text is a
    single shingle. A bit is set if over half of the hashes have it. Null or blank text gives 0.
    Long texts are not truncated and need about ten times their size in worker memory.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = b"".join(_simhash(text, shingle_words) for text in texts.to_pylist())
        return pa.array(np.frombuffer(digests, "<i8"))

    return F.arrow_udf(compute_fingerprints, "long")(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts share
    fingerprint 0 and are matched like any others. Duplicate rows are preserved. Null ids are never
    chosen as labels, so ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = prepare_for_python(docs).select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    df = materialize(fingerprints_df)
    group_min_df = _group_minimum(df, F.col("doc_id"), radius)
    joined_df = look_up(df, group_min_df, "fingerprint")
    return joined_df.select(
        "doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with columns unchanged.

    The row with the smallest id is kept, with nulls sorting last. Ties are broken by row id.
    """
    df = materialize_with_row_ids(
        prepare_for_python(docs),
        doc_id=F.col("doc_id"),
        fingerprint=fingerprint(shingle_words),
    )
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    group_min_df = _group_minimum(
        df, F.struct(is_null_id, "doc_id", "fingerprint", "row_id"), radius
    )
    canonical_df = group_min_df.filter(
        F.col("minimum.fingerprint") == F.col("fingerprint")
    )
    return restore_columns(
        df.join(
            build_lookup_table(canonical_df.select("minimum.row_id")),
            "row_id",
            "left_semi",
        )
    )


def find_pairs_within_radius(
    fingerprints_df: DataFrame, radius: int, num_lanes: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair (``left``, ``right``) of distinct fingerprints within the radius once.

    ``fingerprints_df`` is read twice. Fingerprints with equal popcounts are hash-partitioned into
    tiles of about ``tile_size``, which spreads a skewed bucket of near-duplicates across tasks.
    """
    popcounts_df = fingerprints_df.select(
        "fingerprint", _population_counts(num_lanes).alias("counts")
    )
    num_parts = F.ceil(F.count("*") / tile_size).alias("parts")
    buckets_df = materialize(popcounts_df.groupBy("counts").agg(num_parts))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part")
    tiles_df = materialize(
        popcounts_df.join(buckets_df, "counts")
        .groupBy(F.struct("counts", part).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return (
        _tile_pairs(buckets_df, num_lanes, radius)
        .join(tiles_df.toDF("right_tile", "right"), "right_tile")
        .join(tiles_df.toDF("left_tile", "left"), "left_tile")
        .select(
            "left", "right", (F.col("left_tile") == F.col("right_tile")).alias("same")
        )
        .mapInArrow(partial(_compare_tiles, radius=radius), "left long, right long")
    )


def choose_lane_count(num_fingerprints: int, radius: int) -> int:
    """Return the highest lane count at which tiles of random fingerprints justify a NumPy call."""

    def is_efficient(num_lanes: int) -> bool:
        widths = map(len, np.array_split(range(64), num_lanes))
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        neighbour_counts = (
            2**k * math.comb(num_lanes, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        return (
            num_fingerprints * collision_prob >= _MIN_TILE_SIZE
            and sum(neighbour_counts) <= _MAX_NEIGHBOURS
        )

    return max(filter(is_efficient, range(1, 65)), default=1)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, n, None) for n in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(itertools.islice(hashes, _CHUNK_SHINGLES), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(chunk)
    return np.packbits(2 * bit_counts > num_hashes).tobytes()


def _group_minimum(df: DataFrame, value: Column, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` and the ``minimum`` value in its connected component."""
    distinct_df, metrics = materialize_and_measure(
        df.groupBy("fingerprint").agg(F.min(value).alias("minimum")), count=F.count("*")
    )
    edges_df = find_pairs_within_radius(
        distinct_df, radius, choose_lane_count(metrics["count"], radius)
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    connected_df = materialize(distinct_df.join(components_df, "fingerprint"))
    component_min_df = connected_df.groupBy("component").agg(
        F.min("minimum").alias("least")
    )
    merged_df = look_up(connected_df, component_min_df, "component").select(
        "fingerprint", "least"
    )
    return distinct_df.join(merged_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "minimum").alias("minimum")
    )


def _population_counts(num_lanes: int) -> Column:
    """Return the number of set bits in each lane of the fingerprint."""

    def count_set_bits(bit_positions: np.ndarray) -> Column:
        left_aligned = F.shiftleft("fingerprint", int(bit_positions[0]))
        return F.bit_count(F.shiftrightunsigned(left_aligned, 64 - len(bit_positions)))

    return F.array(*map(count_set_bits, np.array_split(range(64), num_lanes)))


def _iter_popcount_deltas(num_lanes: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every per-lane popcount delta that flipping up to ``radius`` bits can produce."""
    if not num_lanes:
        yield ()
        return
    for first in range(-radius, radius + 1):
        yield from (
            (first, *rest)
            for rest in _iter_popcount_deltas(num_lanes - 1, radius - abs(first))
        )


def _tile_pairs(buckets_df: DataFrame, num_lanes: int, radius: int) -> DataFrame:
    """Return the keys of tile pairs that may contain a match, each unordered pair once."""
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    tiles_df = buckets_df.select("counts", part).select(
        "counts", F.struct("counts", "part").alias("tile")
    )
    forward_deltas = (
        delta
        for delta in _iter_popcount_deltas(num_lanes, radius)
        if delta >= (0,) * num_lanes
    )
    deltas_sql = ", ".join(
        f"array({', '.join(map(str, delta))})" for delta in forward_deltas
    )
    probes_df = tiles_df.withColumn(
        "change", F.explode(F.expr(f"array({deltas_sql})"))
    ).select(
        F.zip_with("counts", "change", lambda count, delta: count + delta).alias(
            "counts"
        ),
        F.col("tile").alias("left_tile"),
    )
    pairs_df = probes_df.join(
        tiles_df.withColumnRenamed("tile", "right_tile"), "counts"
    )
    return pairs_df.filter(F.col("left_tile") <= F.col("right_tile")).drop("counts")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def unpack_tiles(column: pa.ListArray) -> list[np.ndarray]:
        fingerprints, offsets = from_list_array(column)
        return np.split(fingerprints.view(np.uint64), offsets[1:-1])

    for batch in batches:
        matches = [np.empty((2, 0), np.uint64)]
        pairs = zip(
            unpack_tiles(batch["left"]),
            unpack_tiles(batch["right"]),
            batch["same"].to_pylist(),
        )
        for left, right, is_same_tile in pairs:
            chunk_rows = max(1, _CHUNK_COMPARISONS // len(right))
            for start in range(0, len(left), chunk_rows):
                distances = np.bitwise_count(
                    left[start : start + chunk_rows, None] ^ right
                )
                if len(hits := np.flatnonzero(distances <= radius)):
                    edges = np.stack(
                        [left[start + hits // len(right)], right[hits % len(right)]]
                    )
                    matches.append(
                        edges[:, edges[0] < edges[1]] if is_same_tile else edges
                    )
        left_fingerprints, right_fingerprints = np.hstack(matches).astype(np.int64)
        yield pa.record_batch({"left": left_fingerprints, "right": right_fingerprints})
