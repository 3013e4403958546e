"""Near-duplicate detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation of all shingles, the probability that two sets have the same minimum
equals their Jaccard similarity, and likewise for the maximum. Keeping both halves the permutations
needed for a signature. The estimator is unbiased and has slightly lower variance, because one
shingle cannot be both. Texts that match on an entire signature band share an LSH bucket, and
``JaccardGroups`` verifies these candidates on their full shingle sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import to_list_array, sizes_to_offsets, scanned_for_python
from kerbside.llm.frames import (
    build_lookup_table,
    materialize_with_row_ids,
    text_bytes,
    restore_columns,
)
from kerbside.llm.jaccard import TILE_SHINGLES, JaccardGroups
from kerbside.llm.shingles import Shingles
from kerbside.llm.texts import GOLDEN_MULTIPLIER, iter_text_chunks


@dataclass(frozen=True)
class MinMaxHash:
    """Computes min-max hash signatures of shingle sets and maps their bands to LSH buckets.

    Attributes:
        bands: The number of bands. Half hold minima and half maxima, under the same permutations.
        band_rows: The number of values per band. With the defaults, the probability that two sets
            share no band is below 1 in 100,000 at 80% similarity, and below 1e-15 at 90%.
    """

    bands: int = 64
    band_rows: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError("bands must be even")

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return one row per text with shingles: each permutation's minimum, then each maximum."""
        num_perms = self.bands * self.band_rows // 2
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(0, 1 << 32, (2, num_perms), np.uint32)
        hashes = shingles.hashes.astype(np.uint32)
        starts = shingles.offsets[:-1][shingles.sizes > 0]
        extrema = np.empty((2, num_perms, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for minima, maxima, multiplier, increment in zip(
            *extrema, multipliers | 1, increments
        ):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return extrema.reshape(2 * num_perms, len(starts)).T

    def banded(self, shingles: Shingles) -> pa.RecordBatch:
        """Return each text's shingle set ``size`` and LSH ``buckets`` (none for an empty set)."""
        bands = self.signatures(shingles).reshape(-1, self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in np.moveaxis(bands, 2, 0):
            keys = (keys + row) * GOLDEN_MULTIPLIER
            keys ^= keys >> 32
        offsets = sizes_to_offsets(self.bands * (shingles.sizes > 0))
        buckets = to_list_array(keys.ravel().view(np.int64), offsets)
        return pa.record_batch({"size": shingles.sizes, "buckets": buckets})


@dataclass(frozen=True)
class MinHashGrouper:
    """Groups near-duplicate documents by the Jaccard similarity of their word shingle sets.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width
    forms a single shingle. A null or blank text has no shingles and matches nothing. Long texts
    are not truncated, and need about 25 times their size in worker memory.

    Attributes:
        min_percent: The minimum Jaccard similarity for two documents to match, as a percentage.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashing: MinMaxHash = MinMaxHash()
    tile_shingles: int = TILE_SHINGLES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("need at least one word per shingle, and 1 to 100 percent")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the smallest id in the document's connected component, and rows with
        that id are marked ``kept``. Duplicate rows are all returned. Null ids are ignored when
        choosing it, so a group with only null ids has a null ``component_id``. Other columns are
        ignored, and empty input returns no rows.
        """
        hashed_docs = self._signed(docs.select("doc_id", "text"))
        return self._with_group_minimum(hashed_docs, F.col("doc_id")).select(
            "doc_id",
            F.col("signature.size").alias("n_shingles"),
            F.col("minimum").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("minimum")).alias("kept"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping exactly one row per group with its columns unchanged.

        The row with the smallest id is kept, with nulls sorting last. Only one copy of a duplicate
        row is kept. Texts without words are always kept.
        """
        hashed_docs = self._signed(docs)
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"
        )
        is_first = F.col("minimum.row_id") == F.col("row_id")
        kept_ids = (
            self._with_group_minimum(hashed_docs, sort_key)
            .filter(is_first)
            .select("row_id")
        )
        return restore_columns(
            hashed_docs.join(build_lookup_table(kept_ids), "row_id", "left_semi")
        )

    def _signed(self, docs: DataFrame) -> DataFrame:
        """Materialize documents with row ids, a text ``digest`` and a banded ``signature``."""
        hashing, width = self.hashing, self.shingle_words

        def hash_texts(texts: pa.Array) -> pa.Array:
            batches = [
                hashing.banded(Shingles(chunk, width))
                for chunk in iter_text_chunks(texts)
            ]
            return pa.concat_batches(batches).to_struct_array()

        return materialize_with_row_ids(
            scanned_for_python(docs),
            doc_id=F.col("doc_id"),
            digest=F.unhex(F.sha2(text_bytes(), 256)),
            signature=F.arrow_udf(hash_texts, "size long, buckets array<long>")(
                text_bytes()
            ),
        )

    def _with_group_minimum(self, df: DataFrame, value: Column) -> DataFrame:
        """Add each group's ``minimum`` of ``value``, treating exact duplicates as a single node."""
        size = F.col("signature.size").alias("size")
        texts = df.select(F.col("row_id").alias("node"), "row.text")
        by_digest = df.filter(size > 0).groupBy("digest")
        stats = by_digest.agg(
            F.min("row_id").alias("original"), F.count("*").alias("copies")
        )
        exact_duplicates = build_lookup_table(
            stats.filter(F.col("copies") > 1), F.length("digest")
        )
        df = df.join(exact_duplicates, "digest", "left")
        df = df.withColumn("node", F.coalesce("original", "row_id"))

        nodes = df.filter("node = row_id").select("node", size, "signature.buckets")
        buckets = nodes.select(F.explode("buckets").alias("bucket"), "node", "size")
        verifier = JaccardGroups(
            texts, self.shingle_words, self.min_percent, self.tile_shingles
        )
        labelled = df.join(verifier.labels(buckets), "node", "left")

        grouped = labelled.withColumn("group", F.coalesce("component", "node"))
        duplicates = grouped.filter(F.coalesce("component", "original").isNotNull())
        minima = build_lookup_table(
            duplicates.groupBy("group").agg(F.min(value).alias("least"))
        )
        minimum = F.coalesce("least", value)
        return grouped.join(minima, "group", "left").withColumn("minimum", minimum)
