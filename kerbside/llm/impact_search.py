"""Exact top-k inner product search over an impact-ordered index.

Vectors are partitioned into shards. Within a shard, each dimension has one posting list per sign,
split into segments by quantised component magnitude. A query scans the segments of all its
dimensions in descending order of impact, the most that a segment can change a score. It
periodically computes an upper bound on every vector's score, terminates early once only a few
top-k candidates remain, and rescores those exactly.

Shards stay on disk, and each task reads one shard group and one query block. Groups are searched
in rounds that grow fourfold. The k-th best score after a round is the score threshold for all
shards in the next, so they terminate sooner and return only hits that meet it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.llm.batches import (
    to_binary_array,
    from_binary_array,
    coalesce_batches,
    from_list_array,
    to_list_array,
    sizes_to_offsets,
    use_small_batches,
)
from kerbside.llm.storage import read_partition
from kerbside.sources.files import SharedPath
from kerbside.sources.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

LEVELS = 64

# Maximum number of early termination checks while scanning a query's postings.
_MAX_VERIFY_ATTEMPTS = 8
# Terminate once at most this fraction of a shard is left to rescore exactly.
_RESCORE_FRACTION = 1 / 16
_ROUND_GROWTH_FACTOR = 4
# Sum in 64 bits if the absolute products total less than this, otherwise in arbitrary precision.
_MAX_SAFE_SCORE = 2.0**62
_OVERFLOW_MESSAGE = "a score among the best does not fit 64 bits"

_SHARD_SCHEMA = (
    "ids array<long>, components array<long>, steps array<long>, "
    "postings array<int>, sizes array<long>"
)
_HIT_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Results are
    clamped to the 64-bit range.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index over a table of integer vectors (``vec_id``, ``vector``).

    Rows with a null id, vector or component are ignored, both as candidates and as queries.

    Attributes:
        shards: One row per shard, with its ``group`` number.
        groups: The number of shard groups.
        folder: The directory containing the shards, partitioned by group.
    """

    shards: DataFrame
    groups: int
    folder: str

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_components: int = 1 << 20
    ) -> "ImpactIndex":
        """Index the vectors in round-robin shards of about ``shard_components`` components each."""
        spark = use_small_batches(vectors.sparkSession)
        vectors = _filter_valid_vectors(vectors)
        total = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
        num_groups = max(
            math.ceil(total / shard_components), spark.sparkContext.defaultParallelism
        )

        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, 9 * shard_components):
                yield from map(_index_shard, _bucket_by_length(batch))

        partitioned = vectors.repartition(num_groups)
        shards = partitioned.mapInArrow(index, _SHARD_SCHEMA).withColumn(
            "group", F.spark_partition_id()
        )
        folder = _write_partitioned(shards, "group")
        return cls(spark.read.schema(shards.schema).parquet(folder), num_groups, folder)

    def search(
        self, queries: DataFrame, k: int = 10, block_queries: int = 4096
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries (``vec_id``, ``vector``) are processed in blocks and never broadcast. Vectors with
        the query's id are excluded. Ties go to the smaller id, and a query with fewer than ``k``
        candidates returns them all. Duplicate rows count as separate candidates, and duplicate
        queries are ranked separately. Shorter vectors are zero-padded. Empty inputs return no
        rows. A score that overflows 64 bits raises an error only if it would be returned.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_row = F.monotonically_increasing_id().alias("query_row")
        valid_queries, metrics = materialize_and_measure(
            _filter_valid_vectors(queries).select(query_row, "*"), count=F.count("*")
        )
        spark = valid_queries.sparkSession
        cores = spark.sparkContext.defaultParallelism
        rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        top_k = (
            spark.range(0).select().to(StructType.fromDDL(f"{_HIT_SCHEMA}, rank int"))
        )
        for groups in _iter_search_rounds(self.groups):
            blocks = max(
                math.ceil(metrics["count"] / block_queries),
                math.ceil(cores / len(groups)),
            )
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_row", "score AS floor"
            )
            query_blocks = valid_queries.join(
                thresholds, "query_row", "left"
            ).withColumn(
                "block", F.pmod(F.xxhash64("query_row"), F.lit(blocks)).cast("int")
            )
            folder = _write_partitioned(
                query_blocks.repartitionById(blocks, "block"), "block"
            )
            search = partial(_search_blocks, self.folder, folder, blocks, k)
            tasks = min(len(groups) * blocks, 8 * cores)
            work_ids = spark.range(
                groups.start * blocks, groups.stop * blocks, numPartitions=tasks
            )
            hits = work_ids.mapInArrow(search, _HIT_SCHEMA).union(top_k.drop("rank"))
            ranked = hits.withColumn("rank", F.row_number().over(rank_window))
            top_k = materialize(ranked.filter(F.col("rank") <= k))
        score = F.coalesce("score", F.raise_error(_OVERFLOW_MESSAGE)).alias("score")
        return top_k.select("query_id", "rank", "vec_id", score)


class Shard:
    """A searchable in-memory shard, loaded from one row of the index.

    Attributes:
        postings_read: The total number of postings scanned by all searches so far.
    """

    def __init__(self, row: pa.RecordBatch) -> None:
        self.ids, components, steps, postings, sizes = (
            from_list_array(row[name])[0]
            for name in ("ids", "components", "steps", "postings", "sizes")
        )
        self.vectors = components.reshape(len(self.ids), -1)
        self.postings_read = 0
        non_empty = np.flatnonzero(sizes)
        self._sizes = sizes[non_empty]
        self._segments = to_binary_array(
            postings, sizes_to_offsets(self._sizes) * postings.itemsize
        )

        shape = (self.vectors.shape[1], 2, LEVELS)
        self._dimension, is_negative, level = np.unravel_index(non_empty, shape)
        step = steps[self._dimension].astype(np.float64)
        self._ends = np.stack([level * step, level * step + step - 1]) * (
            1 - 2 * is_negative
        )
        self._largest = LEVELS * steps.astype(np.float64)

    def top(
        self, query: np.ndarray, k: int, excluded_id: int, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors that score at least ``min_score``."""
        num_dims = self.vectors.shape[1]
        query = np.pad(query[:num_dims], (0, max(num_dims - len(query), 0)))
        candidates = np.flatnonzero(self.ids != excluded_id)
        if len(candidates) > k:
            candidates = self._possible_members(
                query.astype(np.float64), k, candidates, min_score
            )
        may_overflow = (
            np.abs(query.astype(np.float64)) @ self._largest >= _MAX_SAFE_SCORE
        )
        scores = self.vectors[candidates] @ (
            query.astype(object) if may_overflow else query
        )
        by_id = np.argsort(self.ids[candidates], kind="stable")
        top_k = by_id[np.argsort(-scores[by_id], kind="stable")[:k]]
        top_k = top_k[scores[top_k] >= min_score]
        return self.ids[candidates[top_k]], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, rows: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the rows left after pruning those provably below ``min_score`` or the top ``k``.

        Bounds use floating point to avoid overflow and are widened by the worst-case rounding
        error.
        """
        rounding_error = (len(query) + 8) * 2.0**-50 * (np.abs(query) @ self._largest)
        products = query[self._dimension] * self._ends
        max_gains = products.max(axis=0)
        impact = np.abs(products[1])
        scan_order = np.argsort(-impact)[: np.count_nonzero(impact)]
        cumulative_sizes = np.cumsum(self._sizes[scan_order])
        scan_budgets = np.linspace(
            0, cumulative_sizes.max(initial=0), _MAX_VERIFY_ATTEMPTS + 1
        )
        boundaries = np.searchsorted(cumulative_sizes, scan_budgets, "right")

        partial_scores = np.zeros(len(self.ids))
        dims_seen = np.zeros(len(self.ids), np.int64)
        rescore_limit = max(k, _RESCORE_FRACTION * len(rows))
        for start, stop in zip(boundaries, boundaries[1:]):
            chunk = scan_order[start:stop]
            remaining = scan_order[stop:]
            postings = (
                from_binary_array(self._segments.take(chunk))[0]
                .view(np.int32)
                .astype(np.intp)
            )
            np.add.at(
                partial_scores,
                postings,
                np.repeat(max_gains[chunk], self._sizes[chunk]),
            )
            dims_seen += np.bincount(postings, minlength=len(dims_seen))
            self.postings_read += len(postings)

            # A vector has one posting per dimension, so only unseen dimensions can raise its score.
            remaining_gains = np.zeros(len(query))
            np.maximum.at(
                remaining_gains, self._dimension[remaining], max_gains[remaining]
            )
            headroom = np.cumulative_sum(
                np.sort(remaining_gains)[::-1], include_initial=True
            )
            upper_bound = (
                partial_scores[rows]
                + headroom[np.count_nonzero(query) - dims_seen[rows]]
            )
            top_rows = rows[np.argpartition(partial_scores[rows], -k)[-k:]]
            min_score = max(min_score, (self.vectors[top_rows] @ query).min())
            rows = rows[upper_bound + rounding_error >= min_score]
            if len(rows) <= rescore_limit:
                break
        return rows


def _iter_search_rounds(num_groups: int) -> Iterator[range]:
    start = 0
    while start < num_groups:
        yield (
            groups := range(
                start, min(max(_ROUND_GROWTH_FACTOR * start, 1), num_groups)
            )
        )
        start = groups.stop


def _write_partitioned(df: DataFrame, partition_col: str) -> str:
    """Write a DataFrame to shared scratch storage as partitioned Parquet and return its URI."""
    folder = SharedPath(
        df.sparkSession, new_scratch_path(df.sparkSession, partition_col)
    )
    df.write.partitionBy(partition_col).parquet(str(folder))
    return folder.uri()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.select("vec_id", "vector").filter(is_valid)


def _bucket_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Bucket rows by vector length, so padding to a bucket's longest at most doubles its size."""
    _, exponents = np.frexp(batch["vector"].value_lengths().to_numpy())
    return (batch.filter(exponents == exponent) for exponent in np.unique(exponents))


def _index_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    values, offsets = from_list_array(batch["vector"])
    lengths = np.diff(offsets)
    vectors = np.zeros((len(batch), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values

    steps = np.abs(vectors).view(np.uint64).max(axis=0) // LEVELS + 1
    rows, dimensions = np.nonzero(vectors)
    components = vectors[rows, dimensions]
    levels = (np.abs(components).view(np.uint64) // steps[dimensions]).astype(np.int64)
    segments = (2 * dimensions + (components < 0)) * LEVELS + levels

    def to_single_row(values: np.ndarray) -> pa.ListArray:
        return to_list_array(values, np.array([0, len(values)]))

    return pa.record_batch(
        {
            "ids": to_single_row(batch["vec_id"].to_numpy()),
            "components": to_single_row(vectors.ravel()),
            "steps": to_single_row(steps.astype(np.int64)),
            "postings": to_single_row(
                rows[np.argsort(segments, kind="stable")].astype(np.int32)
            ),
            "sizes": to_single_row(
                np.bincount(segments, minlength=vectors.shape[1] * 2 * LEVELS)
            ),
        }
    )


def _search_blocks(
    shard_folder: str,
    query_folder: str,
    blocks: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search the (shard group, query block) pair encoded by each input ``id``."""
    for work_id in (
        work_id for batch in batches for work_id in batch["id"].to_pylist()
    ):
        group, block = divmod(work_id, blocks)
        query_batches = read_partition(query_folder, "block", block)
        for shard_batch in (
            read_partition(shard_folder, "group", group) if query_batches else ()
        ):
            for shard in (
                Shard(shard_batch.slice(i, 1)) for i in range(len(shard_batch))
            ):
                yield from (
                    _search_shard(shard, queries, k) for queries in query_batches
                )


def _search_shard(shard: Shard, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return a shard's top matches. Scores below the 64-bit range become null and rank last."""
    values, offsets = from_list_array(queries["vector"])
    hits = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
    query_metadata = queries.drop_columns("vector").to_pylist()
    for query, vector in zip(query_metadata, np.split(values, offsets[1:-1])):
        min_score = -math.inf if query["floor"] is None else query["floor"]
        ids, scores = (
            array.tolist() for array in shard.top(vector, k, query["vec_id"], min_score)
        )
        if scores and scores[0] >= 2**63:
            raise OverflowError(_OVERFLOW_MESSAGE)
        hits["query_row"] += [query["query_row"]] * len(ids)
        hits["query_id"] += [query["vec_id"]] * len(ids)
        hits["vec_id"] += ids
        hits["score"] += [score if score >= -(2**63) else None for score in scores]
    return pa.record_batch(
        {name: pa.array(column, pa.int64()) for name, column in hits.items()}
    )
