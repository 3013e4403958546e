"""All-pairs shortest paths within a cost limit, searching from all nodes at once.

A search stops at the limit, so it stays near its origin. Each block of the graph therefore first
finds its *neighbourhood*, the edges reachable from any of its nodes, with one multi-source search.
A task holding that neighbourhood can complete the searches for the block's nodes locally and
streams the pairs as it finds them: they are neither materialized nor shuffled. Only when a
neighbourhood is too large for one task do individual searches cross block boundaries in supersteps.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.graph.adjacency import Adjacency
from kerbside.operators.graph.blocks import MIN_BLOCKS, BlockedGraph
from kerbside.operators.joins import look_up
from kerbside.session import get_group_limit
from kerbside.sources.scratch import materialize

_SEARCH_KEYS = ["block", "batch"]
_NO_PAIR = np.iinfo(np.int64).max
_EDGES_PER_CHUNK = 1 << 19
_PAIRS_PER_CHUNK = 1 << 22
_ROWS_PER_BATCH = 1 << 16
# Blocks are sized so that a task can hold a neighbourhood this many times the block's size.
_HEADROOM_FACTOR = 4


def find_reachable_pairs(edges: DataFrame, limit: int) -> DataFrame:
    """Pair each ``origin`` with every other ``node`` whose minimum ``cost`` is within the limit.

    ``edges`` are as for ``propagate_min_labels``, without its optional columns.
    """
    spark = edges.sparkSession
    edges = edges.select("src", "dst", "cost", "place")
    num_blocks, batches = _estimate_blocks_and_batches(edges, limit)
    graph = BlockedGraph.cut(edges, num_blocks)
    neighbourhoods = materialize(_find_reachable_edges(graph, edges, limit, batches))
    block_if_oversized = F.when(F.col("count") > get_group_limit(spark), F.col("block"))
    oversized_blocks = (
        neighbourhoods.groupBy("block")
        .count()
        .agg(F.collect_set(block_if_oversized))
        .first()[0]
    )

    local_pairs = (
        neighbourhoods.filter(~F.col("block").isin(oversized_blocks))
        .repartitionById(num_blocks, "block")
        .mapInArrow(
            partial(_search_neighbourhood, limit),
            "origin string, node string, cost long",
        )
    )
    if not oversized_blocks:
        return local_pairs
    origins = graph.homes.filter(F.col("block").isin(oversized_blocks)).withColumn(
        "origin", F.col("node")
    )
    labels = _propagate_costs(
        graph, origins, limit, _estimate_batch_count(graph, limit)
    )
    propagated_pairs = labels.filter(F.col("node") != F.col("origin"))
    return local_pairs.union(
        propagated_pairs.groupBy("origin", "node").agg(F.min("cost"))
    )


def _estimate_blocks_and_batches(edges: DataFrame, limit: int) -> tuple[int, int]:
    """Estimate the number of blocks, and the number of batches for the neighbourhood search."""
    spark = edges.sparkSession
    num_edges, num_nodes, avg_cost = edges.agg(
        F.count("*"),
        F.approx_count_distinct("src"),
        F.greatest(F.avg("cost"), F.lit(1.0)),
    ).first()
    group_limit = get_group_limit(spark)
    num_blocks = max(
        MIN_BLOCKS,
        spark.sparkContext.defaultParallelism,
        math.ceil(_HEADROOM_FACTOR * num_edges / group_limit),
    )
    width = math.sqrt(num_nodes / num_blocks) + 4 * limit / avg_cost
    return num_blocks, max(1, math.ceil(min(width**2, num_nodes) / group_limit))


def _find_reachable_edges(
    graph: BlockedGraph, edges: DataFrame, limit: int, batches: int
) -> DataFrame:
    """Find the edges that each ``block``'s nodes can traverse within the cost limit.

    ``own`` marks edges whose source has that block as its home block.
    """
    block_origins = graph.homes.withColumn("origin", F.col("block"))
    min_costs = (
        _propagate_costs(graph, block_origins, limit, batches)
        .groupBy("origin", F.col("node").alias("src"))
        .agg(F.min("cost").alias("spent"), F.min("block").alias("home"))
    )
    is_local = (F.col("home") == F.col("origin")).alias("own")
    return (
        look_up(edges, min_costs, "src")
        .filter(F.col("spent") + F.col("cost") <= limit)
        .select(F.col("origin").alias("block"), "src", "dst", "cost", is_local)
    )


def _search_neighbourhood(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum costs from a block's own nodes, processing the origins in chunks.

    An (origin, node) pair is encoded as ``origin * n + node``, with origins numbered from 0 within
    each chunk.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    (src, dst), n = np.split(nodes.indices.to_numpy().astype(np.int64), 2), len(
        nodes.dictionary
    )
    adjacency = Adjacency(src, n)
    pair_offsets = dst - src
    edge_costs = edges["cost"].to_numpy()
    local_nodes = np.unique(src[edges["own"].to_numpy()])
    origins_per_chunk = max(1, min(len(local_nodes), _PAIRS_PER_CHUNK // n))
    min_costs = np.full(origins_per_chunk * n, _NO_PAIR)

    for chunk_start in range(0, len(local_nodes), origins_per_chunk):
        origins = local_nodes[chunk_start : chunk_start + origins_per_chunk]
        pairs = np.arange(len(origins)) * n + origins
        updated_pairs = []
        min_costs[pairs] = 0
        while pairs.size:
            next_pairs, frontier = [], pairs % n
            for chunk in adjacency.portions(frontier, _EDGES_PER_CHUNK):
                edge_idx, pair_idx = adjacency.leaving(frontier[chunk])
                src_pairs = pairs[chunk][pair_idx]
                dst_pairs = src_pairs + pair_offsets[edge_idx]
                path_costs = min_costs[src_pairs] + edge_costs[edge_idx]
                (improved_idx,) = np.nonzero(
                    (path_costs <= limit) & (path_costs < min_costs[dst_pairs])
                )
                np.minimum.at(
                    min_costs, dst_pairs[improved_idx], path_costs[improved_idx]
                )
                next_pairs.append(dst_pairs[improved_idx])
            updated_pairs.append(pairs := _deduplicate_pairs(next_pairs))

        pairs = _deduplicate_pairs(updated_pairs)
        for batch_start in range(0, len(pairs), _ROWS_PER_BATCH):
            chunk = pairs[batch_start : batch_start + _ROWS_PER_BATCH]
            node_columns = map(nodes.dictionary.take, (origins[chunk // n], chunk % n))
            yield pa.record_batch(
                [*node_columns, pa.array(min_costs[chunk])], ["origin", "node", "cost"]
            )
        min_costs[pairs] = min_costs[np.arange(len(origins)) * n + origins] = _NO_PAIR


def _deduplicate_pairs(chunks: list[np.ndarray]) -> np.ndarray:
    pairs = np.sort(np.concatenate(chunks))
    return np.concatenate([pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]])


def _propagate_costs(
    graph: BlockedGraph, origins: DataFrame, limit: int, batches: int
) -> DataFrame:
    """Propagate costs across blocks from rows of ``graph.homes``, each tagged with an ``origin``.

    The origins are hash-partitioned into batches, with one task per block and batch.
    """
    initial_messages = origins.select(
        "block",
        F.pmod(F.hash("origin"), F.lit(batches)).alias("batch"),
        "origin",
        "node",
        F.lit(0).cast("long").alias("cost"),
        F.lit(True).alias("offer"),
    )
    relax_within_limit = partial(_relax_block, limit)

    def run_superstep(edges: DataFrame, labels: DataFrame) -> DataFrame:
        replicated_edges = edges.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))
        )
        cogrouped = replicated_edges.groupBy(*_SEARCH_KEYS).cogroup(
            labels.groupBy(*_SEARCH_KEYS)
        )
        return cogrouped.applyInArrow(relax_within_limit, labels.schema)

    return graph.settle(initial_messages, run_superstep)


def _estimate_batch_count(graph: BlockedGraph, limit: int) -> int:
    """Estimate the batches needed to use all cores and keep pairs per task near the group limit.

    The network is roughly planar, so the number of reachable nodes grows with the square of the
    hops allowed by the cost limit. The estimate affects only how the work is distributed.
    """
    spark = graph.edges.sparkSession
    node_stats = graph.edges.groupBy("block", "src").agg(
        F.count("*").alias("degree"), F.avg("cost")
    )
    hops = limit / F.greatest(F.avg("avg(cost)"), F.lit(1.0))
    estimated_pairs = F.least(F.count("*") ** 2, F.sum("degree") * hops**2).alias(
        "pairs"
    )
    num_blocks, max_pairs = (
        node_stats.groupBy("block")
        .agg(estimated_pairs)
        .agg(F.count("*"), F.max("pairs"))
        .first()
    )
    cores_per_block = spark.sparkContext.defaultParallelism / max(num_blocks, 1)
    return math.ceil(max((max_pairs or 0) / get_group_limit(spark), cores_per_block))


def _relax_block(limit: int, key: tuple, edges: pa.Table, labels: pa.Table) -> pa.Table:
    """Return a block's known costs and its lowest-cost outgoing message per pair and target block.

    An (origin, node) pair is encoded as ``origin * n + node``.
    """
    block = key[0].as_py()
    node_columns = [edges["src"], edges["dst"], labels["node"]]
    nodes = pa.concat_arrays(
        [column.combine_chunks() for column in node_columns]
    ).dictionary_encode()
    src, dst, label_nodes = np.split(
        nodes.indices.to_numpy(), [len(edges), 2 * len(edges)]
    )
    origins = labels["origin"].combine_chunks().dictionary_encode()
    n = len(nodes.dictionary)
    edge_costs = edges["cost"].to_numpy()
    dst_block = edges["dst_block"].to_numpy()
    adjacency = Adjacency(src, n)

    pairs = origins.indices.to_numpy().astype(np.int64) * n + label_nodes
    costs, is_message = labels["cost"].to_numpy(), labels["offer"].to_numpy()
    known_pairs, min_costs = _min_cost_per_pair(
        np.append(pairs[~is_message], _NO_PAIR), np.append(costs[~is_message], 0)
    )
    # A candidate encodes a pair and its target block as ``pair * len(targets) + target_idx``.
    targets, target_idx = np.unique(dst_block, return_inverse=True)
    messages, message_costs = np.empty((2, 0), np.int64)

    def expand_frontier(
        pairs: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates, candidate_costs = np.empty((2, 0), np.int64)
        for chunk in adjacency.portions(pairs % n, _EDGES_PER_CHUNK):
            edge_idx, pair_idx = adjacency.leaving(pairs[chunk] % n)
            expanded = (pairs[chunk[pair_idx]] + dst[edge_idx] - src[edge_idx]) * len(
                targets
            ) + target_idx[edge_idx]
            within_limit = (
                path_costs := costs[chunk[pair_idx]] + edge_costs[edge_idx]
            ) <= limit
            candidates, candidate_costs = _min_cost_per_pair(
                np.append(candidates, expanded[within_limit]),
                np.append(candidate_costs, path_costs[within_limit]),
            )
        return candidates, candidate_costs

    pairs, costs = pairs[is_message], costs[is_message]
    while pairs.size:
        pairs, costs = _min_cost_per_pair(pairs, costs)
        positions = np.searchsorted(known_pairs, pairs)
        is_new = known_pairs[positions] != pairs
        is_improved = ~is_new & (costs < min_costs[positions])
        min_costs[positions[is_improved]] = costs[is_improved]
        known_pairs = np.insert(known_pairs, positions[is_new], pairs[is_new])
        min_costs = np.insert(min_costs, positions[is_new], costs[is_new])

        candidates, costs = expand_frontier(
            pairs[is_new | is_improved], costs[is_new | is_improved]
        )
        is_remote = targets[candidates % len(targets)] != block
        messages, message_costs = _min_cost_per_pair(
            np.append(messages, candidates[is_remote]),
            np.append(message_costs, costs[is_remote]),
        )
        pairs, costs = candidates[~is_remote] // len(targets), costs[~is_remote]

    state = np.stack([np.full(len(known_pairs), block), known_pairs, min_costs])[:, :-1]
    outgoing = [
        targets[messages % len(targets)],
        messages // len(targets),
        message_costs,
    ]
    to_block, pairs, costs = np.hstack([state, outgoing])
    return pa.table(
        {
            "block": to_block.astype(np.int32),
            "batch": pa.repeat(key[1], len(pairs)),
            "origin": origins.dictionary.take(pairs // n),
            "node": nodes.dictionary.take(pairs % n),
            "cost": costs,
            "offer": to_block != block,
        }
    )


def _min_cost_per_pair(
    pairs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and the minimum cost of each."""
    order = np.lexsort((costs, pairs))
    first_idx = order[np.diff(pairs[order], prepend=-1) != 0]
    return pairs[first_idx], costs[first_idx]
