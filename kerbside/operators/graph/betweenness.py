"""Betweenness centrality, estimated from the shortest paths out of sampled pivot nodes.

The estimator is from Brandes and Pich, "Centrality estimation in large networks" (2007). The
pivot count is derived from the error tolerance by Serfling's bound for sampling without
replacement. It grows logarithmically with the node count; at zero tolerance, every node is a pivot.

The search runs on a ``BlockedGraph``, one task per block and batch of pivots. Paths enter a block
through boundary nodes called *gates*. Few nodes lie on a shortest path to a gate from a pivot or
another gate; they form the *backbone*, which is partitioned into its own blocks. Only the backbone
is searched iteratively. The full graph is searched twice per pivot, regardless of how many block
boundaries the paths cross:

1. Backbone blocks propagate *arrivals* forward: a node's distance and shortest-path count from
   each pivot via the sender. This finalizes the values at all gates.
2. Each block searches from its gates and computes their block-local *credit*, the dependency
   contribution per path.
3. Backbone blocks propagate credits backward, each covering a node and its descendants.
4. Each block searches again, including the credit downstream of its gates, and sums the
   dependencies for each of its nodes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.graph.adjacency import Adjacency
from kerbside.operators.graph.blocks import BlockedGraph
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize, materialize_and_measure

# Probability that any node's estimate violates the error bound.
_FAILURE_PROBABILITY = 0.01

_PIVOTS_PER_BATCH = 512
# Number of (pivot, node) pairs that a task searches at once.
_PAIRS_PER_SEARCH = 500_000

# Partitioning changes the order of floating-point additions. Dependencies are therefore summed in
# fixed point (millionths), with a rounding threshold that avoids ties on simple fractions.
_FIXED_POINT_SCALE = 1_000_000
_ROUNDING_THRESHOLD = 0.5 - 1e-3 * math.pi

# Kinds below ``_GATE`` are messages to backbone blocks; the rest are search results. ``_INSIDE`` is
# a gate's credit within the sender, up to the next gate, and ``_EARNED`` is its total credit.
_ARRIVAL, _RELAY, _CREDIT, _INSIDE, _GATE, _EARNED, _TOTAL = range(7)
# Sentinel sender for the arrivals that seed the search.
_NO_BLOCK = -1
_MESSAGE_KEYS = ["kind", "node", "sender"]
_MESSAGE_SCHEMA = (
    "block int, batch int, offer boolean, kind int, node string, sender int,"
    " depths array<double>, amounts array<double>"
)


def betweenness(
    nodes: DataFrame, links: DataFrame, max_error: float = 0.05
) -> DataFrame:
    """Estimate the fraction of shortest paths between other nodes that pass through each ``node``.

    ``nodes`` needs a ``place`` locality key (see ``propagate_min_labels``). ``links`` must be
    distinct and are treated as unit-length edges. The estimate is deterministic, with an error of
    at most ``max_error``. Passing 0 gives exact values, at the cost of a search from every node.
    """
    nodes, metrics = materialize_and_measure(
        nodes.select("node", "place"), nodes=F.count("*")
    )
    n = metrics["nodes"]
    if n < 3:
        return nodes.select("node", F.lit(0.0).alias("betweenness"))
    num_pivots = compute_pivot_count(n, max_error)
    batches = math.ceil(num_pivots / _PIVOTS_PER_BATCH)
    width = math.ceil(num_pivots / batches)

    # Self-loops give sink nodes a home block without affecting shortest paths.
    links_with_loops = links.select("src", "dst").union(nodes.select("node", "node"))
    locality_keys = _fill_missing_locality_keys(nodes, links).toDF("src", "place")
    edges = materialize(
        links_with_loops.join(locality_keys, "src").withColumn("cost", F.lit(1))
    )
    totals = _compute_dependency_totals(edges, num_pivots, batches, width)

    total = (
        F.sum(F.col("amounts")[0].cast("decimal(20, 0)")).cast("double")
        / _FIXED_POINT_SCALE
    )
    estimate = F.round(total * (n / (num_pivots * (n - 1) * (n - 2))), 10).alias(
        "estimate"
    )
    estimates = totals.groupBy("node").agg(estimate)
    clamped = F.least(F.zeroifnull("estimate"), F.lit(1.0))
    return nodes.join(estimates, "node", "left").select(
        "node", clamped.alias("betweenness")
    )


def compute_pivot_count(nodes: int, max_error: float) -> int:
    """Return the pivot count that keeps all estimates within ``max_error`` with high probability."""
    slack = 2 * max_error**2 * nodes / math.log(2 * nodes / _FAILURE_PROBABILITY)
    return min(math.ceil((nodes + 1) / (1 + slack)), nodes)


def _fill_missing_locality_keys(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Fill a null ``place`` from a neighbour; otherwise both nodes would become gates."""
    unkeyed_nodes = nodes.where(F.col("place").isNull()).select("node")
    neighbours = (
        links.select("src", "dst")
        .union(links.select("dst", "src"))
        .toDF("node", "neighbour")
    )
    neighbour_keys = neighbours.join(unkeyed_nodes, "node").join(
        nodes.toDF("neighbour", "place"), "neighbour"
    )
    fallback_keys = neighbour_keys.groupBy("node").agg(F.min("place").alias("borrowed"))
    return nodes.join(fallback_keys, "node", "left").select(
        "node", F.coalesce("place", "borrowed")
    )


def _compute_dependency_totals(
    edges: DataFrame, num_pivots: int, batches: int, width: int
) -> DataFrame:
    """Compute the fixed-point dependency total per node and batch, stored in ``amounts[0]``."""
    graph = BlockedGraph.cut(edges, min_blocks=2)
    seeds = materialize(_build_pivot_seeds(graph.homes, num_pivots, width))
    cut_edges = graph.edges.where(F.col("block") != F.col("dst_block"))
    endpoint_blocks = F.explode(F.array("block", "dst_block")).alias("block")
    gates = materialize(
        cut_edges.select(endpoint_blocks, F.col("dst").alias("node")).distinct()
    )
    run_graph_step = partial(_run_superstep, _count_blocks(graph), batches)

    # Each batch gets all of its block's gates, but searches only from its assigned gates and pivots.
    assigned_batch = F.pmod(F.hash("node"), F.lit(batches))
    batch = F.col("batch")
    sources = (
        _replicate_per_batch(gates, batches)
        .withColumns({"gate": F.lit(True), "source": batch == assigned_batch})
        .union(seeds.select("block", "node", assigned_batch, F.lit(False), F.lit(True)))
    )
    backbone_nodes = materialize(
        run_graph_step(_find_backbone, graph.edges, sources, "node string").distinct()
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(backbone_nodes.toDF(endpoint), endpoint, "left_semi")
    gate_flags = gates.select(
        F.col("node").alias("src"), F.lit(True).alias("gate")
    ).distinct()
    backbone = BlockedGraph.cut(
        materialize(look_up(edges, gate_flags, "src", "left")), min_blocks=2
    )
    run_backbone_step = partial(_run_superstep, _count_blocks(backbone), batches)

    def propagate(rows: DataFrame, backward: bool) -> DataFrame:
        return backbone.settle(
            rows, partial(run_backbone_step, partial(_relax_block, backward))
        )

    def search_blocks(state: DataFrame, kind: int) -> DataFrame:
        gate_state = state.where(F.col("kind").isin(_GATE, _EARNED)).drop("block")
        rows = seeds.unionByName(look_up(gate_state, gates, "node"))
        return run_graph_step(partial(_search_block, kind), graph.edges, rows)

    backbone_seeds = (
        seeds.drop("block").join(backbone.homes, "node").select(*seeds.columns)
    )
    forward_state = propagate(backbone_seeds, backward=False)
    messages = forward_state.where(F.col("kind") < _GATE)
    backward_state = propagate(
        messages.union(search_blocks(forward_state, _INSIDE)), backward=True
    )
    return backward_state.where(F.col("kind") == _TOTAL).union(
        search_blocks(backward_state, _TOTAL)
    )


def _count_blocks(graph: BlockedGraph) -> int:
    return graph.edges.agg(F.max("block")).first()[0] + 1


def _build_pivot_seeds(
    home_blocks: DataFrame, num_pivots: int, width: int
) -> DataFrame:
    """Seed each pivot with one zero-length path. The global window covers only the small sample."""
    pivots = home_blocks.orderBy(F.xxhash64("node"), "node").limit(num_pivots)
    pivot_idx = F.row_number().over(Window.orderBy("block", "node")) - 1
    slots = F.sequence(F.lit(0), F.lit(width - 1))
    paths = F.transform(
        slots, lambda slot: (slot == F.col("number") % width).cast("double")
    )
    return pivots.withColumn("number", pivot_idx).select(
        "block",
        F.floor(F.col("number") / width).cast("int").alias("batch"),
        F.lit(True).alias("offer"),
        F.lit(_ARRIVAL).alias("kind"),
        "node",
        F.lit(_NO_BLOCK).alias("sender"),
        F.array_repeat(F.lit(0.0), width).alias("depths"),
        paths.alias("amounts"),
    )


def _replicate_per_batch(rows: DataFrame, batches: int) -> DataFrame:
    return rows.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))


def _run_superstep(
    blocks: int,
    batches: int,
    work: Callable[[int, int, pd.DataFrame, pd.DataFrame], pd.DataFrame],
    edges: DataFrame,
    rows: DataFrame,
    fields: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup ``edges`` and ``rows`` by block and batch, and apply ``work`` to each group."""
    # Searches are small but CPU-heavy, so assign them to partitions round-robin instead of by hash.
    num_partitions = blocks * min(
        batches, rows.sparkSession.sparkContext.defaultParallelism
    )
    edge_groups, row_groups = (
        df.withColumn("search", F.col("block") * batches + F.col("batch"))
        .repartitionById(num_partitions, "search")
        .groupBy("search", "block", "batch")
        for df in (_replicate_per_batch(edges, batches), rows)
    )

    def process_group(
        key: tuple, edges: pd.DataFrame, rows: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            work(*key[1:], edges, rows.drop(columns="search"))
            if len(rows)
            else pd.DataFrame()
        )

    return edge_groups.cogroup(row_groups).applyInPandas(process_group, fields)


def _find_backbone(
    _block: int, _batch: int, edges: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    """Return the batch's sources and the nodes on their shortest paths to the block's gates."""
    names, src, dst = _index_nodes(edges)
    sources = np.unique(names.get_indexer(rows["node"][rows["source"]]))
    # With a boundary this large, pruning would be expensive and remove few nodes.
    if len(sources) > 2 * _PIVOTS_PER_BATCH:
        return pd.DataFrame({"node": names})
    is_gate = names.isin(rows["node"][rows["gate"]])
    in_backbone = np.zeros(len(names), bool)
    in_backbone[sources] = True
    search = _BrandesSearch(src, dst, len(names), sources)
    seed_paths = np.eye(len(sources))
    for _, dag in search.sweeps(np.zeros_like(seed_paths), seed_paths):
        in_backbone |= dag.beyond(is_gate * np.ones_like(dag.paths)).any(axis=0)
    return pd.DataFrame({"node": names[in_backbone]})


def _search_block(
    kind: int, block: int, batch: int, edges: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    """Search a block from its pivots and finalized gates; emit ``_INSIDE`` or ``_TOTAL`` rows."""
    rows = rows.sort_values("node")
    gates = rows[rows["kind"] == _GATE]
    credits = rows[rows["kind"] == _EARNED]
    seeds = rows[(rows["kind"] == _ARRIVAL) & ~rows["node"].isin(gates["node"])]
    arrivals = pd.concat(filter(len, [gates, seeds]))
    names, src, dst = _index_nodes(edges)
    entries = names.get_indexer(arrivals["node"])
    n = len(names)
    num_gates = len(gates)

    # All paths to a gate are already counted, so redirect its incoming edges to a copy (exit node).
    dst_map = np.arange(n)
    dst_map[entries[:num_gates]] = n + np.arange(num_gates)
    is_interior = np.append(dst_map < n, np.zeros(num_gates, bool))
    depths = np.stack(arrivals["depths"]).T
    paths = np.stack(arrivals["amounts"]).T
    gate_credit = _to_pivot_matrix(credits, len(paths))
    local_credit = np.zeros((len(paths), num_gates))
    scaled_totals = np.zeros(n + num_gates, np.int64)
    for chunk, dag in _BrandesSearch(src, dst_map[dst], n + num_gates, entries).sweeps(
        depths, paths
    ):
        node_credit = dag.shares(is_interior)
        if kind == _TOTAL:
            node_credit[:, n:] = gate_credit[chunk] * (
                dag.depth[:, n:] == depths[chunk, :num_gates]
            )
            scaled_totals += dag.millionths(dag.beyond(node_credit))
        else:
            local_credit[chunk] = dag.beyond(node_credit)[:, entries[:num_gates]]

    build_messages = partial(_rows, block, batch)
    if kind == _TOTAL:
        nonzero_idx = np.flatnonzero(is_interior & (scaled_totals > 0))
        return build_messages(
            block, _TOTAL, names[nonzero_idx], scaled_totals[None, nonzero_idx]
        )
    return build_messages(gates["sender"], _INSIDE, gates["node"], local_credit)


def _relax_block(
    backward: bool, block: int, batch: int, edges: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    """Return a backbone block's state for one batch, plus outgoing messages if its input changed."""
    inbox = rows[rows["kind"] < _GATE].sort_values([*_MESSAGE_KEYS, "offer"])
    payloads = [
        a.tobytes() + b.tobytes() for a, b in zip(inbox["depths"], inbox["amounts"])
    ]
    if not (
        inbox["offer"] & ~inbox[_MESSAGE_KEYS].assign(content=payloads).duplicated()
    ).any():
        return rows[~rows["offer"]]
    inbox = inbox.drop_duplicates(_MESSAGE_KEYS, keep="last").assign(offer=False)
    arrivals = inbox[inbox["kind"] < _CREDIT]
    credit_rows = inbox[inbox["kind"] == _CREDIT]
    local_credit_rows = inbox[inbox["kind"] == _INSIDE]

    # Each search vertex pairs a node with the block that continues the search from it.
    edges = edges.sort_values(["src", "dst", "dst_block"])
    endpoints = [[*edges["src"], *edges["dst"]], [*edges["block"], *edges["dst_block"]]]
    codes, vertices = pd.MultiIndex.from_arrays(endpoints).factorize()
    (src, dst), (names, owner_blocks) = (
        np.split(codes, 2),
        vertices.to_frame().to_numpy().T,
    )
    entries = vertices.get_indexer([(node, block) for node in arrivals["node"]])
    credit_idx = vertices.get_indexer(
        list(zip(credit_rows["node"], credit_rows["sender"]))
    )
    local_credit_idx = vertices.get_indexer(
        [(node, block) for node in local_credit_rows["node"]]
    )
    exits = np.flatnonzero(owner_blocks != block)
    is_relay = np.isin(exits, dst[edges["cost"] == 0])
    is_gate = np.zeros(len(vertices), bool)
    is_gate[src[edges["gate"].notna()]] = True
    is_gate[entries[arrivals["kind"] == _RELAY]] = False
    gates = np.flatnonzero(is_gate)

    depths = np.stack(arrivals["depths"]).T
    paths = np.stack(arrivals["amounts"]).T
    received_credit = _to_pivot_matrix(credit_rows, len(paths))
    local_credit = _to_pivot_matrix(local_credit_rows, len(paths))
    exit_depths, exit_paths = np.zeros((2, len(paths), len(exits)))
    gate_depths, gate_paths, gate_credit = np.zeros((3, len(paths), len(gates)))
    entry_credit = np.zeros_like(paths)
    scaled_totals = np.zeros(len(vertices), np.int64)
    for chunk, dag in _BrandesSearch(src, dst, len(vertices), entries).sweeps(
        depths, paths
    ):
        exit_depths[chunk], exit_paths[chunk] = dag.depth[:, exits], dag.paths[:, exits]
        gate_depths[chunk], gate_paths[chunk] = dag.depth[:, gates], dag.paths[:, gates]
        if backward:
            node_credit = dag.shares(is_gate)
            interior_credit = np.zeros_like(dag.paths)
            node_credit[:, credit_idx] = received_credit[chunk]
            np.add.at(
                interior_credit, (slice(None), local_credit_idx), local_credit[chunk]
            )
            downstream_credit = interior_credit + dag.beyond(
                node_credit + interior_credit
            )
            scaled_totals += dag.millionths(downstream_credit)
            is_shortest = (paths[chunk] > 0) & (depths[chunk] == dag.depth[:, entries])
            entry_credit[chunk] = (
                node_credit[:, entries] + downstream_credit[:, entries]
            ) * is_shortest
            gate_credit[chunk] = node_credit[:, gates] + downstream_credit[:, gates]

    build_messages = partial(_rows, block, batch)
    is_reached = gate_paths.any(axis=0)
    outputs = [
        inbox,
        build_messages(block, _GATE, names[gates], gate_paths, gate_depths)[is_reached],
    ]
    if backward:
        credit_messages = build_messages(
            arrivals["sender"], _CREDIT, arrivals["node"], entry_credit
        )
        outputs += [
            build_messages(block, _EARNED, names[gates], gate_credit)[is_reached],
            build_messages(block, _TOTAL, names[gates], scaled_totals[None, gates]),
            credit_messages[credit_messages["block"] != _NO_BLOCK],
        ]
    else:
        kinds = np.where(is_relay, _RELAY, _ARRIVAL)
        forward_messages = build_messages(
            owner_blocks[exits], kinds, names[exits], exit_paths, exit_depths - is_relay
        )
        outputs.append(forward_messages[exit_paths.any(axis=0)])
    return pd.concat(filter(len, outputs))


def _index_nodes(edges: pd.DataFrame) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the sorted node names and each edge's endpoint indexes, excluding self-loops."""
    codes, names = pd.concat([edges["src"], edges["dst"]]).factorize(sort=True)
    src, dst = np.split(codes, 2)
    order = np.lexsort((dst, src))
    order = order[src[order] != dst[order]]
    return names, src[order], dst[order]


def _to_pivot_matrix(rows: pd.DataFrame, num_pivots: int) -> np.ndarray:
    """Convert the ``amounts`` column to a matrix with one row per pivot."""
    return np.array(rows["amounts"].tolist()).reshape(len(rows), num_pivots).T


def _rows(
    sender: int,
    batch: int,
    block: ArrayLike,
    kind: ArrayLike,
    nodes: ArrayLike,
    amounts: np.ndarray,
    depths: np.ndarray | None = None,
) -> pd.DataFrame:
    """Build ``_MESSAGE_SCHEMA`` rows from matrices with one column per node."""
    depths = amounts[:0] if depths is None else depths
    return pd.DataFrame(
        {
            "block": np.full(len(nodes), block).astype(np.int32),
            "batch": batch,
            "offer": kind < _GATE,
            "kind": kind,
            "node": np.asarray(nodes),
            "sender": sender,
            "depths": pd.Series(
                list(np.ascontiguousarray(depths.T, float)), dtype=object
            ),
            "amounts": pd.Series(
                list(np.ascontiguousarray(amounts.T, float)), dtype=object
            ),
        }
    )


@dataclass(frozen=True)
class _ShortestPathDag:
    """Shortest paths from a chunk of pivots, stored as matrices of shape (pivots, nodes).

    Attributes:
        levels: Endpoints of the DAG's edges, grouped by depth and encoded as ``pivot * n + node``.
    """

    depth: np.ndarray
    paths: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    def shares(self, is_target: np.ndarray) -> np.ndarray:
        """Return the credit for a path ending at each node: 1 / path count at targets, else 0."""
        return is_target / np.maximum(self.paths, 1)

    def beyond(self, node_credit: np.ndarray) -> np.ndarray:
        """Run Brandes' backward pass, accumulating each node's credit from its descendants."""
        node_credit, downstream_credit = node_credit.ravel(), np.zeros(node_credit.size)
        for tail, head in reversed(self.levels):
            np.add.at(
                downstream_credit,
                tail,
                node_credit.take(head) + downstream_credit.take(head),
            )
        return downstream_credit.reshape(self.paths.shape)

    def millionths(self, downstream_credit: np.ndarray) -> np.ndarray:
        """Sum these pivots' dependencies on each node, in fixed point."""
        dependency = self.paths * downstream_credit * (self.depth > 0)
        return (
            (dependency * _FIXED_POINT_SCALE + _ROUNDING_THRESHOLD)
            .astype(np.int64)
            .sum(axis=0)
        )


class _BrandesSearch:
    """Brandes' forward pass over a block, whose nodes may be entered from outside at any depth."""

    def __init__(
        self, src: np.ndarray, dst: np.ndarray, nodes: int, entries: np.ndarray
    ) -> None:
        self._adjacency = Adjacency(src[src != dst], nodes)
        self._stride = (dst - src)[src != dst]
        self._nodes, self._entries = nodes, entries

    def sweeps(
        self, depths: np.ndarray, paths: np.ndarray
    ) -> Iterator[tuple[slice, _ShortestPathDag]]:
        """Yield the slice and DAG for each chunk of pivots. The inputs have one row per pivot."""
        chunk_size = math.ceil(_PAIRS_PER_SEARCH / self._nodes)
        for start in range(0, len(paths), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield chunk, self._forward(depths[chunk], paths[chunk])

    def _forward(
        self, entry_depths: np.ndarray, entry_paths: np.ndarray
    ) -> _ShortestPathDag:
        """Count shortest paths breadth-first, encoding (pivot, node) as ``pivot * n + node``."""
        n = self._nodes
        pivot, entry = np.nonzero(entry_paths)
        order = np.argsort(entry_depths[pivot, entry], kind="stable")
        pivot, entry = pivot[order], entry[order]
        seed_pairs = pivot * n + self._entries[entry]
        seed_depths = entry_depths[pivot, entry]
        seed_paths = entry_paths[pivot, entry]

        size = len(entry_paths) * n
        depth = np.zeros(size, np.int32)
        paths = np.zeros(size)
        unvisited = np.ones(size, bool)
        tail = head = np.empty(0, np.intp)
        levels, level, cursor = [], 0, 0
        while head.size or cursor < len(seed_depths):
            level = level + 1 if head.size else seed_depths[cursor]
            level_slice = slice(
                cursor, cursor := np.searchsorted(seed_depths, level, "right")
            )
            is_new = unvisited[seed_pairs[level_slice]]
            reached = np.concatenate([head, seed_pairs[level_slice][is_new]])
            np.add.at(
                paths,
                reached,
                np.concatenate([paths.take(tail), seed_paths[level_slice][is_new]]),
            )
            # Deduplicate the frontier: only one occurrence of each pair reads back its own index.
            depth[reached] = indexes = np.arange(len(reached), dtype=np.int32)
            frontier = reached.compress(depth.take(reached) == indexes)
            depth[frontier], unvisited[frontier] = level, False

            edge_idx, source_idx = self._adjacency.leaving(frontier - frontier // n * n)
            tail = frontier.take(source_idx)
            head = tail + self._stride.take(edge_idx)
            (unvisited_idx,) = unvisited.take(head).nonzero()
            tail = tail.take(unvisited_idx)
            head = head.take(unvisited_idx)
            levels.append((tail, head))
        return _ShortestPathDag(depth.reshape(-1, n), paths.reshape(-1, n), levels)
