"""Minimum-label propagation for shortest paths, earliest arrivals and reachability."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.graph.adjacency import Adjacency
from kerbside.operators.graph.blocks import BlockedGraph

_UNREACHED = np.iinfo(np.int64).max


def propagate_min_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute the minimum ``label`` with which each ``node`` can be reached, per ``scenario``.

    Args:
        edges: ``src``, ``dst``, a non-negative integer ``cost``, and the source's ``place``: any
            sort key that keeps nearby nodes together, which affects performance only. An edge
            adds its cost to a label. Two further columns are optional and nullable. With
            ``departs``, an edge accepts only labels up to that value and maps them to
            ``departs + cost``. With ``scenario``, it exists in that scenario only.
        seeds: ``scenario``, ``node`` and the node's initial ``label``.

    Scenarios, identified by strings, are independent searches that share the same jobs.
    Unreachable nodes are omitted. The edges are read several times, so pass them materialized.
    """
    for name, dtype in (("departs", "long"), ("scenario", "string")):
        if name not in edges.columns:
            edges = edges.withColumn(name, F.lit(None).cast(dtype))
    graph = BlockedGraph.cut(
        edges.select("src", "dst", "cost", "place", "departs", "scenario")
    )
    # A seed with no outgoing edges can be assigned to any block.
    initial_messages = seeds.join(graph.homes, "node", "left").select(
        "scenario",
        F.zeroifnull("block").alias("block"),
        "node",
        F.col("label").cast("long"),
        F.lit(True).alias("offer"),
    )

    def run_superstep(edges: DataFrame, labels: DataFrame) -> DataFrame:
        cogrouped = edges.groupBy("block").cogroup(labels.groupBy("block"))
        return cogrouped.applyInArrow(_relax_block, labels.schema)

    return (
        graph.settle(initial_messages, run_superstep)
        .groupBy("scenario", "node")
        .agg(F.min("label").alias("label"))
    )


def _relax_block(
    key: tuple[pa.Scalar, ...], edges: pa.Table, labels: pa.Table
) -> pa.Table:
    """Return the minimum label of each node a block has reached, and its outgoing messages."""
    block = key[0].as_py()
    node_columns = [edges["src"], edges["dst"], labels["node"]]
    nodes = pa.concat_arrays(
        [column.combine_chunks() for column in node_columns]
    ).dictionary_encode()
    src, dst, label_nodes = np.split(
        nodes.indices.to_numpy(), [len(edges), 2 * len(edges)]
    )
    cost, departs, dst_block = (
        edges[name].to_numpy() for name in ("cost", "departs", "dst_block")
    )
    label = labels["label"].to_numpy()
    is_message = labels["offer"].to_numpy()

    results = []
    for scenario in labels["scenario"].unique():
        in_scenario = pc.equal(labels["scenario"], scenario).to_numpy()
        previous_labels = np.full(len(nodes.dictionary), _UNREACHED)
        np.minimum.at(
            previous_labels,
            label_nodes[in_scenario & ~is_message],
            label[in_scenario & ~is_message],
        )
        min_labels = previous_labels.copy()
        np.minimum.at(
            min_labels,
            label_nodes[in_scenario & is_message],
            label[in_scenario & is_message],
        )

        edge_mask = pc.equal(edges["scenario"], scenario).fill_null(True).to_numpy()
        edge_arrays = (column[edge_mask] for column in (src, dst, cost, departs))
        relax(min_labels, np.flatnonzero(min_labels < previous_labels), *edge_arrays)

        reached = np.flatnonzero(min_labels < _UNREACHED)
        should_send = (dst_block != block) & (min_labels[dst] < previous_labels[dst])
        messages = np.unique(
            np.stack([dst_block[should_send], dst[should_send]]), axis=1
        )
        to_block, node = np.hstack(
            [np.stack([np.full(len(reached), block), reached]), messages]
        )
        output_columns = {
            "scenario": pa.repeat(scenario, len(node)),
            "block": to_block.astype(np.int32),
            "node": nodes.dictionary.take(node),
            "label": min_labels[node],
            "offer": to_block != block,
        }
        results.append(pa.table(output_columns))
    return pa.concat_tables(results)


def relax(
    min_labels: np.ndarray,
    frontier: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    cost: np.ndarray | None = None,
    departs: np.ndarray | None = None,
) -> None:
    """Relax edges from the ``frontier`` until convergence, updating ``min_labels`` in place."""
    adjacency = Adjacency(src, len(min_labels))
    while frontier.size:
        edge_idx, _ = adjacency.leaving(frontier)
        label = min_labels[src[edge_idx]]
        if departs is not None:
            is_feasible = ~(label > departs[edge_idx])
            edge_idx = edge_idx[is_feasible]
            label = label[is_feasible]
            has_departure = ~np.isnan(departs[edge_idx])
            label[has_departure] = departs[edge_idx[has_departure]]
        if cost is not None:
            label += cost[edge_idx]
        is_improved = label < min_labels[dst[edge_idx]]
        np.minimum.at(min_labels, dst[edge_idx[is_improved]], label[is_improved])
        frontier = np.unique(dst[edge_idx[is_improved]])
