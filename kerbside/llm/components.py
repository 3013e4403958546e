"""Connected components for graphs whose integer node ids have no locality to exploit."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import coalesce_batches
from kerbside.operators.joins import look_up
from kerbside.session import get_group_limit
from kerbside.sources.scratch import materialize, materialize_and_measure

_LINK_BYTES = 16


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edges with a member of its ``component``.

    The graph is contracted iteratively. Each block of edges contracts its local components to one
    root each, and roots that share a node are connected in the next, smaller graph. Roots are
    chosen by hash, so the iteration count is roughly logarithmic even for a path graph. Blocks are
    bounded and partitioned round-robin, so high-degree nodes and huge components cause no skew.
    """
    spark = edges_df.sparkSession
    limit = get_group_limit(edges_df.sparkSession)
    levels = []
    while True:
        edges_df, stats = materialize_and_measure(edges_df, links=F.count("*"))
        if not stats["links"]:
            break
        contract = partial(_contract, block_links=limit, salt=len(levels))
        partitioned_df = edges_df.repartition(math.ceil(stats["links"] / limit))
        roots_df = materialize(
            partitioned_df.mapInArrow(contract, "node long, root long")
        )
        if 2 * stats["links"] <= limit:
            # All edges fit in one block, so no two roots share a node.
            levels.append(roots_df.toDF("node", "component"))
            break
        level_df = roots_df.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(level_df)
        overlap_df = look_up(roots_df, level_df, "node").where(
            F.col("root") != F.col("component")
        )
        edges_df = (
            overlap_df.select("root", "component").toDF("left", "right").distinct()
        )

    labels_df = (
        levels.pop() if levels else spark.range(0).selectExpr("id node", "id component")
    )
    for level_df in reversed(levels):
        merged_df = look_up(
            level_df, labels_df.toDF("component", "merged"), "component", "left"
        )
        labels_df = merged_df.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels_df


def _contract(
    batches: Iterator[pa.RecordBatch], block_links: int, salt: int
) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, block_links * _LINK_BYTES):
        endpoints = np.concatenate(
            [block["left"].to_numpy(), block["right"].to_numpy()]
        )
        nodes = pd.unique(endpoints)
        nodes = nodes[np.argsort(pd.util.hash_array(nodes ^ salt))]
        left, right = np.split(pd.Index(nodes).get_indexer(endpoints), 2)
        roots = min_component_labels(len(nodes), left, right)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
