"""Connected and strongly connected components.

Both take ``nodes`` with a ``place`` column (see ``propagate_min_labels``) and ``links`` between
them, and return every ``node`` with the smallest node of its component and the component's size.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.graph.propagation import propagate_min_labels, relax
from kerbside.operators.joins import look_up
from kerbside.session import get_group_limit
from kerbside.sources.scratch import ScratchTable, materialize, materialize_and_measure


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Find the connected components of a graph whose links are given in both directions."""
    nodes = _with_random_ranks(nodes)
    min_labels = propagate_min_labels(
        materialize(_build_zero_cost_edges(nodes, links, "along")),
        _build_seed_labels(nodes, "along"),
    )
    return _name_components(
        materialize(min_labels.select("node", F.col("label").alias("component")))
    )


def strong_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Find the strongly connected components of a directed graph.

    Minimum ranks are propagated forward and backward. A node whose two labels are equal belongs
    to that rank's component. Nodes that differ in either label cannot share a component, so the
    rest of the graph splits into independent subgraphs. Those that fit in one task are solved
    locally with the same algorithm, and larger ones go through another iteration.
    """
    spark = nodes.sparkSession
    group_limit = get_group_limit(nodes.sparkSession)
    unresolved_nodes = nodes = _with_random_ranks(nodes)
    assignments = ScratchTable(spark)
    while True:
        min_ranks = _propagate_min_ranks(unresolved_nodes, links)
        is_resolved = F.col("part.along") == F.col("part.against")
        assignments.append(
            min_ranks.where(is_resolved).select(
                "node", F.col("part.along").alias("component")
            )
        )

        links, metrics = _filter_intra_partition_links(
            links, min_ranks.where(~is_resolved).join(nodes, "node")
        )
        if not metrics["links"]:
            break
        bucket = F.pmod(
            F.xxhash64("part"), F.lit(math.ceil(4 * metrics["links"] / group_limit) + 1)
        )
        small_subgraphs = links.where(F.col("part_links") <= group_limit).groupBy(
            bucket
        )
        assignments.append(
            small_subgraphs.applyInPandas(
                _find_local_components, "node string, component long"
            )
        )
        if metrics["largest_part"] <= group_limit:
            break
        links = links.where(F.col("part_links") > group_limit).select("src", "dst")
        endpoints = links.select(F.explode(F.array("src", "dst")).alias("node"))
        unresolved_nodes = nodes.join(endpoints.distinct(), "node")

    # A node left without links forms a singleton component.
    all_nodes = nodes.join(assignments.read(), "node", "left")
    component = F.coalesce("component", "rank").alias("component")
    return _name_components(all_nodes.select("node", component))


def _with_random_ranks(nodes: DataFrame) -> DataFrame:
    """Add a unique ``rank``. Ranking in hash order splits a chain of nodes in few iterations."""
    shuffled = nodes.repartition("node").sortWithinPartitions(
        F.xxhash64("node"), "node"
    )
    return materialize(shuffled.withColumn("rank", F.monotonically_increasing_id()))


def _build_zero_cost_edges(
    nodes: DataFrame, links: DataFrame, scenario: str
) -> DataFrame:
    edges = links.join(nodes.select(F.col("node").alias("src"), "place"), "src")
    return edges.withColumns({"scenario": F.lit(scenario), "cost": F.lit(0)})


def _build_seed_labels(nodes: DataFrame, *scenarios: str) -> DataFrame:
    scenario = F.explode(F.lit(list(scenarios))).alias("scenario")
    return nodes.select(scenario, "node", F.col("rank").alias("label"))


def _propagate_min_ranks(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each node's ``part``: the minimum ranks propagated to it forward and backward."""
    reversed_links = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges = _build_zero_cost_edges(nodes, links, "along").unionByName(
        _build_zero_cost_edges(nodes, reversed_links, "against")
    )
    min_rank_aggs = [
        F.min(F.when(F.col("scenario") == scenario, F.col("label"))).alias(scenario)
        for scenario in ("along", "against")
    ]
    labels = propagate_min_labels(
        materialize(edges), _build_seed_labels(nodes, "along", "against")
    )
    return materialize(
        labels.groupBy("node").agg(F.struct(*min_rank_aggs).alias("part"))
    )


def _filter_intra_partition_links(
    links: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, dict]:
    """Keep links whose endpoints share a ``part``, adding their ranks and the part's link count."""

    def select_endpoint(endpoint: str) -> DataFrame:
        return nodes.select("node", "rank", "part").toDF(
            endpoint, f"{endpoint}_rank", "part"
        )

    internal_links = look_up(
        look_up(links, select_endpoint("src"), "src"),
        select_endpoint("dst"),
        ["dst", "part"],
    )
    link_counts = internal_links.groupBy("part").agg(F.count("*").alias("part_links"))
    return materialize_and_measure(
        look_up(internal_links, link_counts, "part"),
        links=F.count("*"),
        largest_part=F.max("part_links"),
    )


def _find_local_components(links: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([links["src"], links["dst"]]))
    src, dst = np.split(codes, 2)
    rank = np.empty(len(nodes), np.int64)
    rank[codes] = pd.concat([links["src_rank"], links["dst_rank"]])
    component = rank.copy()
    while src.size:
        forward, backward = rank.copy(), rank.copy()
        relax(forward, np.unique(src), src, dst)
        relax(backward, np.unique(dst), dst, src)
        is_resolved = forward == backward
        component = np.where(is_resolved, np.minimum(component, forward), component)
        unresolved = (
            ~is_resolved[src]
            & (forward[src] == forward[dst])
            & (backward[src] == backward[dst])
        )
        src, dst = src[unresolved], dst[unresolved]
    return pd.DataFrame({"node": nodes, "component": component})


def _name_components(assignments: DataFrame) -> DataFrame:
    component_stats = assignments.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return look_up(assignments, component_stats, "component").drop("component")
