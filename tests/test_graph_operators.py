import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.network import queries
from kerbside.operators.graph.betweenness import betweenness, compute_pivot_count
from kerbside.operators.graph.blocks import BlockedGraph
from kerbside.operators.graph.components import connected_components, strong_components
from kerbside.operators.graph.pagerank import pagerank
from kerbside.operators.graph.propagation import propagate_min_labels
from kerbside.operators.graph.reach import _relax_block, find_reachable_pairs
from kerbside.session import GROUP_LIMIT_SETTING
from tests import brute_force
from tests.support import assert_same_rows, physical_plan, collect_sorted_tuples


def name(number: int) -> str:
    return f"n{number:04d}"


def make_graph_dataframes(spark, edges):
    """Build (node names, edges, nodes DataFrame, edges DataFrame) from pairs of node numbers."""
    edges = {(name(a), name(b)) for a, b in edges if a != b}
    nodes = {node for edge in edges for node in edge} | {"alone"}
    nodes_df = spark.createDataFrame(
        pd.DataFrame({"node": sorted(nodes), "place": sorted(nodes)})
    )
    return (
        nodes,
        edges,
        nodes_df,
        spark.createDataFrame(pd.DataFrame(edges, columns=["src", "dst"])),
    )


def make_skewed_graph(seed: int, num_nodes: int = 60) -> list[tuple[int, int]]:
    """Generate random edges, about a third of which have node 0 as their source."""
    rng = random.Random(seed)
    random_edges = [
        (rng.randrange(num_nodes), rng.randrange(num_nodes))
        for _ in range(2 * num_nodes - 20)
    ]
    return random_edges + [(0, dst) for dst in range(10, num_nodes)]


def test_min_labels_match_dijkstra_when_hub_spans_blocks(spark, any_group_limit):
    rng = random.Random(6)
    edges = [
        (name(a), name(b), rng.randrange(9), rng.choice([None, None, "x", "y"]))
        for a, b in make_skewed_graph(6)
    ]
    edges_df = spark.createDataFrame(
        pd.DataFrame(edges, columns=["src", "dst", "cost", "scenario"])
    )
    seeds = [("x", name(0), 0), ("y", name(3), 5), ("y", "nowhere", 1)]
    result_df = propagate_min_labels(
        edges_df.withColumn("place", F.col("src")),
        spark.createDataFrame(seeds, ["scenario", "node", "label"]),
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [
            (scenario, node, label + cost)
            for scenario, source, label in seeds
            for scenario_edges in [
                [edge[:3] for edge in edges if edge[3] in (None, scenario)]
            ]
            for node, cost in brute_force.dijkstra(scenario_edges, source).items()
        ],
    )


def test_reachable_pairs_match_dijkstra_when_hub_spans_blocks(spark, set_conf):
    set_conf(GROUP_LIMIT_SETTING, 30)
    rng = random.Random(12)
    edges = [(name(a), name(b), rng.randrange(1, 9)) for a, b in make_skewed_graph(12)]
    edges_df = spark.createDataFrame(
        pd.DataFrame(edges, columns=["src", "dst", "cost"])
    )
    result_df = find_reachable_pairs(edges_df.withColumn("place", F.col("src")), 10)
    assert collect_sorted_tuples(result_df, "origin", "node", "cost") == sorted(
        (origin, node, cost)
        for origin in map(name, range(60))
        for node, cost in brute_force.dijkstra(edges, origin).items()
        if 0 < cost <= 10
    )


def test_relax_block_emits_one_offer_per_pair_for_large_station():
    # The first quarter of 400 fully connected stops, 13 of which are origins.
    pairs = [(a, b) for a in range(100) for b in range(400) if a != b]
    edges = [
        {"src": name(a), "dst": name(b), "cost": 60, "dst_block": b // 100}
        for a, b in pairs
    ]
    seeds = [
        {"origin": name(n), "node": name(n), "cost": 0, "offer": True}
        for n in range(13)
    ]
    tables = map(pa.Table.from_pylist, (edges, seeds))
    result = _relax_block(900, (pa.scalar(0), pa.scalar(0)), *tables)
    offers = collect_sorted_tuples(
        result.filter(result["offer"]), "origin", "node", "block", "cost"
    )
    assert offers == [
        (name(a), name(b), b // 100, 60) for a in range(13) for b in range(100, 400)
    ]


def test_pivot_count_grows_smoothly_with_node_count():
    counts = [compute_pivot_count(num_nodes, 0.05) for num_nodes in range(3, 6000)]
    assert {next_count - count for count, next_count in zip(counts, counts[1:])} == {
        0,
        1,
    }
    assert (
        compute_pivot_count(10**9, 0.05) < 6000
        and compute_pivot_count(10**9, 0) == 10**9
    )


def test_scheduled_edge_is_traversable_until_departure(spark):
    edges = [
        ("a", "missed", 5, 9, 0),
        ("a", "just", 5, 10, 0),
        ("just", "waited", 1, 100, 0),
    ]
    result_df = propagate_min_labels(
        spark.createDataFrame(edges, ["src", "dst", "cost", "departs", "place"]),
        spark.createDataFrame([("s", "a", 10)], ["scenario", "node", "label"]),
    )
    assert collect_sorted_tuples(result_df, "node", "label") == [
        ("a", 10),
        ("just", 15),
        ("waited", 101),
    ]


def test_long_chain_is_one_connected_component(spark):
    chain = [(i, i + 1) for i in range(2999)]
    *_, nodes_df, edges_df = make_graph_dataframes(
        spark, chain + [(b, a) for a, b in chain]
    )
    sizes_df = (
        connected_components(nodes_df, edges_df)
        .select("component_id", "component_size")
        .distinct()
    )
    assert collect_sorted_tuples(sizes_df) == [("alone", 1), (name(0), 3000)]


def test_strong_components_of_directed_chain_with_cycles(spark, set_conf):
    set_conf(GROUP_LIMIT_SETTING, 70)
    chain = [(i, i + 1) for i in range(160)] + [(i + 3, i) for i in range(0, 150, 7)]
    nodes, edges, nodes_df, edges_df = make_graph_dataframes(spark, chain)
    result_df = strong_components(nodes_df, edges_df)
    assert_same_rows(
        collect_sorted_tuples(result_df), brute_force.strong_components(nodes, edges)
    )


def test_pagerank_is_within_tolerance_with_hub_and_dangling_nodes(
    spark, any_group_limit
):
    nodes, edges, nodes_df, edges_df = make_graph_dataframes(
        spark, make_skewed_graph(7)
    )
    scores = dict(collect_sorted_tuples(pagerank(nodes_df, edges_df), "node", "score"))
    assert scores == pytest.approx(brute_force.pagerank(nodes, edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_betweenness_with_zero_max_error_is_exact_when_hub_spans_blocks(
    spark, any_group_limit
):
    nodes, edges, nodes_df, edges_df = make_graph_dataframes(
        spark, make_skewed_graph(8)
    )
    scores = dict(collect_sorted_tuples(betweenness(nodes_df, edges_df, max_error=0)))
    assert scores == pytest.approx(brute_force.betweenness(nodes, edges), abs=1e-9)


def test_sampled_betweenness_meets_tolerance_is_deterministic_and_preserves_zeros(
    spark,
):
    rng = random.Random(9)
    tree = [(i, rng.randrange(i)) for i in range(1, 600)]
    nodes, edges, nodes_df, edges_df = make_graph_dataframes(
        spark, tree + [(b, a) for a, b in tree]
    )
    exact = brute_force.betweenness(nodes, edges)
    sampled = dict(
        collect_sorted_tuples(betweenness(nodes_df, edges_df, max_error=0.2))
    )
    assert sampled == pytest.approx(exact, abs=0.2)
    assert sampled != pytest.approx(exact, abs=1e-6)
    assert all(sampled[node] == 0 for node in nodes if exact[node] == 0)
    rerun_df = betweenness(
        nodes_df.repartition(3), edges_df.repartition(5), max_error=0.2
    )
    assert dict(collect_sorted_tuples(rerun_df)) == sampled


def test_sample_network_centrality_matches_brute_force(spark, sample):
    network = brute_force.network(sample)
    pagerank_scores = dict(
        collect_sorted_tuples(queries.stop_importance(spark, sample), "node", "score")
    )
    assert pagerank_scores == pytest.approx(brute_force.pagerank(*network), rel=0.01)
    betweenness_scores = dict(
        collect_sorted_tuples(queries.critical_stops(spark, sample, max_error=0))
    )
    assert betweenness_scores == pytest.approx(
        brute_force.betweenness(*network), abs=1e-9
    )


@pytest.mark.parametrize("query", [queries.fewest_boardings, queries.critical_stops])
def test_superstep_reads_only_active_blocks(
    spark, small_sample, set_conf, monkeypatch, query
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    original_settle = BlockedGraph.settle
    blocks_per_step = []

    def settle_spy(graph, offers, step):
        def checked_step(edges_df, state_df):
            active_blocks = {
                str(block)
                for (block,) in collect_sorted_tuples(state_df.where("offer"), "block")
            }
            assert re.search(r"PartitionFilters: \[[^]]*block", physical_plan(edges_df))
            state_partitions = set(
                re.findall(
                    r"(step-\w+)/shelf=state(\d+)", " ".join(state_df.inputFiles())
                )
            )
            assert (
                len(state_partitions) <= len(active_blocks)
                and {block for _, block in state_partitions} <= active_blocks
            )
            blocks_per_step.append(active_blocks)
            return step(edges_df, state_df)

        return original_settle(graph, offers, checked_step)

    monkeypatch.setattr(BlockedGraph, "settle", settle_spy)
    query(spark, small_sample)
    assert len(set().union(*blocks_per_step)) > 1


def test_reachability_stores_labels_per_block_not_per_origin(spark, monkeypatch):
    original_settle = BlockedGraph.settle
    state_row_counts = []

    def settle_spy(graph, offers, step):
        state_df = original_settle(graph, offers, step)
        state_row_counts.append(state_df.count())
        return state_df

    monkeypatch.setattr(BlockedGraph, "settle", settle_spy)
    ring = [(name(n), name((n + 1) % 2000), 1, n) for n in range(2000)]
    edges_df = spark.createDataFrame(
        pd.DataFrame(ring, columns=["src", "dst", "cost", "place"])
    )
    per_origin_df = (
        find_reachable_pairs(edges_df, 100)
        .groupBy("origin")
        .agg(F.count("*"), F.sum("cost"))
    )
    assert collect_sorted_tuples(per_origin_df) == [
        (name(n), 100, 5050) for n in range(2000)
    ]
    assert sum(state_row_counts) < 2000 * 100 / 10


def brandes_dependencies(edges: set[tuple[str, str]], pivots: list[str]) -> Counter:
    """Sum each node's Brandes dependency scores over the given pivots."""
    adjacency, totals = defaultdict(list), Counter()
    for a, b in edges:
        adjacency[a].append(b)
    for pivot in pivots:
        bfs_order, depth, path_counts, dependencies = (
            [pivot],
            {pivot: 0},
            Counter([pivot]),
            Counter(),
        )
        for a in bfs_order:
            for b in adjacency[a]:
                if b not in depth:
                    depth[b] = depth[a] + 1
                    bfs_order.append(b)
                path_counts[b] += path_counts[a] * (depth[b] == depth[a] + 1)
        for a in reversed(bfs_order[1:]):
            successors = (b for b in adjacency[a] if depth[b] == depth[a] + 1)
            dependencies[a] = sum(
                path_counts[a] / path_counts[b] * (1 + dependencies[b])
                for b in successors
            )
        totals.update(dependencies)
    return totals


def test_betweenness_iterates_on_reduced_graph_and_preserves_shortest_paths(
    spark, monkeypatch
):
    original_settle = BlockedGraph.settle
    edge_counts = []

    def settle_spy(graph, offers, step):
        edge_counts.append(graph.edges.count())
        return original_settle(graph, offers, step)

    monkeypatch.setattr(BlockedGraph, "settle", settle_spy)
    # Five clusters of 300 stops, with their hubs connected in a ring.
    rng, hubs = random.Random(3), range(0, 1500, 300)
    pairs = [
        (hub + n, hub + rng.randrange(n))
        for hub in hubs
        for n in [*range(1, 300), 280, 290]
    ]
    pairs += [(hub, (hub + 300) % 1500) for hub in hubs]
    nodes, edges, nodes_df, edges_df = make_graph_dataframes(
        spark, pairs + [(b, a) for a, b in pairs]
    )
    nodes_df = nodes_df.withColumn(
        "place", F.when(~F.col("node").endswith("77"), F.col("place"))
    )
    scores = dict(collect_sorted_tuples(betweenness(nodes_df, edges_df, max_error=0.3)))

    n = len(nodes)
    pivot_count = compute_pivot_count(len(nodes), 0.3)
    pivots_df = nodes_df.orderBy(F.xxhash64("node"), "node").limit(pivot_count)
    dependencies = brandes_dependencies(
        edges, [node for (node,) in collect_sorted_tuples(pivots_df, "node")]
    )
    scale = n / (pivot_count * (n - 1) * (n - 2))
    assert scores == pytest.approx(
        {node: dependencies[node] * scale for node in nodes}, abs=1e-9
    )
    assert max(edge_counts) < len(edges) / 2
