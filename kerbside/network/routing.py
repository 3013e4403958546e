"""Shortest-path queries from an origin to every stop.

Each query is modelled as a graph for ``propagate_min_labels``. When the rider's vehicle matters,
the on-board and at-stop states are separate nodes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName, as_column
from kerbside.functions.geo import distance_m
from kerbside.functions.quantiles import lower_median
from kerbside.functions.tags import normalize_stop_tag
from kerbside.functions.times import PERIOD_HOURS, period_of_day
from kerbside.network.graph import (
    Network,
    find_walking_connections,
    with_endpoint_positions,
    with_locality_key,
)
from kerbside.operators.graph.propagation import propagate_min_labels
from kerbside.operators.graph.reach import find_reachable_pairs
from kerbside.operators.joins import look_up
from kerbside.sources.scratch import materialize

WALK_M_PER_S = 1.25

# Fallback speed for ride edges with no observed legs.
RIDE_M_PER_S = 5.0

# Fixed duration of a walking connection in timetable routing.
TIMETABLE_WALK_MS = 120_000

_LINK_KEYS = ["stop_tag1", "stop_tag2"]


def compute_min_boardings(network: Network, origin: str) -> DataFrame:
    """Compute the minimum boardings to reach each node. Walks cost 0; timetables are ignored."""
    src_stop = _state_id("node1")
    dst_stop = _state_id("node2")
    src_onboard = _state_id("node1", "direction_tag")
    dst_onboard = _state_id("node2", "direction_tag")
    walk_edges = F.array(_edge_struct(src_stop, dst_stop, 0))
    ride_edges = F.array(
        _edge_struct(src_stop, dst_onboard, 1),
        _edge_struct(src_onboard, dst_onboard, 0),
        _edge_struct(dst_onboard, dst_stop, 0),
    )
    edges = with_locality_key(network.edges, "node1", network.positions).select(
        F.inline(F.when(F.col("is_connection"), walk_edges).otherwise(ride_edges)),
        "place",
    )
    seeds = _start(network, origin, [origin]).withColumn("node", _state_id("node"))
    labels = _filter_stop_states(propagate_min_labels(materialize(edges), seeds))
    return labels.select("node", F.col("label").cast("int").alias("boardings"))


def find_fastest_paths_by_period(
    network: Network, legs: DataFrame, origin: str
) -> DataFrame:
    """Find each node's minimum travel time and predecessor for each period of the day.

    Ride edges are weighted by their median observed time in the period. Waiting time is ignored.
    """
    tree = _build_shortest_path_tree(
        _build_period_edges(network, legs), _start(network, origin, list(PERIOD_HOURS))
    )
    return tree.withColumnRenamed("scenario", "period")


def compute_accessibility(network: Network, legs: DataFrame, limit_s: int) -> DataFrame:
    """Count other nodes within ``limit_s`` and average their travel times, per period and node.

    Travel times match ``find_fastest_paths_by_period``. Nodes that reach no others are included.
    """
    endpoint_cols = (_state_id("scenario", name).alias(name) for name in ("src", "dst"))
    edges = materialize(
        _build_period_edges(network, legs).select(*endpoint_cols, "cost", "place")
    )
    reachability = (
        find_reachable_pairs(edges, limit_s)
        .groupBy("origin")
        .agg(
            F.count("*").alias("reachable_nodes"), F.avg("cost").alias("mean_travel_s")
        )
    )
    return (
        network.nodes()
        .select(F.explode(F.lit(list(PERIOD_HOURS))).alias("period"), "node")
        .join(reachability, _state_id("period", "node") == F.col("origin"), "left")
        .fillna({"reachable_nodes": 0})
        .drop("origin")
    )


def find_blocked_links(legs: DataFrame, slow_legs: DataFrame) -> DataFrame:
    """Find the stop tag pairs whose most recent leg was abnormally slow."""
    latest = legs.groupBy(*_LINK_KEYS).agg(F.max("depart_time").alias("depart_time"))
    return latest.join(slow_legs, [*_LINK_KEYS, "depart_time"], "left_semi").select(
        *_LINK_KEYS
    )


def compute_detours(
    network: Network, legs: DataFrame, closed_links: DataFrame, origin: str
) -> DataFrame:
    """Compare travel times to each node with and without the ride edges in ``closed_links``.

    Walk edges stay open. Nodes made unreachable by the closures have null rerouting results.
    """
    weighted_edges = _build_weighted_edges(
        network, legs.withColumn("scenario", F.lit("normal")), ["normal"]
    )
    is_closed = F.col("closed") & F.col("is_connection").isNull()
    edge_scenarios = F.when(is_closed, F.lit(["normal"])).otherwise(
        F.lit(["normal", "rerouted"])
    )
    edges = look_up(
        weighted_edges,
        closed_links.withColumn("closed", F.lit(True)),
        _LINK_KEYS,
        "left",
    )
    tree = _build_shortest_path_tree(
        edges.withColumn("scenario", F.explode(edge_scenarios)),
        _start(network, origin, ["normal", "rerouted"]),
    )

    def get_scenario_value(scenario: str, column: str) -> Column:
        return F.min(F.when(F.col("scenario") == scenario, F.col(column)))

    normal_s = get_scenario_value("normal", "travel_s")
    rerouted_s = get_scenario_value("rerouted", "travel_s")
    return tree.groupBy("node").agg(
        normal_s.alias("normal_s"),
        rerouted_s.alias("rerouted_s"),
        (rerouted_s - normal_s).alias("extra_s"),
        get_scenario_value("rerouted", "previous_node").alias("previous_node"),
    )


def compute_earliest_arrivals(
    timetable: DataFrame,
    positions: DataFrame,
    origin: str,
    departures_ms: Sequence[int],
) -> DataFrame:
    """Compute the earliest arrival at each node on one day's timetable, per departure time.

    A rider may board a block at any scheduled stop and alight at any later one. Only consecutive
    stop times are linked, which keeps the graph linear in the size of the timetable.
    """
    block_keys = ["route_tag", "block_id"]
    time = F.col("epoch_time")
    next_time = F.col("next_time")
    stop_times = timetable.dropna(subset=block_keys).select(
        *block_keys, time, normalize_stop_tag("stop_tag").alias("node")
    )
    # Each window partition holds only the distinct times of one vehicle's day.
    block_times = (
        stop_times.select(*block_keys, time)
        .distinct()
        .withColumn(
            "next_time",
            F.lead(time).over(Window.partitionBy(*block_keys).orderBy(time)),
        )
    )

    at_stop = _state_id("node")
    onboard = _state_id(*block_keys, time)
    next_onboard = _state_id(*block_keys, next_time)
    alight_edges = F.array(_edge_struct(onboard, at_stop, 0))
    onward_edges = F.array(
        _edge_struct(at_stop, next_onboard, next_time - time, departs=time),
        _edge_struct(onboard, next_onboard, next_time - time),
    )
    transitions = F.when(next_time.isNull(), alight_edges).otherwise(
        F.concat(alight_edges, onward_edges)
    )
    ride_edges = (
        stop_times.distinct()
        .join(block_times, [*block_keys, "epoch_time"])
        .select("node", F.inline(transitions))
    )
    walk_edges = (
        find_walking_connections(positions)
        .select(
            normalize_stop_tag("stop1").alias("node"),
            normalize_stop_tag("stop2").alias("other"),
        )
        .select(
            "node",
            F.inline(
                F.array(_edge_struct(at_stop, _state_id("other"), TIMETABLE_WALK_MS))
            ),
        )
    )

    edges = materialize(
        with_locality_key(ride_edges.unionByName(walk_edges), "node", positions).drop(
            "node"
        )
    )
    departure = F.explode(F.lit(sorted(set(departures_ms)))).alias("label")
    seeds = timetable.sparkSession.range(1).select(
        _state_id(F.lit(origin)).alias("node"), departure
    )
    labels = propagate_min_labels(
        edges, seeds.withColumn("scenario", F.col("label").cast("string"))
    )
    return _filter_stop_states(labels).select(
        F.col("scenario").cast("long").alias("depart_ms"),
        "node",
        F.col("label").alias("arrival_ms"),
    )


def _build_period_edges(network: Network, legs: DataFrame) -> DataFrame:
    legs_by_period = legs.withColumn("scenario", period_of_day("depart_time"))
    return _build_weighted_edges(network, legs_by_period, list(PERIOD_HOURS))


def _build_weighted_edges(
    network: Network, legs: DataFrame, scenarios: list[str]
) -> DataFrame:
    """Return the usable edges per scenario, with ``cost`` in seconds from that scenario's legs."""
    median_times = legs.groupBy("scenario", *_LINK_KEYS).agg(
        lower_median("travel_s").alias("observed_s")
    )
    edges = with_endpoint_positions(network.edges, network.positions, "left")
    edges = with_locality_key(edges, "node1", network.positions)
    edges = edges.withColumn("scenario", F.explode(F.lit(scenarios)))

    length_m = distance_m("lat1", "lon1", "lat2", "lon2")
    ride_s = F.coalesce("observed_s", length_m / RIDE_M_PER_S)
    travel_s = F.ceil(
        F.when(F.col("is_connection"), length_m / WALK_M_PER_S).otherwise(ride_s)
    )
    return (
        look_up(edges, median_times, ["scenario", *_LINK_KEYS], "left")
        .filter(travel_s.isNotNull())
        .withColumn("cost", F.greatest(travel_s, F.lit(1)))
        .withColumnsRenamed({"node1": "src", "node2": "dst"})
    )


def _build_shortest_path_tree(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the minimum ``travel_s`` per scenario and node; ties use the lowest ``previous_node``."""
    edges = materialize(edges.select("scenario", "src", "dst", "cost", "place"))
    times = materialize(
        propagate_min_labels(edges, seeds).toDF("scenario", "node", "travel_s")
    )
    candidate_edges = edges.join(
        times.toDF("scenario", "src", "at_src"), ["scenario", "src"]
    )
    best_src = F.min(F.struct(F.col("at_src") + F.col("cost"), "src"))["src"]
    predecessors = candidate_edges.groupBy("scenario", F.col("dst").alias("node")).agg(
        best_src.alias("via")
    )
    # Every edge costs at least one second, so only the origin has zero travel time.
    previous_node = F.when(F.col("travel_s") > 0, F.col("via")).alias("previous_node")
    return times.join(predecessors, ["scenario", "node"], "left").select(
        *times.columns, previous_node
    )


def _start(network: Network, origin: str, scenarios: list[str]) -> DataFrame:
    """Seed the origin with label 0 in each scenario. Return no rows if the origin has no edges."""
    scenario = F.explode(F.lit(scenarios)).alias("scenario")
    origin_node = network.nodes().filter(F.col("node") == origin)
    return origin_node.select(scenario, "node", F.lit(0).alias("label"))


def _state_id(*parts: ColumnOrName) -> Column:
    """Encode a rider state as a JSON array. An at-stop state has one part: the stop's node."""
    return F.to_json(F.array(*(as_column(part).cast("string") for part in parts)))


def _filter_stop_states(labels: DataFrame) -> DataFrame:
    parts = F.from_json("node", "array<string>")
    return labels.filter(F.size(parts) == 1).withColumn("node", parts[0])


def _edge_struct(
    src: Column, dst: Column, cost: Column | int, departs: Column | None = None
) -> Column:
    return F.struct(
        src.alias("src"),
        dst.alias("dst"),
        F.lit(cost).cast("long").alias("cost"),
        F.lit(departs).cast("long").alias("departs"),
    )
