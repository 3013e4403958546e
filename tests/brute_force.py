"""Single-machine reference implementations of the network queries, to verify the Spark jobs."""

import heapq
import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable

import numpy as np

from tests.support import run_sql_definition, records

ORIGIN = "5000"
Links = set[tuple[str, str]]


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_373_000
        * math.asin(min(1.0, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def nearest_rank_quantile(values: list, probability: float):
    return sorted(values)[max(math.ceil(probability * len(values) - 1e-9), 1) - 1]


def dijkstra(edges: Iterable[tuple[Hashable, Hashable, int]], start: Hashable) -> dict:
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    distances, queue = {}, [(0, start)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for dst, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, dst))
    return distances


def strong_components(nodes: set[str], links: Links) -> list[tuple]:
    forward = [(a, b, 0) for a, b in links]
    backward = [(b, a, 0) for a, b in links]
    rows, unassigned = [], set(nodes)
    while unassigned:
        root = min(unassigned)
        members = dijkstra(forward, root).keys() & dijkstra(backward, root).keys()
        rows += [(node, root, len(members)) for node in members]
        unassigned -= members
    return rows


def pagerank(nodes: set[str], links: Links) -> dict[str, float]:
    index = {node: i for i, node in enumerate(sorted(nodes))}
    n = len(index)
    adjacency = np.zeros((n, n))
    for src, dst in links:
        adjacency[index[dst], index[src]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(index, scores))


def betweenness(nodes: set[str], links: Links) -> dict[str, float]:
    adjacency = defaultdict(list)
    for src, dst in links:
        adjacency[src].append(dst)
    centrality = dict.fromkeys(nodes, 0.0)
    for source in nodes:
        depth, path_counts, queue = (
            {source: 0},
            defaultdict(int, {source: 1}),
            deque([source]),
        )
        while queue:
            node = queue.popleft()
            for neighbour in adjacency[node]:
                if neighbour not in depth:
                    depth[neighbour] = depth[node] + 1
                    queue.append(neighbour)
                if depth[neighbour] == depth[node] + 1:
                    path_counts[neighbour] += path_counts[node]
        dependency = {}
        for node in reversed(depth):
            successors = [
                neighbour
                for neighbour in adjacency[node]
                if depth[neighbour] == depth[node] + 1
            ]
            dependency[node] = sum(
                path_counts[node] / path_counts[s] * (1 + dependency[s])
                for s in successors
            )
            if node != source:
                centrality[node] += dependency[node] / (
                    (len(nodes) - 1) * (len(nodes) - 2)
                )
    return centrality


def network(data_dir: str) -> tuple[set[str], Links]:
    pairs = {
        (edge["node1"], edge["node2"]) for edge in _rows("transit_graph", data_dir)
    }
    return {node for pair in pairs for node in pair}, {
        (a, b) for a, b in pairs if a != b
    }


def network_components(data_dir: str) -> list[tuple]:
    return strong_components(*network(data_dir))


def fewest_boardings(data_dir: str) -> list[tuple]:
    """Find the minimum boardings to each node by breadth-first search, one boarding per level."""
    by_direction = defaultdict(list)
    for edge in _rows("transit_graph", data_dir):
        by_direction[edge["direction_tag"]].append((edge["node1"], edge["node2"], 0))

    def find_reachable(nodes: set[str], direction: str | None) -> set[str]:
        source_edges = [("*", node, 0) for node in nodes]
        return dijkstra(by_direction[direction] + source_edges, "*").keys() - {"*"}

    min_boardings, boardings = {}, 0
    frontier = find_reachable({ORIGIN} & network(data_dir)[0], None)
    while frontier:
        min_boardings |= dict.fromkeys(frontier, boardings)
        reached_by_ride = set().union(
            *(find_reachable(frontier, direction) for direction in list(by_direction))
        )
        frontier, boardings = (
            find_reachable(reached_by_ride, None) - min_boardings.keys(),
            boardings + 1,
        )
    return list(min_boardings.items())


def _edges_by_period(data_dir: str) -> dict[str, list[dict]]:
    period_hours = {
        "am_peak": range(6, 10),
        "midday": range(10, 15),
        "pm_peak": range(15, 19),
    }
    period_hours["off_peak"] = [*range(6), *range(19, 24)]
    legs = _rows("leg_travel_times", data_dir)
    return {
        period: _build_weighted_edges(
            data_dir, [leg for leg in legs if leg["depart_time"].hour in hours]
        )
        for period, hours in period_hours.items()
    }


def fastest_routes(data_dir: str) -> list[tuple]:
    return [
        (period, node, *tree_entry)
        for period, edges in _edges_by_period(data_dir).items()
        for node, tree_entry in _build_shortest_path_tree(data_dir, edges).items()
    ]


def stop_accessibility(data_dir: str) -> list[tuple]:
    rows, nodes = [], network(data_dir)[0]
    for period, edges in _edges_by_period(data_dir).items():
        edge_list = [(edge["node1"], edge["node2"], edge["cost"]) for edge in edges]
        for node in nodes:
            costs = [
                cost for cost in dijkstra(edge_list, node).values() if 0 < cost <= 900
            ]
            rows.append(
                (period, node, len(costs), sum(costs) / len(costs) if costs else None)
            )
    return rows


def reroute_around_anomalies(data_dir: str) -> list[tuple]:
    legs = _rows("leg_travel_times", data_dir)
    legs.sort(key=lambda leg: leg["depart_time"])
    latest_departures = {_stop_tag_pair(leg): leg["depart_time"] for leg in legs}
    slow_legs = _rows("slow_leg_anomalies", data_dir)
    blocked = {
        _stop_tag_pair(leg)
        for leg in slow_legs
        if leg["depart_time"] == latest_departures[_stop_tag_pair(leg)]
    }
    edges = _build_weighted_edges(data_dir, legs)
    open_edges = [
        edge
        for edge in edges
        if edge["is_connection"] or _stop_tag_pair(edge) not in blocked
    ]
    rerouted_tree = _build_shortest_path_tree(data_dir, open_edges)
    rows = []
    for node, (normal_s, _) in _build_shortest_path_tree(data_dir, edges).items():
        rerouted_s, predecessor = rerouted_tree.get(node, (None, None))
        extra_s = rerouted_s - normal_s if node in rerouted_tree else None
        rows.append((node, normal_s, rerouted_s, extra_s, predecessor))
    return rows


def earliest_arrival(data_dir: str) -> list[tuple]:
    """Compute earliest arrivals by relaxing every block and walking transfer until convergence."""
    blocks = defaultdict(list)
    for cell in _rows("current_cells", data_dir):
        if cell["service_class"] == "wkd" and cell["block_id"] is not None:
            stop_time = cell["epoch_time"], _normalise_stop_tag(cell["stop_tag"])
            blocks[cell["route_tag"], cell["block_id"]].append(stop_time)
    transfers = {
        (_normalise_stop_tag(c["stop1"]), _normalise_stop_tag(c["stop2"]))
        for c in _rows("stop_connections", data_dir)
    }

    rows = []
    for depart_ms in (25_200_000, 43_200_000, 61_200_000):
        arrivals, previous_arrivals = {ORIGIN: depart_ms}, None
        while arrivals != previous_arrivals:
            previous_arrivals = dict(arrivals)
            candidates = [
                (arrivals[a] + 120_000, b) for a, b in transfers if a in arrivals
            ]
            for stop_times in blocks.values():
                boarding_times = [
                    time
                    for time, node in stop_times
                    if arrivals.get(node, math.inf) <= time
                ]
                candidates += [
                    stop_time
                    for stop_time in stop_times
                    if boarding_times and stop_time[0] > min(boarding_times)
                ]
            for time, node in candidates:
                arrivals[node] = min(time, arrivals.get(node, time))
        rows += [(depart_ms, node, time) for node, time in arrivals.items()]
    return rows


def _rows(name: str, data_dir: str) -> list[dict]:
    return records(run_sql_definition(name, data_dir))


def _normalise_stop_tag(tag: str) -> str:
    return tag.replace("_IB", "").replace("_OB", "").replace("_ar", "")


def _stop_tag_pair(row: dict) -> tuple[str, str]:
    return row["stop_tag1"], row["stop_tag2"]


def _build_weighted_edges(data_dir: str, legs: list[dict]) -> list[dict]:
    tags = _rows("normalize_stop_nodes", data_dir)
    positions = {
        tag["stop_tag"]: (tag["lat"], tag["lon"])
        for tag in tags
        if tag["position_count"]
    }
    travel_times = defaultdict(list)
    for leg in legs:
        travel_times[_stop_tag_pair(leg)].append(leg["travel_s"])

    weighted_edges = []
    for edge in _rows("transit_graph", data_dir):
        if not edge["is_connection"] and _stop_tag_pair(edge) in travel_times:
            weighted_edges.append(
                edge
                | {
                    "cost": nearest_rank_quantile(
                        travel_times[_stop_tag_pair(edge)], 0.5
                    )
                }
            )
        elif all(tag in positions for tag in _stop_tag_pair(edge)):
            speed = 1.25 if edge["is_connection"] else 5
            seconds = metres(*map(positions.get, _stop_tag_pair(edge))) / speed
            weighted_edges.append(edge | {"cost": max(1, math.ceil(seconds))})
    return weighted_edges


def _build_shortest_path_tree(
    data_dir: str, edges: list[dict]
) -> dict[str, tuple[int, str | None]]:
    if ORIGIN not in network(data_dir)[0]:
        return {}
    edge_list = [(edge["node1"], edge["node2"], edge["cost"]) for edge in edges]
    distances = dijkstra(edge_list, ORIGIN)
    predecessors = {
        dst: src
        for src, dst, cost in sorted(edge_list, reverse=True)
        if src in distances and distances[src] + cost == distances[dst]
    }
    return {
        node: (distance, predecessors.get(node)) for node, distance in distances.items()
    }
