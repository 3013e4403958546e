"""Network lookups, graph builds and graph analyses over a directory of tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.anomalies.delays import slow_legs
from kerbside.network import graph, lookups, routing
from kerbside.network.graph import Network
from kerbside.network.lookups import filter_by_agency
from kerbside.operators.graph.betweenness import betweenness
from kerbside.operators.graph.components import strong_components
from kerbside.operators.graph.pagerank import pagerank
from kerbside.schemas import (
    AGENCIES,
    CONNECTIONS,
    DIRECTIONS,
    READINGS,
    ROUTES,
    SCHEDULES,
    STOPS,
    TRANSIT_GRAPH,
)
from kerbside.service.timetable import current_cells
from kerbside.session import run_concurrently
from kerbside.settings import WALKING_DISTANCE_M
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.trips.visits import read_legs

logger = logging.getLogger(__name__)

DEFAULT_ORIGIN = "5000"

# 07:00, 12:00 and 17:00, in milliseconds since midnight.
DEFAULT_DEPARTURES_MS = (25_200_000, 43_200_000, 61_200_000)


def route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency's routes in polling order."""
    source = Database(spark, data_dir)
    return lookups.rank_routes_for_polling(source.read(ROUTES), source.agency())


def direction_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency's direction tags."""
    source = Database(spark, data_dir)
    agency_directions = filter_by_agency(source.read(DIRECTIONS), source.agency())
    return agency_directions.select(F.col("tag").alias("direction_tag"))


def stop_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency's distinct stop tags and coordinates, sorted from south to north."""
    source = Database(spark, data_dir)
    agency_stops = filter_by_agency(source.read(STOPS), source.agency())
    return (
        agency_stops.select("tag", "lat", "lon").distinct().orderBy("lat", "lon", "tag")
    )


def all_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every direction with its ordered stops and their coordinates."""
    source = Database(spark, data_dir)
    return lookups.get_ordered_stops(source.read(DIRECTIONS), source.read(STOPS))


def list_stops_along_direction(
    spark: SparkSession, data_dir: str, *, direction_tag: str | None = None
) -> DataFrame:
    """Return the itinerary of one or all directions, with route and direction names."""
    routes, directions, stops = map(
        Database(spark, data_dir).read, (ROUTES, DIRECTIONS, STOPS)
    )
    return lookups.build_itineraries(routes, directions, stops, direction_tag)


def stops_on_direction(
    spark: SparkSession, data_dir: str, *, direction_tag: str | None = None
) -> DataFrame:
    """Return the numbered stops of one or all directions of the agency's routes."""
    source = Database(spark, data_dir)
    routes = filter_by_agency(source.read(ROUTES), source.agency())
    directions = source.read(DIRECTIONS)
    stops = source.read(STOPS)
    return lookups.get_numbered_stops(routes, directions, stops, direction_tag)


def normalize_stop_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stop tag to its physical node and position, reporting conflicting coordinates."""
    source = Database(spark, data_dir)
    return graph.describe_stop_tags(
        filter_by_agency(source.read(STOPS), source.agency())
    )


def nearest_stop(
    spark: SparkSession, data_dir: str, *, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Find the nearest stop within walking distance of each reading, on any route."""
    source = Database(spark, data_dir)
    return graph.find_nearest_stops(
        source.read(READINGS), graph.read_positions(source), distance_m
    )


def stop_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    distance_m: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Build the table of stops within walking distance of each other in ``target``."""
    database = Database(spark, data_dir).copy([AGENCIES, STOPS, CONNECTIONS], target)
    graph.build_connections(database, distance_m)
    return database.read(CONNECTIONS)


def connections_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the walking connections, or derive them from the stops if the table is missing."""
    source = Database(spark, data_dir)
    if source.table(CONNECTIONS).exists():
        return source.read(CONNECTIONS)
    logger.warning(
        "%s has no connections table; deriving the pairs from its stops", data_dir
    )
    return graph.find_walking_connections(graph.read_positions(source))


def direction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ride edges between consecutive stops on each of the agency's directions."""
    source = Database(spark, data_dir)
    return graph.build_ride_edges(
        filter_by_agency(source.read(DIRECTIONS), source.agency()), source.read(STOPS)
    )


def connection_edges(
    spark: SparkSession, data_dir: str, *, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Build a walk edge for each pair of stops within walking distance."""
    positions = graph.read_positions(Database(spark, data_dir))
    return graph.build_walk_edges(graph.find_walking_connections(positions, distance_m))


def transit_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    distance_m: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Build the connections and then the graph of ride and walk edges in ``target``."""
    tables = [AGENCIES, DIRECTIONS, STOPS, CONNECTIONS, TRANSIT_GRAPH]
    database = Database(spark, data_dir).copy(tables, target)
    graph.build_connections(database, distance_m)
    graph.build_graph(database)
    return database.read(TRANSIT_GRAPH)


def stop_clusters(
    spark: SparkSession, data_dir: str, *, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Cluster stops into interchanges: the connected components of the walking graph."""
    return graph.cluster_interchanges(
        graph.read_positions(Database(spark, data_dir)), distance_m
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, exposing isolated subgraphs and one-way dead ends."""
    network = Network.from_stops(Database(spark, data_dir))
    nodes = graph.with_locality_key(network.nodes(), "node", network.positions)
    return strong_components(nodes, network.links())


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's PageRank in the network."""
    network = Network.from_stops(Database(spark, data_dir))
    return pagerank(network.nodes(), network.links())


def critical_stops(
    spark: SparkSession, data_dir: str, *, max_error: float = 0.05
) -> DataFrame:
    """Estimate each stop's betweenness centrality to show where a closure is most disruptive.

    The error of each estimate is at most ``max_error``; pass 0 for exact values.
    """
    network = Network.from_stops(Database(spark, data_dir))
    nodes = graph.with_locality_key(network.nodes(), "node", network.positions)
    return betweenness(nodes, network.links(), max_error)


def fewest_boardings(
    spark: SparkSession, data_dir: str, *, origin: str = DEFAULT_ORIGIN
) -> DataFrame:
    """Compute the minimum number of boardings needed to reach each stop from an origin."""
    return routing.compute_min_boardings(
        Network.from_stops(Database(spark, data_dir)), origin
    )


def fastest_routes(
    spark: SparkSession, data_dir: str, *, origin: str = DEFAULT_ORIGIN
) -> DataFrame:
    """Find the fastest path from an origin to each stop per period of day, using observed times."""
    source = Database(spark, data_dir)
    network, legs = run_concurrently(
        spark, [lambda: Network.from_stops(source), lambda: read_legs(source)]
    )
    return routing.find_fastest_paths_by_period(network, legs, origin)


def stop_accessibility(
    spark: SparkSession, data_dir: str, *, limit_s: int = 900
) -> DataFrame:
    """Count the nodes reachable from each stop within ``limit_s`` seconds, by period."""
    source = Database(spark, data_dir)
    network, legs = run_concurrently(
        spark, [lambda: Network.from_stops(source), lambda: read_legs(source)]
    )
    return routing.compute_accessibility(network, legs, limit_s)


def reroute_around_anomalies(
    spark: SparkSession, data_dir: str, *, origin: str = DEFAULT_ORIGIN
) -> DataFrame:
    """Compute the fastest detours from an origin, and their cost, avoiding currently slow links."""
    source = Database(spark, data_dir)
    network, legs = run_concurrently(
        spark,
        [lambda: Network.from_stops(source), lambda: materialize(read_legs(source))],
    )
    return routing.compute_detours(
        network, legs, routing.find_blocked_links(legs, slow_legs(legs)), origin
    )


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: str = DEFAULT_ORIGIN,
    departures_ms: Sequence[int] = DEFAULT_DEPARTURES_MS,
    service_class: str = "wkd",
) -> DataFrame:
    """Compute the earliest scheduled arrival at each stop per departure time from an origin."""
    source = Database(spark, data_dir)
    timetable = current_cells(source.read(SCHEDULES)).filter(
        F.col("service_class") == service_class
    )
    return routing.compute_earliest_arrivals(
        timetable, graph.read_positions(source), origin, departures_ms
    )
