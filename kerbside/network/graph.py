"""The stop graph: ride edges between consecutive stops and walk edges between nearby stops."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position, z_order
from kerbside.functions.tags import compound_key, normalize_stop_tag
from kerbside.network.lookups import filter_by_agency
from kerbside.operators.graph.components import connected_components
from kerbside.operators.joins import look_up
from kerbside.operators.merge import keep_min_per_key
from kerbside.operators.proximity import join_within_radius
from kerbside.schemas import CONNECTIONS, DIRECTIONS, STOPS, TRANSIT_GRAPH
from kerbside.settings import WALKING_DISTANCE_M
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize


def get_stop_positions(stops: DataFrame) -> DataFrame:
    """Return the smallest valid (``lat``, ``lon``) position for each ``stop_tag``."""
    return (
        stops.filter(F.col("tag").isNotNull() & is_valid_position())
        .groupBy(F.col("tag").alias("stop_tag"))
        .agg(F.min(F.struct("lat", "lon")).alias("position"))
        .select("stop_tag", "position.*")
    )


def describe_stop_tags(stops: DataFrame) -> DataFrame:
    """Return each tag's node, position, distinct position count and number of tags on its node."""
    position = F.when(is_valid_position(), F.struct("lat", "lon"))
    tags = (
        stops.filter(F.col("tag").isNotNull())
        .select(F.col("tag").alias("stop_tag"), position.alias("position"))
        .distinct()
        .groupBy("stop_tag")
        .agg(
            F.min("position").alias("least"),
            F.count("position").alias("position_count"),
        )
        .withColumn("node", normalize_stop_tag("stop_tag"))
    )
    node_tag_counts = tags.groupBy("node").agg(F.count("*").alias("node_tags"))
    return look_up(tags, node_tag_counts, "node").select(
        "stop_tag", "node", "least.lat", "least.lon", "position_count", "node_tags"
    )


def find_walking_connections(
    positions: DataFrame, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return every ordered pair of distinct stop tags at most ``distance_m`` apart."""
    left = positions.toDF("stop1", "lat1", "lon1")
    right = positions.toDF("stop2", "lat2", "lon2")
    return (
        join_within_radius(left, right, ("lat1", "lon1"), ("lat2", "lon2"), distance_m)
        .filter(F.col("stop1") != F.col("stop2"))
        .withColumn("connection_key", compound_key("stop1", "stop2"))
        .select(*CONNECTIONS.columns)
    )


def find_nearest_stops(
    readings: DataFrame, positions: DataFrame, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return the nearest stop within ``distance_m``, or nulls, per reading with a valid position.

    Ties are broken by the smallest tag, so co-located stops are deduplicated to it before the join.
    """
    points = readings.filter(is_valid_position()).select("reading_key", "lat", "lon")
    sites = _deduplicate_positions(positions).toDF("stop_tag", "stop_lat", "stop_lon")
    candidates = join_within_radius(
        points,
        sites,
        ("lat", "lon"),
        ("stop_lat", "stop_lon"),
        distance_m,
        "left",
        sites.count(),
    )
    order_cols = ["distance_meters", "stop_tag"]
    return keep_min_per_key(
        candidates.select("reading_key", *order_cols), ["reading_key"], order_cols
    ).select(
        "reading_key",
        "stop_tag",
        normalize_stop_tag("stop_tag").alias("node"),
        "distance_meters",
    )


def cluster_interchanges(
    positions: DataFrame, distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Cluster stop tags into connected components, linking stops at most ``distance_m`` apart.

    Co-located tags are linked to the smallest tag at their position rather than pairwise, which
    avoids a quadratic number of links when many tags share a position.
    """
    sites = _deduplicate_positions(positions)
    colocated = look_up(
        positions, sites.withColumnRenamed("stop_tag", "site"), ["lat", "lon"]
    )
    colocated = colocated.filter(F.col("stop_tag") != F.col("site"))
    links = (
        find_walking_connections(sites, distance_m)
        .select(F.col("stop1").alias("src"), F.col("stop2").alias("dst"))
        .union(colocated.select("stop_tag", "site"))
        .union(colocated.select("site", "stop_tag"))
    )
    nodes = positions.select(F.col("stop_tag").alias("node"), z_order().alias("place"))
    return connected_components(nodes, links).toDF(
        "stop_tag", "cluster_id", "cluster_size"
    )


def pair_consecutive_stops(stops: DataFrame) -> DataFrame:
    """Return the tags of stops n and n + 1 for each direction and ``link`` n.

    Gaps in the sequence produce no link. If stops share a number, the smallest tag is used.
    """
    stop_order = F.col("stop_along_direction").cast("long")
    # Stop n begins link n and ends link n - 1, so one aggregation pairs all neighbours.
    link = F.explode(F.array(stop_order, stop_order - 1)).alias("link")
    return (
        stops.dropna(subset=["tag", "stop_along_direction"])
        .select("direction_tag", "tag", "stop_along_direction", link)
        .groupBy("direction_tag", "link")
        .agg(
            F.min(F.when(F.col("link") == stop_order, F.col("tag"))).alias("stop_tag1"),
            F.min(F.when(F.col("link") < stop_order, F.col("tag"))).alias("stop_tag2"),
        )
        .dropna()
    )


def build_ride_edges(directions: DataFrame, stops: DataFrame) -> DataFrame:
    """Build an edge for each pair of consecutive stops in the given directions."""
    return (
        pair_consecutive_stops(stops)
        .join(
            directions.select(F.col("tag").alias("direction_tag")),
            "direction_tag",
            "left_semi",
        )
        .transform(
            _as_edges,
            key=compound_key("stop_tag1", "stop_tag2", "direction_tag"),
            is_connection=None,
        )
    )


def build_walk_edges(connections: DataFrame) -> DataFrame:
    """Build an edge for each walking connection."""
    return (
        connections.withColumnsRenamed({"stop1": "stop_tag1", "stop2": "stop_tag2"})
        .withColumn("direction_tag", F.lit(None).cast("string"))
        .transform(_as_edges, key=F.col("connection_key"), is_connection=True)
    )


def build_graph_edges(
    directions: DataFrame, stops: DataFrame, connections: DataFrame
) -> DataFrame:
    """Union ride and walk edges and deduplicate by key, preferring walks, then the smallest tags."""
    edges = build_ride_edges(directions, stops).unionByName(
        build_walk_edges(connections)
    )
    is_ride = F.col("is_connection").isNull()
    return keep_min_per_key(
        edges, TRANSIT_GRAPH.key, [is_ride, "stop_tag1", "stop_tag2"]
    )


def with_endpoint_positions(
    edges: DataFrame, positions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``lat1``, ``lon1``, ``lat2`` and ``lon2``, the positions of each edge's endpoints."""
    for suffix in ("1", "2"):
        endpoint_positions = positions.toDF(
            *(name + suffix for name in positions.columns)
        )
        edges = look_up(edges, endpoint_positions, f"stop_tag{suffix}", how)
    return edges


def read_positions(database: Database) -> DataFrame:
    """Read the stop positions for the database's agency (see ``get_stop_positions``)."""
    return get_stop_positions(filter_by_agency(database.read(STOPS), database.agency()))


def build_connections(database: Database, distance_m: float) -> None:
    """Upsert the walking connections between the agency's stops into the connections table."""
    database.table(CONNECTIONS).upsert(
        find_walking_connections(read_positions(database), distance_m)
    )


def build_graph(database: Database) -> None:
    """Upsert the agency's ride edges and the stored connections into the graph table."""
    directions = filter_by_agency(database.read(DIRECTIONS), database.agency())
    edges = build_graph_edges(
        directions, database.read(STOPS), database.read(CONNECTIONS)
    )
    database.table(TRANSIT_GRAPH).upsert(edges)


@dataclass(frozen=True)
class Network:
    """The graph edges and stop positions used by the network analyses."""

    edges: DataFrame
    positions: DataFrame

    @classmethod
    def from_stops(
        cls, database: Database, distance_m: float = WALKING_DISTANCE_M
    ) -> "Network":
        """Rebuild the network from the source tables so that it reflects the current stops."""
        agency = database.agency()
        stops = database.read(STOPS)
        positions = get_stop_positions(filter_by_agency(stops, agency))
        directions = filter_by_agency(database.read(DIRECTIONS), agency)
        edges = build_graph_edges(
            directions, stops, find_walking_connections(positions, distance_m)
        )
        return cls(materialize(edges), positions)

    def nodes(self) -> DataFrame:
        """Return each distinct ``node`` that is an endpoint of an edge."""
        return self.edges.select(
            F.explode(F.array("node1", "node2")).alias("node")
        ).distinct()

    def links(self) -> DataFrame:
        """Return the edges as distinct (``src``, ``dst``) node pairs, excluding self-loops."""
        pairs = self.edges.select(
            F.col("node1").alias("src"), F.col("node2").alias("dst")
        )
        return pairs.filter(F.col("src") != F.col("dst")).distinct()


def with_locality_key(df: DataFrame, node_col: str, positions: DataFrame) -> DataFrame:
    """Add ``place``, the Z-order key that graph searches use to keep nearby nodes in one task."""
    positions_by_node = positions.groupBy(
        normalize_stop_tag("stop_tag").alias(node_col)
    )
    return look_up(
        df, positions_by_node.agg(F.min(z_order()).alias("place")), node_col, "left"
    )


def _deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate stop positions by ``lat`` and ``lon``, keeping the smallest tag."""
    min_tag = F.min("stop_tag").alias("stop_tag")
    return positions.groupBy("lat", "lon").agg(min_tag).select(*positions.columns)


def _as_edges(pairs: DataFrame, key: Column, is_connection: bool | None) -> DataFrame:
    return pairs.select(
        key.alias("edge_key"),
        "stop_tag1",
        "stop_tag2",
        normalize_stop_tag("stop_tag1").alias("node1"),
        normalize_stop_tag("stop_tag2").alias("node2"),
        "direction_tag",
        F.lit(is_connection).cast("boolean").alias("is_connection"),
    )
