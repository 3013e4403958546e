"""Map-match each reading of a track to its direction's path, in driving order.

The nearest segment is often the wrong one: a path may double back, and GPS jumps. Readings are
therefore assigned to a non-decreasing sequence of segments that minimises total distance. Each
reading's cost is capped at ``MAX_COST_M``, so a detour does not distort neighbouring matches. The
optimal assignment is found by dynamic programming over readings and segments.

A multi-page track is not collected in one task. Each page gets a small cost matrix over all
segment ranges, those matrices determine the ranges, and each page is then matched independently.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.network.graph import Network, with_endpoint_positions
from kerbside.operators.joins import look_up
from kerbside.operators.partitioning import repartition_if_small
from kerbside.trips.tracks import NEIGHBOURS, TRACK, Tracks

MAX_COST_M = 200.0
PAGE_SIZE = 4096

_ENDPOINT_COLUMNS = ["lat1", "lon1", "lat2", "lon2"]
_MATCHES_SCHEMA = (
    "array<struct<stop_order: int, fraction: double, offset_meters: double>>"
)


def build_segment_geometries(network: Network, links: DataFrame) -> DataFrame:
    """Filter ``pair_consecutive_stops`` output to ride edges and add their endpoint positions."""
    ride_edges = network.edges.filter(F.col("is_connection").isNull())
    ride_links = links.join(
        ride_edges, ["direction_tag", "stop_tag1", "stop_tag2"], "left_semi"
    )
    return with_endpoint_positions(ride_links, network.positions)


def build_ordered_paths(segments: DataFrame) -> DataFrame:
    """Collect ``build_segment_geometries`` rows into a sorted ``segments`` array per direction."""
    segment = F.struct(
        F.col("link").cast("int").alias("stop_order"), *_ENDPOINT_COLUMNS
    )
    sorted_segments = F.sort_array(F.collect_list(segment)).alias("segments")
    return segments.groupBy("direction_tag").agg(sorted_segments)


def match_tracks(tracks: Tracks, paths: DataFrame) -> DataFrame:
    """Map-match tracks that have a path, returning one row per reading, numbered within its track.

    ``stop_order`` identifies the first stop of the matched segment. The nearest point on that
    segment is ``offset_meters`` away, at ``fraction`` of its length. Tracks with fewer than
    ``NEIGHBOURS`` readings are dropped.
    """
    first_point = F.struct(
        *(F.col(name)[0].alias(name) for name in ("micros", "lats", "lons"))
    )
    pages = repartition_if_small(tracks.pages.drop("partial")).withColumn(
        "page", first_point
    )
    pages = look_up(pages, paths, "direction_tag")
    range_defaults = {
        "low": F.lit(0),
        "high": F.size("segments") - 1,
        "before": F.lit(0),
    }
    if tracks.long is None:
        pages = pages.filter(F.size("micros") >= NEIGHBOURS).withColumns(range_defaults)
    else:
        ranges = _compute_segment_ranges(pages.join(tracks.long, TRACK, "left_semi"))
        pages = pages.join(ranges, [*TRACK, "page"], "left")
        pages = pages.filter(F.coalesce("points", F.size("micros")) >= NEIGHBOURS)
        pages = pages.withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in range_defaults.items()
            }
        )

    matches = F.arrow_udf(_match_pages, _MATCHES_SCHEMA)(
        "lats", "lons", "segments", "low", "high"
    )
    points = F.posexplode(F.arrays_zip("micros", "places")).alias("index", "point")
    return (
        pages.withColumn("places", matches)
        .select(*TRACK, "before", points)
        .select(
            *TRACK,
            (F.col("before") + F.col("index") + 1).cast("int").alias("point_number"),
            F.timestamp_micros(F.unix_micros("trip_id") + F.col("point.micros")).alias(
                "read_time"
            ),
            "point.places.*",
        )
    )


def _compute_segment_ranges(pages: DataFrame) -> DataFrame:
    """Compute each page's ``low``/``high`` segments and its preceding and total reading counts."""
    costs = F.arrow_udf(_compute_range_costs, "array<double>")(
        "lats", "lons", "segments"
    ).alias("costs")
    page_costs = pages.select(
        *TRACK, "page", F.size("micros").cast("long").alias("size"), costs
    )
    range_schema = StructType.fromDDL("low long, high long, before long, points long")
    schema = StructType([*page_costs.schema[: len(TRACK) + 1], *range_schema])
    return page_costs.groupBy(*TRACK).applyInArrow(_resolve_page_boundaries, schema)


def _project_onto_segments(
    lats: pa.Scalar, lons: pa.Scalar, segments: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the nearest point's fraction and distance in metres for each reading and segment."""
    lat = lats.values.to_numpy()[:, None]
    lon = lons.values.to_numpy()[:, None]
    lat1, lon1, lat2, lon2 = (
        segments.field(name).to_numpy() for name in _ENDPOINT_COLUMNS
    )
    m_per_deg_lat = np.radians(EARTH_RADIUS_M)
    m_per_deg_lon = m_per_deg_lat * np.cos(np.radians(lat))
    x = m_per_deg_lon * (lon1 - lon)
    y = m_per_deg_lat * (lat1 - lat)
    dx = m_per_deg_lon * (lon2 - lon1)
    dy = m_per_deg_lat * (lat2 - lat1)
    length_squared = dx**2 + dy**2
    projection = np.divide(
        -(x * dx + y * dy),
        length_squared,
        out=np.zeros_like(x),
        where=length_squared > 0,
    )
    fraction = np.abs(projection.clip(0, 1))
    return fraction, np.hypot(x + fraction * dx, y + fraction * dy)


def _match_pages(
    lats: pa.Array, lons: pa.Array, segments: pa.Array, lows: pa.Array, highs: pa.Array
) -> pa.Array:
    matches = []
    for *coords, path, low, high in zip(
        lats, lons, segments, lows.to_pylist(), highs.to_pylist()
    ):
        candidates = path.values[low : high + 1]
        fractions, offsets = _project_onto_segments(*coords, candidates)
        match_indices = np.arange(len(offsets)), _find_min_cost_assignment(
            np.minimum(offsets, MAX_COST_M)
        )
        stop_orders = candidates.field("stop_order").to_numpy()[match_indices[1]]
        matches.append((stop_orders, fractions[match_indices], offsets[match_indices]))
    columns = list(map(np.concatenate, zip(*matches)))
    match_structs = pa.StructArray.from_arrays(
        columns, ["stop_order", "fraction", "offset_meters"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lats.value_lengths())), match_structs
    )


def _find_min_cost_assignment(costs: np.ndarray) -> np.ndarray:
    """Assign rows to non-decreasing columns at minimum total cost. Ties use the lower index."""
    for previous_row, row in zip(costs, costs[1:]):
        row += np.minimum.accumulate(previous_row)
    assignment = np.empty(len(costs), np.intp)
    max_column = costs.shape[1]
    for row in reversed(range(len(costs))):
        assignment[row] = max_column = costs[row, : max_column + 1].argmin()
    return assignment


def _compute_range_costs(
    lats: pa.Array, lons: pa.Array, segments: pa.Array
) -> pa.Array:
    """Return a flattened matrix per page with the minimum cost of every segment range."""
    cost_matrices = []
    for *coords, path in zip(lats, lons, segments):
        min_costs = np.tril(np.full((len(path), len(path)), np.inf), -1)
        for costs in np.minimum(
            _project_onto_segments(*coords, path.values)[1], MAX_COST_M
        ):
            min_costs = np.minimum.accumulate(min_costs + costs, axis=1)
        cost_matrices.append(min_costs.ravel())
    return pa.array(cost_matrices)


def _resolve_page_boundaries(pages: pa.Table) -> pa.Table:
    pages = pages.take(np.lexsort(pages["page"].flatten()[::-1]))
    min_costs, backpointers = 0, []
    for costs in pages["costs"]:
        total_costs = min_costs + costs.values.to_numpy().reshape(
            math.isqrt(len(costs)), -1
        )
        min_costs = total_costs.min(axis=0)[:, None]
        backpointers.append(total_costs.argmin(axis=0))
    boundaries = [min_costs.argmin()]
    for page_backpointers in reversed(backpointers):
        boundaries.append(page_backpointers[boundaries[-1]])

    boundaries = np.array(boundaries[::-1])
    sizes = pages["size"].to_numpy()
    key_columns = {name: pages[name] for name in (*TRACK, "page")}
    counts = {
        "before": np.cumsum(sizes) - sizes,
        "points": np.full(len(sizes), sizes.sum()),
    }
    return pa.table(
        key_columns | {"low": boundaries[:-1], "high": boundaries[1:]} | counts
    )
