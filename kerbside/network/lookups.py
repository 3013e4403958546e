"""Lookups for routes, directions and stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.ordering import Ordering

_POLLING_ORDER = Ordering(keys=["agency_tag"], order=["is_text", "number", "route_tag"])


def filter_by_agency(df: DataFrame, agency: str | None) -> DataFrame:
    """Return the rows whose ``agency_tag`` matches ``agency``, or no rows if it is None."""
    return df.filter(F.col("agency_tag") == F.lit(agency))


def rank_routes_for_polling(routes: DataFrame, agency: str | None) -> DataFrame:
    """Rank the agency's routes from 1: numeric tags by value, then the rest lexicographically."""
    numeric_tag = F.when(
        F.col("tag").rlike(r"\A[0-9]{1,18}\z"), F.col("tag").cast("long")
    )
    with_sort_keys = filter_by_agency(routes, agency).select(
        "agency_tag",
        F.col("tag").alias("route_tag"),
        numeric_tag.isNull().alias("is_text"),
        numeric_tag.alias("number"),
    )
    ranked = _POLLING_ORDER.with_position(
        _POLLING_ORDER.prepare(with_sort_keys), "list_position"
    )
    return ranked.select("agency_tag", "route_tag", "list_position")


def get_route_directions(routes: DataFrame, directions: DataFrame) -> DataFrame:
    """Return the directions of the given routes, with route title, direction title and heading."""
    route_titles = routes.select(
        F.col("tag").alias("route_tag"), F.col("title").alias("route_title")
    )
    return route_titles.join(directions, "route_tag").select(
        "route_tag",
        "route_title",
        F.col("tag").alias("direction_tag"),
        F.col("title").alias("direction_title"),
        F.col("direction_name").alias("heading"),
    )


def get_direction_routes(directions: DataFrame) -> DataFrame:
    """Return the mapping from ``direction_tag`` to ``route_tag``, excluding nulls."""
    return directions.select(F.col("tag").alias("direction_tag"), "route_tag").dropna()


def get_ordered_stops(directions: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each direction's stops in order, or one row with null stop columns if it has none."""
    return (
        directions.select(F.col("tag").alias("direction_tag"))
        .join(stops, "direction_tag", "left")
        .select(
            "direction_tag",
            F.col("tag").alias("stop_tag"),
            "lat",
            "lon",
            F.col("stop_along_direction").alias("stop_order"),
        )
        .orderBy("direction_tag", "stop_order")
    )


def build_itineraries(
    routes: DataFrame,
    directions: DataFrame,
    stops: DataFrame,
    direction_tag: str | None = None,
) -> DataFrame:
    """Return the ordered stops, with titles, for one direction or all directions.

    Stops are joined on both ``route_tag`` and ``direction_tag``. A direction with no matching
    stops yields one row with null stop columns.
    """
    route_directions = get_route_directions(
        routes, _filter_by_tag(directions, direction_tag)
    )
    return (
        route_directions.join(
            _select_stop_details(stops), ["route_tag", "direction_tag"], "left"
        )
        .select(
            *route_directions.columns,
            "stop_tag",
            "stop_lat",
            "stop_lon",
            "stop_title",
            "stop_order",
        )
        .orderBy("direction_tag", "stop_order")
    )


def get_numbered_stops(
    routes: DataFrame,
    directions: DataFrame,
    stops: DataFrame,
    direction_tag: str | None = None,
) -> DataFrame:
    """Return the stops for one or all directions of ``routes``, ignoring each stop's ``route_tag``."""
    return (
        get_route_directions(routes, _filter_by_tag(directions, direction_tag))
        .join(_select_stop_details(stops).drop("route_tag"), "direction_tag")
        .select(
            F.col("route_title").alias("route"),
            "route_tag",
            F.col("direction_title").alias("direction"),
            "direction_tag",
            "heading",
            F.col("stop_title").alias("stop"),
            "stop_tag",
            "stop_lat",
            F.col("stop_lon").alias("stop_long"),
            F.col("stop_order").alias("stop_number"),
        )
        .orderBy("direction_tag", "stop_number")
    )


def _filter_by_tag(directions: DataFrame, tag: str | None) -> DataFrame:
    return directions if tag is None else directions.filter(F.col("tag") == tag)


def _select_stop_details(stops: DataFrame) -> DataFrame:
    return stops.select(
        "route_tag",
        "direction_tag",
        *(F.col(name).alias(f"stop_{name}") for name in ("tag", "lat", "lon", "title")),
        F.col("stop_along_direction").alias("stop_order"),
    )
