"""Change detection between newly landed route configurations and the stored stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import distance_m, is_valid_position
from kerbside.ingest import flatten
from kerbside.operators.joins import look_up
from kerbside.operators.merge import keep_min_per_key
from kerbside.sources.scratch import materialize

_STOP_KEYS = ["route_tag", "stop_key"]
_COMPARED_COLUMNS = ["title", "lat", "lon", "stop_along_direction"]


def detect_stop_changes(stored_stops: DataFrame, responses: DataFrame) -> DataFrame:
    """Return stops added, withdrawn, moved, renamed or renumbered in each route's latest config.

    Loads never delete rows, so this also identifies stops that are no longer served.
    """
    parsed_stops = materialize(
        flatten.stops(responses).filter(F.col("route_tag").isNotNull())
    )
    latest_configs = parsed_stops.groupBy("route_tag").agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    )
    latest_stops = look_up(
        parsed_stops, latest_configs, ["route_tag", "response_id"], "left_semi"
    )
    new_stops = keep_min_per_key(
        latest_stops, _STOP_KEYS, ["direction_index", "stop_along_direction"]
    )
    old_stops = look_up(stored_stops, latest_configs, "route_tag", "left_semi")

    old, new = F.col("old"), F.col("new")
    joined = old_stops.select(
        *_STOP_KEYS, F.struct(*_COMPARED_COLUMNS).alias("old")
    ).join(
        new_stops.select(*_STOP_KEYS, F.struct(*_COMPARED_COLUMNS).alias("new")),
        _STOP_KEYS,
        "full_outer",
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
    has_valid_positions = is_valid_position("old.lat", "old.lon") & is_valid_position(
        "new.lat", "new.lon"
    )
    moved_meters = distance_m("old.lat", "old.lon", "new.lat", "new.lon")
    return joined.filter(~old.eqNullSafe(new)).select(
        *_STOP_KEYS,
        change_type.alias("change_type"),
        old["stop_along_direction"].alias("old_position"),
        new["stop_along_direction"].alias("new_position"),
        ((change_type == "changed") & ~old["title"].eqNullSafe(new["title"])).alias(
            "renamed"
        ),
        F.when(has_valid_positions, moved_meters).alias("moved_meters"),
    )
