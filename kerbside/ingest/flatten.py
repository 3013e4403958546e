"""Parse raw feed responses into typed rows.

Every parser accepts responses from any mix of endpoints and processes each row independently,
so none needs a shuffle and all support streaming. A payload that is not a single well-formed JSON
object produces no rows, and unparseable values become null. Duplicate responses produce duplicate
rows: wrap the parser in ``parse_and_deduplicate`` unless the rows are merged by key downstream.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import evaluate_once
from kerbside.functions.parsing import (
    is_json_object,
    json_document,
    json_list,
    json_object,
    json_text,
    to_finite,
    to_boolean,
    to_integer,
)
from kerbside.functions.tags import compound_key, reading_key
from kerbside.operators.merge import keep_greatest
from kerbside.operators.partitioning import repartition_if_small
from kerbside.schemas import READINGS
from kerbside.session import configure_session
from kerbside.sources import feed

# A single-vehicle poll returns the vehicle's last report regardless of its age.
STALE_AFTER_S = 1800

# Vehicle entry fields used to build a reading.
_VEHICLE_FIELDS = (
    "id",
    "routeTag",
    "dirTag",
    "predictable",
    "heading",
    "speedKmHr",
    "lat",
    "lon",
    "secsSinceReport",
)

# Header fields shared by all cells of a schedule.
_SCHEDULE_FIELDS = ("scheduleClass", "serviceClass", "title", "direction")

# Bounding box fields of a route configuration.
_BOUNDS_FIELDS = ("latMin", "latMax", "lonMin", "lonMax")


def parse_and_deduplicate(
    parser: Callable[[DataFrame], DataFrame], responses: DataFrame
) -> DataFrame:
    """Apply a parser and drop duplicate rows from responses that landed more than once.

    Payloads are parsed where they are read, and only typed rows are shuffled. Every row identifies
    its response and position within it, so identical rows can only come from duplicate responses.
    """
    return parser(repartition_if_small(responses, "response_id")).distinct()


def listed_routes(responses: DataFrame) -> DataFrame:
    """Return one route row, with null bounds, per tagged entry of a route list."""
    entries = json_list("body", ["tag", "title"])
    return (
        _extract_bodies(responses, "route", feed.ROUTE_LIST)
        .select("*", F.posexplode(entries).alias("entry_index", "route"))
        .filter(json_text("route.tag").isNotNull())
        .select(
            "response_id",
            "entry_index",
            "fetched_at",
            json_text("route.tag").alias("tag"),
            json_text("route.title").alias("title"),
            *(
                F.lit(None).cast("double").alias(bound.lower())
                for bound in _BOUNDS_FIELDS
            ),
            "agency_tag",
        )
    )


def route_bounds(responses: DataFrame) -> DataFrame:
    """Return one row per route configuration with the requested route's title and bounding box."""
    return _parse_route_configs(responses, ["title", *_BOUNDS_FIELDS]).select(
        "response_id",
        "fetched_at",
        F.col("route_tag").alias("tag"),
        json_text("route.title").alias("title"),
        *(
            to_finite(json_text(f"route.{bound}")).alias(bound.lower())
            for bound in _BOUNDS_FIELDS
        ),
        "agency_tag",
    )


def directions(responses: DataFrame) -> DataFrame:
    """Return one row per tagged direction of each route configuration."""
    configs = _parse_route_configs(responses, ["direction"])
    return _explode_directions(configs, ["title", "name", "branch"]).select(
        "response_id",
        "direction_index",
        "fetched_at",
        F.col("direction_tag").alias("tag"),
        json_text("direction.title").alias("title"),
        json_text("direction.name").alias("direction_name"),
        "route_tag",
        json_text("direction.branch").alias("branch"),
        "agency_tag",
    )


def stops(responses: DataFrame) -> DataFrame:
    """Return one row per entry in each direction's stop sequence, numbered from 1.

    Title and coordinates come from the first stop definition with a matching tag in the route
    configuration. Stops without a definition are dropped, leaving gaps in the numbering.
    """
    fields = ["tag", "title", "lat", "lon"]
    stop_definitions = F.transform(
        json_list("route.stop", fields),
        lambda entry: F.struct(
            *(json_text(entry[name]).alias(name) for name in fields)
        ),
    )
    configs = _parse_route_configs(responses, ["stop", "direction"]).withColumn(
        "catalogue", stop_definitions
    )

    def look_up_stop(stop_ref: Column) -> Column:
        position = F.array_position(
            F.col("catalogue.tag"), json_text(stop_ref["tag"])
        ).cast("int")
        return F.get("catalogue", position - 1)

    stop_sequence = F.transform(json_list("direction.stop", ["tag"]), look_up_stop)
    return (
        _explode_directions(configs, ["stop"])
        .select("*", F.posexplode(stop_sequence).alias("call_index", "stop"))
        .filter(F.col("stop").isNotNull())
        .select(
            "response_id",
            "direction_index",
            "fetched_at",
            compound_key("stop.tag", "direction_tag").alias("stop_key"),
            "stop.tag",
            "stop.title",
            to_finite("stop.lat").alias("lat"),
            to_finite("stop.lon").alias("lon"),
            "route_tag",
            "direction_tag",
            (F.col("call_index") + 1).alias("stop_along_direction"),
            "agency_tag",
        )
    )


def timetable_cells(responses: DataFrame) -> DataFrame:
    """Return one row per timetable cell, indexed from 0 across the whole response."""

    def parse_trip(trip: Column) -> Column:
        stop_times = json_list(trip["stop"], ["tag", "epochTime", "content"])
        return F.struct(
            json_text(trip["blockID"]).alias("block_id"), stop_times.alias("calls")
        )

    def parse_schedule(schedule: Column) -> Column:
        header = F.struct(
            *(json_text(schedule[name]).alias(name) for name in _SCHEDULE_FIELDS)
        )
        trips = F.transform(json_list(schedule["tr"], ["blockID", "stop"]), parse_trip)
        return F.struct(header.alias("heading"), trips.alias("runs"))

    def build_schedule_cells(schedule: Column) -> Column:
        def build_trip_cells(trip: Column) -> Column:
            shared_fields = schedule["heading"].alias("sheet"), trip["block_id"].alias(
                "block_id"
            )
            return F.transform(
                trip["calls"],
                lambda stop_time: F.struct(*shared_fields, stop_time.alias("call")),
            )

        return F.flatten(F.transform(schedule["runs"], build_trip_cells))

    schedules = F.transform(
        json_list("body", [*_SCHEDULE_FIELDS, "tr"]), parse_schedule
    )
    cells = F.flatten(F.transform(schedules, build_schedule_cells))
    padded_index = F.format_string("%08d", "cell_index")
    return (
        _extract_bodies(responses, "route", feed.SCHEDULE)
        .select("*", F.posexplode(cells).alias("cell_index", "cell"))
        .select(
            "response_id",
            "cell_index",
            compound_key("route_tag", "cell.sheet.scheduleClass", padded_index).alias(
                "schedule_key"
            ),
            F.col("cell.sheet.scheduleClass").alias("schedule_class"),
            F.col("cell.sheet.serviceClass").alias("service_class"),
            "route_tag",
            F.col("cell.sheet.title").alias("route_title"),
            F.col("cell.sheet.direction").alias("direction_name"),
            "cell.block_id",
            json_text("cell.call.tag").alias("stop_tag"),
            to_integer(json_text("cell.call.epochTime")).alias("epoch_time"),
            json_text("cell.call.content").alias("eta"),
            "agency_tag",
            F.col("fetched_at").alias("last_extracted"),
        )
    )


def polled_readings(responses: DataFrame) -> DataFrame:
    """Return one reading, with its timestamp and key, per vehicle entry with an id and an age.

    ``stale`` flags an old report returned as a single JSON object. The feed only lists vehicles
    that are actively reporting, so array entries are never stale.
    """
    entries = json_list("body", _VEHICLE_FIELDS)
    string_fields = F.struct(
        *(json_text(f"vehicle.{name}").alias(name) for name in _VEHICLE_FIELDS)
    )
    age = to_integer("vehicle.secsSinceReport")
    return (
        _extract_bodies(responses, "vehicle", feed.VEHICLE_POLL, feed.ROUTE_SNAPSHOT)
        .withColumn("lone", is_json_object("body"))
        .select("*", F.posexplode(entries).alias("entry_index", "vehicle"))
        .withColumn("vehicle", evaluate_once(string_fields))
        .withColumn("age", evaluate_once(age))
        .filter(F.col("vehicle.id").isNotNull() & F.col("age").isNotNull())
        .withColumn(
            "read_time",
            F.timestamp_seconds(F.unix_seconds("fetched_at") - F.col("age")),
        )
        .select(
            "response_id",
            "entry_index",
            "endpoint",
            "fetched_at",
            reading_key("vehicle.id").alias("reading_key"),
            F.col("vehicle.routeTag").alias("route_tag"),
            to_boolean("vehicle.predictable", true=["true"], false=["false"]).alias(
                "predictable"
            ),
            to_integer("vehicle.heading").alias("heading"),
            to_integer("vehicle.speedKmHr").alias("speed_kmhr"),
            to_finite("vehicle.lat").alias("lat"),
            to_finite("vehicle.lon").alias("lon"),
            "vehicle.id",
            F.col("vehicle.dirTag").alias("direction_tag"),
            "agency_tag",
            "read_time",
            (F.col("lone") & (F.col("age") >= STALE_AFTER_S)).alias("stale"),
        )
    )


def fresh_readings(responses: DataFrame) -> DataFrame:
    """Return the polled readings that are not stale."""
    return polled_readings(responses).filter(~F.col("stale")).drop("stale")


def latest_poll_order() -> list[Column]:
    """Return the ordering used to deduplicate polled readings; the greatest per key is kept."""
    return [
        F.col("fetched_at"),
        F.col("read_time"),
        F.col("response_id"),
        -F.col("entry_index"),
    ]


def deduplicate_readings_per_minute(responses: DataFrame) -> DataFrame:
    """Return the latest fresh poll per vehicle and minute, with the poll count in ``polls``."""
    readings = parse_and_deduplicate(fresh_readings, responses)
    latest_readings = keep_greatest(
        readings, ["reading_key"], latest_poll_order(), polls=F.count("*")
    )
    return latest_readings.select(*READINGS.columns, "fetched_at", "polls")


def _extract_bodies(responses: DataFrame, field: str, *endpoints: str) -> DataFrame:
    """Filter responses by endpoint and extract a top-level JSON field as ``body``."""
    configure_session(responses.sparkSession)
    body = json_document("payload", [field])[field]
    # fetched_at is null when the line in the landing file was itself corrupt.
    filtered = responses.filter(
        F.col("endpoint").isin(*endpoints) & F.col("fetched_at").isNotNull()
    )
    return filtered.withColumn("body", evaluate_once(body)).drop("payload")


def _parse_route_configs(responses: DataFrame, fields: list[str]) -> DataFrame:
    return (
        _extract_bodies(responses, "route", feed.ROUTE_CONFIG)
        .withColumn("route", evaluate_once(json_object("body", fields)))
        .filter(F.col("route").isNotNull())
    )


def _explode_directions(configs: DataFrame, fields: list[str]) -> DataFrame:
    entries = json_list("route.direction", ["tag", *fields])
    exploded = configs.select(
        "*", F.posexplode(entries).alias("direction_index", "direction")
    )
    tagged = exploded.withColumn("direction_tag", json_text("direction.tag"))
    return tagged.filter(F.col("direction_tag").isNotNull())
