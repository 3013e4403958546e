"""Schemas, primary keys and partitioning for the transit tables and their inputs."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and partitioning.

    Attributes:
        key: Primary key columns.
        time: SQL expression for the row timestamp of a time-partitioned table. It must
            reference only key columns, so that a key never moves between partitions and
            the affected partitions can be derived from a batch alone.
        event_time: Column used for query and retention filters, if different from ``time``.
        bucket: SQL expression over key columns used to hash-partition a large table with no
            ``time``. Rows that are updated together share the same value.
        period: Partition granularity: "day" for a table written one day at a time,
            otherwise configurable.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    time: str | None = None
    event_time: str | None = None
    bucket: str | None = None
    period: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


AGENCIES = TableSpec("agencies", columns(id=LONG, tag=TEXT), key=("id",))

ROUTES = TableSpec(
    "routes",
    columns(
        tag=TEXT,
        title=TEXT,
        latmin=DOUBLE,
        latmax=DOUBLE,
        lonmin=DOUBLE,
        lonmax=DOUBLE,
        agency_tag=TEXT,
    ),
    key=("tag",),
)

DIRECTIONS = TableSpec(
    "directions",
    columns(
        tag=TEXT,
        title=TEXT,
        direction_name=TEXT,
        route_tag=TEXT,
        branch=TEXT,
        agency_tag=TEXT,
    ),
    key=("tag",),
)

STOPS = TableSpec(
    "stops",
    columns(
        stop_key=TEXT,
        tag=TEXT,
        title=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        route_tag=TEXT,
        direction_tag=TEXT,
        stop_along_direction=INT,
        agency_tag=TEXT,
    ),
    key=("stop_key",),
    # stop_key ends with the direction tag.
    bucket="substring_index(stop_key, '_', -1)",
)

SCHEDULES = TableSpec(
    "schedules",
    columns(
        schedule_key=TEXT,
        schedule_class=TEXT,
        service_class=TEXT,
        route_tag=TEXT,
        route_title=TEXT,
        direction_name=TEXT,
        block_id=TEXT,
        stop_tag=TEXT,
        epoch_time=INT,
        eta=TEXT,
        agency_tag=TEXT,
        last_extracted=TIMESTAMP,
    ),
    key=("schedule_key",),
    # schedule_key starts with the route tag.
    bucket="substring_index(schedule_key, '_', 1)",
)

VEHICLES = TableSpec(
    "vehicles",
    columns(id=TEXT, last_seen_active=TIMESTAMP, agency_tag=TEXT),
    key=("id",),
)

WATCH_LIST = replace(VEHICLES, name="vehicles_validation")

READINGS = TableSpec(
    "vehicle_locations",
    columns(
        reading_key=TEXT,
        route_tag=TEXT,
        predictable=BOOLEAN,
        heading=INT,
        speed_kmhr=INT,
        lat=DOUBLE,
        lon=DOUBLE,
        id=TEXT,
        direction_tag=TEXT,
        agency_tag=TEXT,
        read_time=TIMESTAMP,
    ),
    key=("reading_key",),
    # reading_key ends with a minute-precision timestamp, "yyyy-MM-dd HH:mm".
    time="try_cast(substring(reading_key, -16) AS timestamp_ntz)",
    event_time="read_time",
)

VALIDATION_READINGS = replace(READINGS, name="vehicle_locations_validation")

CONNECTIONS = TableSpec(
    "connections",
    columns(
        connection_key=TEXT,
        stop1=TEXT,
        lat1=DOUBLE,
        lon1=DOUBLE,
        stop2=TEXT,
        lat2=DOUBLE,
        lon2=DOUBLE,
        distance_meters=DOUBLE,
    ),
    # Tags may contain underscores, so two pairs can share a connection_key; stop1 disambiguates.
    key=("connection_key", "stop1"),
)

TRANSIT_GRAPH = TableSpec(
    "transit_graph",
    columns(
        edge_key=TEXT,
        stop_tag1=TEXT,
        stop_tag2=TEXT,
        node1=TEXT,
        node2=TEXT,
        direction_tag=TEXT,
        is_connection=BOOLEAN,
    ),
    key=("edge_key",),
)

# A transit database contains the ingested tables and two tables derived from them.
COLLECTED_TABLES = (
    AGENCIES,
    ROUTES,
    DIRECTIONS,
    STOPS,
    SCHEDULES,
    VEHICLES,
    WATCH_LIST,
    READINGS,
    VALIDATION_READINGS,
)
TRANSIT_TABLES = (*COLLECTED_TABLES, CONNECTIONS, TRANSIT_GRAPH)

RESPONSES = TableSpec(
    "feed_responses",
    columns(
        response_id=LONG,
        endpoint=TEXT,
        agency_tag=TEXT,
        route_tag=TEXT,
        vehicle_id=TEXT,
        fetched_at=TIMESTAMP,
        payload=TEXT,
    ),
    key=("response_id",),
)

EXPORT_LINES = TableSpec(
    "location_export_lines",
    columns(line_id=LONG, file_name=TEXT, line_text=TEXT),
    key=("line_id",),
)

STORAGE_FILES = TableSpec(
    "storage_files",
    columns(
        file_path=TEXT,
        table_schema=TEXT,
        stored_table=TEXT,
        data_length=LONG,
        index_length=LONG,
    ),
    key=("file_path",),
)

PASSENGER_COUNTS = TableSpec(
    "passenger_counts",
    columns(
        count_id=LONG,
        from_stop_key=TEXT,
        to_stop_key=TEXT,
        hour_start=TIMESTAMP,
        riders=INT,
    ),
    key=("count_id",),
)

DISRUPTION_LOG = TableSpec(
    "disruption_log",
    columns(
        entry_id=LONG,
        vehicle_id=TEXT,
        kind=TEXT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
    ),
    key=("entry_id",),
)

INPUT_TABLES = (
    RESPONSES,
    EXPORT_LINES,
    STORAGE_FILES,
    PASSENGER_COUNTS,
    DISRUPTION_LOG,
)
