"""Landing zone for raw feed responses, stored as JSON Lines and partitioned by endpoint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.parsing import json_document
from kerbside.schemas import RESPONSES
from kerbside.sources.files import validate_save_mode

# Feed endpoints that have a parser. Responses from other endpoints are landed but not parsed.
ROUTE_LIST = "routeList"
ROUTE_CONFIG = "routeConfig"
SCHEDULE = "schedule"
VEHICLE_POLL = "vehicleLocation"
ROUTE_SNAPSHOT = "vehicleLocations"

# Spark's default format truncates timestamps to milliseconds. Reads accept any ISO format.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_landing_responses(
    responses_df: DataFrame, folder: str, mode: str = "append"
) -> None:
    """Write responses to a landing folder, appending by default."""
    writer = responses_df.select(*RESPONSES.columns).write.option(
        "timestampFormat", _TIME_FORMAT
    )
    writer.mode(validate_save_mode(mode)).partitionBy("endpoint").json(folder)


def read_landing_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses in a landing folder. Filtering on ``endpoint`` prunes partitions."""
    return _select_response_columns(spark.read.schema(RESPONSES.schema).json(folder))


def stream_landing_responses(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """The landed responses as a stream that picks up new files."""
    reader = spark.readStream.schema(RESPONSES.schema)
    return _select_response_columns(
        reader.option("maxFilesPerTrigger", files_per_batch).json(folder)
    )


def _select_response_columns(df: DataFrame) -> DataFrame:
    # Partition paths do not distinguish empty strings from null, and an endpoint is never null.
    return df.fillna({"endpoint": ""}).select(*RESPONSES.columns)


def payload_status() -> Column:
    """Classify as 'empty', 'malformed' (not a single JSON object), 'error' (feed error) or 'ok'."""
    payload = F.col("payload")
    return (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(json_document(payload).isNull(), "malformed")
        .when(F.array_contains(F.json_object_keys(payload), "Error"), "error")
        .otherwise("ok")
    )


def describe_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per response with its metadata, copy count, payload size and status.

    Size and status are computed map-side, so payloads are never shuffled.
    """
    metadata_cols = [name for name in RESPONSES.columns if name != "payload"]
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return (
        responses_df.groupBy(
            *metadata_cols, payload_bytes, payload_status().alias("status")
        )
        .agg(F.count("*").alias("copies"))
        .select(*metadata_cols, "copies", "payload_bytes", "status")
    )
