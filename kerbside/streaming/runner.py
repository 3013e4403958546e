"""Run a batch handler over a stream, and replay stored rows as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources.database import Database
from kerbside.sources.files import SharedPath
from kerbside.sources.scratch import new_scratch_path, scratch_scope

BatchHandler = Callable[[Database, DataFrame], None]

_AQE_SETTING = "spark.sql.adaptive.enabled"


def follow(
    stream: DataFrame,
    database: Database,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``.

    Progress is checkpointed in the database under ``name``, so a later call resumes where
    this one stopped. ``trigger_interval`` sets a processing-time trigger, e.g. "1 minute"; by
    default the query processes all available data and then terminates.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # Spark disables adaptive query execution for streams, but the handler runs batch jobs.
        conf = batch.sparkSession.conf
        original_aqe = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, "true")
        with scratch_scope(database.spark):
            handler(database, batch)
        conf.set(_AQE_SETTING, original_aqe)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", str(database.folder / f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def replay(rows: DataFrame, batches: int) -> DataFrame:
    """Replay stored rows in about ``batches`` micro-batches, to backfill a streaming job."""
    spark = rows.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    rows.write.option("maxRecordsPerFile", math.ceil(rows.count() / batches)).parquet(
        replay_dir
    )
    num_files = sum(
        name.endswith(".parquet") for name in SharedPath(spark, replay_dir).names()
    )
    reader = spark.readStream.schema(rows.schema)
    return reader.option("maxFilesPerTrigger", math.ceil(num_files / batches)).parquet(
        replay_dir
    )
