"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Timestamps are stored in the agency's local time; using UTC prevents time zone and DST shifts.
TIME_ZONE = "UTC"

# Applied only where the session has not already set a value.
SESSION_DEFAULTS = {
    # Unlike the default encoding, this lets timestamp predicates skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A payload with duplicate keys is still well-formed JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Payloads and packed tracks are compute-heavy per shuffled byte, so use smaller partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

# These affect only performance, and Spark reads them only at session startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

GROUP_LIMIT_SETTING = "spark.kerbside.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 500_000

BROADCAST_LIMIT_SETTING = "spark.kerbside.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``TIME_ZONE`` and any unset ``SESSION_DEFAULTS`` to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("kerbside")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per window partition, or edges per graph block, for one task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, that a job will explicitly broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
