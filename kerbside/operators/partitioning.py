"""Partitioning helpers for steps that cost far more per byte than Spark assumes."""

from pyspark.sql import DataFrame

from kerbside.session import get_group_limit

# Below this input size per core, Spark creates too few splits to keep the cluster busy.
_SMALL_BYTES_PER_CORE = 16 * 1024 * 1024
# Slightly less than the size of one reading in a Parquet file.
_STORED_ROW_BYTES = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which may be far too high. Triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(df: DataFrame) -> bool:
    """Return True if the estimated size is within the session's group limit. Triggers no job."""
    return estimated_bytes(df) <= get_group_limit(df.sparkSession) * _STORED_ROW_BYTES


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, by ``keys`` if given; leave a large one as is.

    A few megabytes of compressed JSON, or of groups for a Python UDF, take many seconds to
    process, and Spark would otherwise assign them to a single task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < num_cores * _SMALL_BYTES_PER_CORE
    return df.repartition(num_cores, *keys) if is_small else df
