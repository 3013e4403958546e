"""Disk usage reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES_PER_MB = 1024 * 1024


def compute_database_sizes(files: DataFrame) -> DataFrame:
    """Compute each database's size in MB from a file inventory, ignoring files of unknown size."""
    total_bytes = F.sum(
        F.col("data_length").cast("decimal(20, 0)") + F.col("index_length")
    )
    return files.groupBy(F.col("table_schema").alias("db_name")).agg(
        F.round(total_bytes.cast("double") / _BYTES_PER_MB, 1).alias("size_mb")
    )
