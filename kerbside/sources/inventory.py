"""List warehouse files using the schema expected by the storage report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches <database>/<table>.parquet as either the file itself or an ancestor folder.
_TABLE_FILE = r"([^/]+)/([^/]+)\.parquet(/[^/]+=[^/]*)*(/[^/]+)?$"


def list_table_files(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Return one row per Parquet file in the warehouse, without opening any files."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return reader.load(warehouse_path, format="binaryFile").select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", _TABLE_FILE, 1).alias("table_schema"),
        F.regexp_extract("path", _TABLE_FILE, 2).alias("stored_table"),
        F.col("length").alias("data_length"),
        F.lit(0).cast("long").alias("index_length"),
    )
