import math
from collections import Counter

from pyspark.sql import functions as F

from kerbside.llm.prefix_sums import sort_into_balanced_partitions


def test_range_partitions_are_balanced_and_exceed_shuffle_partition_count(spark):
    # Skewed input: the first 10% of keys hold most of the size. One key is null, one is duplicated.
    rows = [
        (None, 5),
        (3, 1),
        *((n, 100 if n < 200 else 1) for n in reversed(range(2000))),
    ]
    df = spark.createDataFrame(rows, "key long, size long")
    sorted_df = sort_into_balanced_partitions(
        df, F.struct("key"), F.col("size"), target=1000
    )
    actual = sorted_df.withColumn("task", F.spark_partition_id()).collect()

    assert [row["key"] for row in actual] == [None, *sorted([3, *range(2000)])]
    partition_sizes = Counter()
    for row in actual:
        partition_sizes[row["task"]] += row["size"]
    cores = spark.sparkContext.defaultParallelism
    assert len(partition_sizes) == cores * math.ceil(22 / cores)
    assert max(partition_sizes.values()) <= 1000 + 100
