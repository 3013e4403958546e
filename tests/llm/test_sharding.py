import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.llm import queries
from kerbside.llm.prefix_sums import with_prefix_sums
from kerbside.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, read_rows, with_clashing_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples


@pytest.mark.parametrize("query", [queries.balanced_shards])
def test_shard_assignments_match_running_total_reference(result, corpus):
    encoded = [
        (row["doc_id"], (row["text"] or "").encode()) for row in read_rows(corpus)
    ]
    rows = [(doc_id, zlib.crc32(text), len(text) + 8) for doc_id, text in encoded]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    target_size = math.ceil(sum(size for *_, size in rows) / 24)
    expected = []
    offset = 0
    rows_per_shard = Counter()
    for doc_id, checksum, size in rows:
        shard = (offset + size // 2) // target_size
        expected.append(
            (doc_id, size, checksum, "bytes", shard, rows_per_shard[shard], None)
        )
        rows_per_shard[shard] += 1
        offset += size
    assert_same_rows(collect_sorted_tuples(result), expected)


def test_shards_identical_rows_evenly_and_preserves_columns(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, [{"doc_id": None, "text": "same"}] * 60)
    )
    sharded_df = assign_shards(docs, 4)
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [
        (s, slot) for s in range(4) for slot in range(15)
    ]
    assert set(collect_sorted_tuples(sharded_df, "size", "row", "a.b")) == {
        ("size", "row", "a.b")
    }

    write_shards(sharded_df, f"{tmp_path}/shards")
    assert pq.read_table(tmp_path / "shards/shard=2")["slot"].to_pylist() == list(
        range(15)
    )


def test_prefix_sums_spread_skewed_key_across_partitions(spark):
    df = spark.range(0, 24_000, 1, 5).withColumn(
        "key", F.when(F.col("id") >= 20_000, 1)
    )
    prefix_sums_df = with_prefix_sums(df, F.struct("key", "id"), before=F.col("id"))
    actual = records(prefix_sums_df.withColumn("task", F.spark_partition_id()))
    assert [row["before"] for row in actual] == [
        n * (n - 1) // 2 for n in range(24_000)
    ]
    assert max(Counter(row["task"] for row in actual).values()) < 2 * 24_000 / 8
