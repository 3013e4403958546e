"""Test that sparse joins and updates on a large table avoid shuffling unaffected rows."""

import pytest
from pyspark.sql import functions as F

from kerbside.operators.joins import join_with_bloom_filter, split_by_keys
from kerbside.schemas import READINGS
from kerbside.session import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from kerbside.sources import table as tables
from kerbside.sources.database import Database
from tests.support import at, make_dataframe, physical_plan, collect_sorted_tuples


@pytest.fixture
def sides(spark, set_conf):
    set_conf(GROUP_LIMIT_SETTING, 10)
    set_conf(BROADCAST_LIMIT_SETTING, 4000)
    join_key = F.nullif(F.col("id") % 2000, F.lit(0)).alias("key")
    small_df = spark.range(0, 2400, 20).select(
        F.nullif("id", F.lit(0)).alias("key"), -F.col("id")
    )
    return spark.range(3000).select("id", join_key), small_df.toDF("key", "value")


@pytest.mark.parametrize(
    "how", ["inner", "left", "left_semi", "left_anti", "full_outer"]
)
def test_bloom_filter_join_matches_regular_join(sides, how):
    large_df, small_df = sides
    for right_df in (small_df, small_df.withColumn("key", F.col("key").cast("int"))):
        assert collect_sorted_tuples(
            join_with_bloom_filter(large_df, right_df, ["key"], how)
        ) == collect_sorted_tuples(large_df.join(right_df, "key", how))


def test_split_by_keys_separates_most_unmatched_rows_without_shuffle(sides):
    large_df, small_df = sides
    candidate_df, unmatched_df = split_by_keys(large_df, small_df.select("key"))
    assert candidate_df.count() == 3000 - unmatched_df.count() < 300
    assert "hashpartitioning" not in physical_plan(unmatched_df)


def test_large_table_create_and_update_avoid_shuffle(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf(GROUP_LIMIT_SETTING, 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    original_write = tables.write_and_measure
    plans = []

    def write_spy(df, *args, **metrics):
        plans.append(physical_plan(df))
        return original_write(df, *args, **metrics)

    monkeypatch.setattr(tables, "write_and_measure", write_spy)
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", 1, raising=False)
    keys = sorted(f"v_{at(60 * n):%Y-%m-%d %H:%M}" for n in range(120))
    table = Database(spark, str(tmp_path)).table(READINGS)
    table.create(
        make_dataframe(
            spark, READINGS, [{"reading_key": key, "lat": 1.0} for key in keys]
        )
    )
    table.update(
        spark.createDataFrame([(keys[5], 2.0), ("new", 2.0)], ["reading_key", "lat"])
    )
    assert collect_sorted_tuples(table.read(), "reading_key", "lat") == [
        (k, 1.0 + (k == keys[5])) for k in keys
    ]
    assert plans and not any("hashpartitioning" in plan for plan in plans)
