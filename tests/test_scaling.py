"""Check the physical plan properties that keep jobs efficient on large and skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbside.catalog import get_all_queries
from kerbside.ingest import flatten
from kerbside.operators import partitioning
from kerbside.operators.joins import look_up
from kerbside.operators.ordering import Ordering
from kerbside.schemas import DIRECTIONS, READINGS, RESPONSES, STOPS
from kerbside.session import GROUP_LIMIT_SETTING
from kerbside.sources.database import Database
from kerbside.trips.visits import USE_STORED_STOP_TIMES_SETTING, store_stop_times
from tests.support import (
    assert_matches_definition,
    at,
    physical_plan,
    collect_sorted_tuples,
    write_tables,
)

QUERIES = get_all_queries()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<![a-z])Exchange ", plan))


@pytest.mark.parametrize(
    "name", ["segment_trips", "trip_summaries", "stalled_vehicles"]
)
def test_vehicle_windows_use_one_shuffle_and_no_join(spark, small_sample, name):
    plan = physical_plan(QUERIES[name](spark, small_sample))
    assert count_shuffles(plan) == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["segment_trips", "busiest_routes", "reads_per_day", "reads_per_hour"]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, set_conf, small_sample, name
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(QUERIES[name](spark, small_sample))
    assert "GreaterThanOrEqual(read_time" in plan
    assert "speed_kmhr" not in plan


@pytest.mark.parametrize(
    "name",
    ["connection_edges", "nearest_stop", "off_route_readings", "schedule_adherence"],
)
def test_spatial_and_temporal_joins_are_equi_joins_without_python_udfs(
    spark, small_sample, name
):
    plan = physical_plan(QUERIES[name](spark, small_sample))
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "parser", [flatten.stops, flatten.timetable_cells, flatten.fresh_readings]
)
def test_flattening_parses_each_payload_once_without_shuffle(
    spark, small_sample, parser
):
    plan = physical_plan(parser(Database(spark, small_sample).read(RESPONSES)))
    assert count_shuffles(plan) == 0
    assert plan.count("parseJson(") == 1


def test_reading_selected_days_prunes_partitions(spark, small_sample):
    table = Database(spark, small_sample).copy([READINGS]).table(READINGS)
    plan = physical_plan(table.read(["2024-01-25"]))
    assert re.search(r"PartitionFilters: \[[^]]*2024-01-25", plan)


@pytest.mark.parametrize(
    "name, options, first, last",
    [
        (
            "reads_per_hour",
            {"as_of": date(2024, 1, 23)},
            "2024-01-23T00",
            "2024-01-23T20",
        ),
        (
            "segment_trips",
            {"left": at(0), "right": at(7200)},
            "2024-01-22T08",
            "2024-01-22T12",
        ),
    ],
)
def test_time_filter_prunes_partitions_and_keeps_rows_with_mismatched_keys(
    spark, set_conf, tmp_path, name, options, first, last
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    times = {
        f"v_{t:%Y-%m-%d %H:%M}": t
        for t in (at(hours * 3600) for hours in range(-8, 60, 4))
    }
    times |= {
        "v_2024-03-01 00:00": at(60),
        "no time": at(120),
        "v_2020-01-01 00:00": at(90_000),
    }
    vehicle = {"id": "v", "direction_tag": "A"}
    rows = [vehicle | {"reading_key": k, "read_time": t} for k, t in times.items()]
    source_dir = write_tables(tmp_path / "given", vehicle_locations=rows)
    Database(spark, source_dir).copy([READINGS], f"{tmp_path}/db")

    result = QUERIES[name](spark, f"{tmp_path}/db", **options)
    assert re.search(r"PartitionFilters: \[[^]]*period", physical_plan(result))
    hours = re.findall(r"period=([^/]+\d)/", " ".join(result.inputFiles()))
    assert (min(hours), max(hours)) == (first, last)
    assert (
        collect_sorted_tuples(result)
        == collect_sorted_tuples(QUERIES[name](spark, source_dir, **options))
        != []
    )


@pytest.mark.parametrize(
    "name", ["flatten_schedules", "flatten_vehicle_locations", "dedupe_readings"]
)
def test_large_feed_payloads_are_not_shuffled(spark, small_sample, monkeypatch, name):
    monkeypatch.setattr(partitioning, "estimated_bytes", lambda _: 10**14)
    plan = physical_plan(QUERIES[name](spark, small_sample))
    assert "payload" not in plan[: plan.rindex("Exchange ")]
    assert "parseJson(" in plan[plan.rindex("Exchange ") :]


def test_leg_jobs_can_reuse_stored_stop_times(spark, small_sample, set_conf):
    database = Database(spark, small_sample).copy([READINGS, DIRECTIONS, STOPS])
    store_stop_times(database)
    set_conf(USE_STORED_STOP_TIMES_SETTING, "true")
    legs = QUERIES["leg_travel_times"](spark, str(database.folder))
    assert all("/stop_times.parquet/" in file for file in legs.inputFiles())
    assert_matches_definition(legs, "leg_travel_times", small_sample)


def test_hot_key_is_split_when_all_timestamps_are_equal(spark, set_conf):
    set_conf(GROUP_LIMIT_SETTING, 2000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100)
    df = spark.range(60_000).select("id", key.alias("key"), F.lit(0).alias("time"))
    prepared = Ordering(keys=["key"], order=["time", "id"]).prepare(df)
    window_sizes = prepared.groupBy(*set(prepared.columns) - {"id", "time"}).count()
    total_rows, max_window_size = window_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 60_000
    assert max_window_size <= 2000


def test_lookup_against_own_aggregate_uses_skew_join(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.shuffle.partitions", 32)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    facts = spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("x")
    )
    joined = look_up(facts, facts.groupBy("key").agg(F.max("x").alias("top")), "key")
    result = joined.groupBy("key").agg(F.count_if(F.col("x") < F.col("top")))
    result.collect()
    assert "skew=true" in physical_plan(result)
