import random
from itertools import accumulate, groupby, repeat

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.functions.geo import distance_m, segment_distance_m
from kerbside.functions.quantiles import quantile
from kerbside.functions.tags import normalize_stop_tag
from kerbside.operators.grouped import apply_to_salted_groups, apply_to_groups
from kerbside.operators.joins import join_covering_intervals, join_next_event
from kerbside.operators.merge import keep_greatest, merge_rows
from kerbside.operators.ordering import Ordering
from kerbside.operators.proximity import join_within_radius
from tests.brute_force import metres, nearest_rank_quantile
from tests.support import assert_same_rows, collect_sorted_tuples


def timed(spark, data, columns):
    """Build a DataFrame with a string key followed by timestamps, given as Unix seconds."""
    key_col, *time_cols = columns.split()
    data = spark.createDataFrame(pd.DataFrame(data, columns=[key_col, *time_cols]))
    return data.withColumns({name: F.timestamp_seconds(name) for name in time_cols})


def to_unix_seconds(df):
    time_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: F.unix_seconds(name) for name in time_cols})


def test_known_distances(spark):
    cases = [
        (43.65, -79.38, 43.65, -79.38, 0.0),
        (43.65, -79.38, 43.6501, -79.38, 11.123),
        (43.65, -79.38, 43.65, -79.379, 80.483),
        (0.0, 179.9998, 0.0, -179.9998, 44.492),
        (0.0, 0.0, 1.0, 0.0, 111_229.833),
        (0.0, 0.0, None, 0.0, None),
    ]
    pairs_df = spark.createDataFrame(cases, list("abcde"))
    for actual, expected in pairs_df.select(
        F.round(distance_m(*"abcd"), 3), "e"
    ).collect():
        assert actual == expected


def test_segment_distance_handles_interior_endpoint_and_zero_length_cases(spark):
    cases = [
        (1, -1, 1, 1, 1.0),
        (0, 2, 0, 5, 2.0),
        (0, -5, 0, -2, 2.0),
        (3, 4, 3, 4, 5.0),
    ]
    segments_df = spark.createDataFrame(cases, list("abcde")).withColumn(
        "o", F.lit(0.0)
    )
    distance_deg = segment_distance_m(("o", "o"), ("a", "b"), ("c", "d")) / 111_229.833
    for actual, expected in segments_df.select(distance_deg, "e").collect():
        assert actual == pytest.approx(expected)


def test_normalize_stop_tag_removes_markers_anywhere_and_in_order(spark):
    expected = {
        "1_IB": "1",
        "1_OB_ar": "1",
        "1_arch": "1ch",
        "1_O_IBB": "1",
        "1_ib": "1_ib",
    }
    tags_df = spark.createDataFrame(pd.DataFrame({"tag": list(expected)}))
    assert (
        dict(
            collect_sorted_tuples(tags_df.withColumn("node", normalize_stop_tag("tag")))
        )
        == expected
    )


def test_quantile_uses_nearest_rank(spark):
    groups_df = spark.range(1, 131).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("x")
    )
    result_df = groups_df.groupBy("id").agg(quantile("x", 0.5), quantile("x", 0.9))
    assert collect_sorted_tuples(result_df) == [
        (n, *(nearest_rank_quantile(list(range(1, n + 1)), p) for p in (0.5, 0.9)))
        for n in range(1, 131)
    ]


@pytest.mark.parametrize("radius_m", [0.0, 100.0, 25_000_000.0])
def test_radius_join_matches_brute_force_at_poles_and_antimeridian(
    spark, radius_m, any_group_limit
):
    rng = random.Random(2)
    coords = [(0.0, 0.0), (0.0, 0.0), (90.0, 0.0)]
    for _ in range(40):
        coords += [
            (rng.choice([-1, 1]) * rng.uniform(89.998, 90), rng.uniform(-180, 180)),
            (rng.uniform(60, 60.002), rng.choice([-1, 1]) * rng.uniform(179.998, 180)),
            (rng.uniform(-0.002, 0.002), rng.uniform(-0.002, 0.002)),
        ]
    points_df = spark.createDataFrame(
        pd.DataFrame(coords, columns=["a", "b"]).reset_index()
    )
    pairs_df = join_within_radius(
        points_df, points_df.toDF("other", "c", "d"), ("a", "b"), ("c", "d"), radius_m
    )
    distances = [
        (i, j, metres(p, q)) for i, p in enumerate(coords) for j, q in enumerate(coords)
    ]
    assert collect_sorted_tuples(pairs_df, "index", "other") == [
        (i, j) for i, j, d in distances if d <= radius_m
    ]


def test_radius_join_distributes_skewed_pairs_across_partitions(spark):
    lat = F.col("id") % 50 * 1e-6
    lon = F.floor(F.col("id") / 50) * 1e-6
    points_df = spark.range(3000).select(
        "id", (lat + 43.6).alias("a"), (lon - 79.4).alias("b")
    )
    pairs_df = join_within_radius(
        points_df, points_df.toDF("other", "c", "d"), ("a", "b"), ("c", "d"), 100.0
    )
    per_partition_df = pairs_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("pairs"),
        F.sum(F.col("id") * 3000 + F.col("other")).alias("numbers"),
    )
    counts, checksums = zip(
        *collect_sorted_tuples(per_partition_df, "pairs", "numbers")
    )
    assert (sum(counts), sum(checksums)) == (3000**2, sum(range(3000**2)))
    assert max(counts) < 3000**2 / 4


def test_ordering_operators_match_sequential_scan(spark, any_group_limit):
    rng = random.Random(3)
    rows = sorted(
        (
            rng.choice("hhhhhhhhabc"),
            rng.choice([5, rng.randrange(60)]),
            i,
            rng.randrange(30),
        )
        for i in range(300)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, times, ids, values = zip(*group)
        marker_times = [time for time, value in zip(times, values) if value == 0]
        latest_markers = [
            max((marker for marker in marker_times if marker <= time), default=None)
            for time in times
        ]
        neighbours = [None, *ids], [*ids[1:], None]
        bounds = repeat(min(values)), repeat(max(values))
        expected += zip(ids, *neighbours, accumulate(values), latest_markers, *bounds)

    ordering = Ordering(keys=["key"], order=["time", "id"])
    input_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["key", "time", "id", "x"])
    )
    result_df = ordering.prepare(input_df)
    result_df = ordering.with_neighbours(result_df, "id")
    result_df = ordering.with_running_sum(result_df, "total", F.col("x"))
    result_df = ordering.with_latest_mark(result_df, "mark", F.col("x") == 0)
    result_df = ordering.with_extent(result_df, "x", "low", "high")
    result_df = result_df.select(
        "id", "previous.id", "next.id", "total", "mark", "low", "high"
    )
    assert_same_rows(result_df.collect(), expected)


def test_next_event_join_matches_brute_force(spark):
    rng = random.Random(4)
    probes = [(rng.choice("abc"), rng.randrange(-200, 200)) for _ in range(300)]
    events = [(rng.choice("ab"), rng.randrange(-200, 200)) for _ in range(50)]
    result_df = join_next_event(
        timed(spark, probes, "key at"),
        timed(spark, events, "key due"),
        ["key"],
        "at",
        "due",
        10,
    )
    assert_same_rows(
        collect_sorted_tuples(to_unix_seconds(result_df)),
        [
            (
                key,
                at,
                min(
                    (t for k, t in events if k == key and at <= t <= at + 10),
                    default=None,
                ),
            )
            for key, at in probes
        ],
    )


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(5)
    points = [(rng.choice("ab"), rng.randrange(100)) for _ in range(80)]
    intervals = [
        (rng.choice("ab"), *sorted(rng.choices(range(100), k=2))) for _ in range(15)
    ]
    result_df = join_covering_intervals(
        timed(spark, points, "key at"),
        timed(spark, intervals, "key a b"),
        ["key"],
        "at",
        "a",
        "b",
        7,
    )
    assert_same_rows(
        collect_sorted_tuples(to_unix_seconds(result_df)),
        [
            (key, at, a, b)
            for key, at in points
            for k, a, b in intervals
            if k == key and a <= at <= b
        ],
    )


def test_keep_greatest_preserves_entire_row_including_nulls(spark):
    duplicates_df = spark.createDataFrame(
        [("k", 1, "old"), ("k", 2, None)], "key string, n int, v string"
    )
    assert collect_sorted_tuples(
        keep_greatest(duplicates_df, ["key"], ["n"], seen=F.count("*"))
    ) == [("k", 2, None, 2)]


def test_merge_overwrites_supplied_columns_only(spark):
    target_df = spark.createDataFrame(
        [("a", 1.0, "x"), ("b", 2.0, "y"), ("c", 3.0, "z")], list("knt")
    )
    batch_df = spark.createDataFrame(
        [("a", None), ("b", float("nan")), ("d", 4.0)], list("kn")
    )
    updated_rows = [("a", None, "x"), ("b", None, "y"), ("c", 3.0, "z")]
    assert (
        collect_sorted_tuples(merge_rows(target_df, batch_df, ["k"], insert=False))
        == updated_rows
    )
    assert collect_sorted_tuples(merge_rows(target_df, batch_df, ["k"])) == [
        *updated_rows,
        ("d", 4.0, None),
    ]
    keys_only_df = merge_rows(target_df, batch_df.select("k"), ["k"])
    assert collect_sorted_tuples(keys_only_df) == [
        *collect_sorted_tuples(target_df),
        ("d", None, None),
    ]
    with pytest.raises(ValueError, match="typo"):
        merge_rows(target_df, batch_df.toDF("k", "typo"), ["k"])


def test_grouped_apply_gives_same_totals_for_whole_and_salted_groups(spark, tmp_path):
    def sum_counts(group: pd.DataFrame) -> pd.DataFrame:
        return group[["key"]].head(1).assign(n=group["n"].sum(), largest=len(group))

    schema = "key long, n long, largest long"
    input_df = spark.range(900).select(
        "id", F.least("id", F.lit(1)).alias("key"), F.lit(1).alias("n")
    )
    unsalted_df = apply_to_groups(
        input_df, ["key"], sum_counts, schema, str(tmp_path / "whole")
    )
    assert collect_sorted_tuples(unsalted_df) == [(0, 1, 1), (1, 899, 899)]

    partials_df = apply_to_salted_groups(input_df, ["key"], sum_counts, schema, parts=9)
    assert max(collect_sorted_tuples(partials_df, "largest")) < (150,)
    combined_df = apply_to_groups(
        partials_df, ["key"], sum_counts, schema, str(tmp_path / "parts")
    )
    assert collect_sorted_tuples(combined_df, "key", "n") == [(0, 1), (1, 899)]
