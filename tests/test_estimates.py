"""Test approximate reports against exact results, and models against held-out data."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.anomalies.queries import trip_anomaly_scores
from kerbside.models import forecasts, profiles, queries
from kerbside.models.directions import infer_directions
from kerbside.reports.queries import approx_fleet_counts, approx_speed_map
from kerbside.schemas import DIRECTIONS, DISRUPTION_LOG, READINGS
from kerbside.service.queries import approx_travel_time_quantiles
from kerbside.sources.database import Database
from kerbside.sources.scratch import materialize
from kerbside.trips.movement import summarise_trips
from tests.brute_force import nearest_rank_quantile
from tests.support import (
    at,
    run_sql_definition,
    records,
    collect_sorted_tuples,
    write_tables,
)

CUTOFF = queries.DEFAULT_CUTOFF


@pytest.fixture(params=["sample", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def has_valid_position(row):
    return (
        None not in (row["lat"], row["lon"])
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
    )


def load_timestamped_readings(spark, data_dir):
    return [
        row
        for row in records(Database(spark, data_dir).read(READINGS))
        if row["read_time"]
    ]


def assert_near_quantile(estimate, values, quantile):
    assert (
        nearest_rank_quantile(values, quantile - 0.02)
        <= estimate
        <= nearest_rank_quantile(values, quantile + 0.02)
    )


def read_report(folder):
    (report_path,) = folder.glob("*.json")
    return json.loads(report_path.read_text())


def test_approx_fleet_counts_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    ids_by_group = defaultdict(list)
    for row in load_timestamped_readings(spark, data_dir):
        route = row["route_tag"]
        day = row["read_time"].date()
        if row["id"] is not None and route not in (None, "None", "nan"):
            levels = ("route_day", "route", "day", "all")
            for level, group in zip(levels, product((route, None), (day, None))):
                ids_by_group[level, *group].append(row["id"])
    for *group, reading_count, vehicle_count in collect_sorted_tuples(
        approx_fleet_counts(spark, data_dir)
    ):
        vehicle_ids = ids_by_group.pop(tuple(group))
        assert reading_count == len(vehicle_ids)
        assert vehicle_count == pytest.approx(len(set(vehicle_ids)), rel=0.05)
    assert not ids_by_group


def test_speed_map_quantiles_are_within_tolerance(spark, data_dir):
    speeds = defaultdict(list)
    for row in load_timestamped_readings(spark, data_dir):
        if has_valid_position(row) and row["speed_kmhr"] in range(151):
            cell = row["lat"] * 200 // 1, row["lon"] * 200 // 1, row["read_time"].hour
            speeds[cell].append(row["speed_kmhr"])
    for *cell, reading_count, stationary_count, p50, p85 in collect_sorted_tuples(
        approx_speed_map(spark, data_dir)
    ):
        values = speeds.pop(tuple(cell))
        assert (reading_count, stationary_count) == (len(values), values.count(0))
        assert_near_quantile(p50, values, 0.5)
        assert_near_quantile(p85, values, 0.85)
    assert not speeds


def test_travel_time_quantiles_are_within_tolerance(spark, data_dir):
    travel_times = defaultdict(list)
    for leg in records(run_sql_definition("leg_travel_times", data_dir)):
        for direction in (leg["direction_tag"], None):
            travel_times[direction, leg["depart_time"].hour].append(leg["travel_s"])
    for direction, hour, leg_count, *estimates in collect_sorted_tuples(
        approx_travel_time_quantiles(spark, data_dir)
    ):
        values = travel_times.pop((direction, hour))
        assert leg_count == len(values)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9)):
            assert_near_quantile(estimate, values, quantile)
    assert not travel_times


def test_trip_forecast_beats_direction_median_baseline(spark, sample, tmp_path):
    trips = run_sql_definition("trip_summaries", sample).to_pandas()
    training = trips[trips.trip_end < CUTOFF]
    medians = training.groupby("direction_tag").duration_s.quantile(
        0.5, interpolation="lower"
    )
    predictions = queries.forecast_trip_duration(
        spark, sample, report_dir=str(tmp_path)
    ).toPandas()
    baseline = predictions.direction_tag.map(medians).fillna(
        nearest_rank_quantile(list(training.duration_s), 0.5)
    )
    mae = (predictions.predicted_s - predictions.actual_s).abs().mean()
    baseline_mae = (baseline - predictions.actual_s).abs().mean()

    assert len(predictions) == (trips.trip_id >= CUTOFF).sum()
    assert mae <= 0.95 * baseline_mae
    assert read_report(tmp_path)["mean_abs_error_s"] == pytest.approx(mae)
    assert read_report(tmp_path)["baseline_error_s"] == pytest.approx(baseline_mae)


def test_trip_forecast_avoids_label_leakage_and_covers_unseen_directions(
    spark, odd_tables
):
    trips = materialize(summarise_trips(Database(spark, odd_tables).read(READINGS)))
    is_test = F.day("trip_id") >= CUTOFF.day

    def forecast_with_override(column, test_value, cutoff=CUTOFF):
        modified_trips = trips.withColumn(
            column, F.when(is_test, test_value).otherwise(F.col(column))
        )
        predictions = forecasts.evaluate_trip_duration_forecast(
            modified_trips, cutoff
        ).predictions
        return [
            row[-1]
            for row in collect_sorted_tuples(
                predictions, "vehicle_id", "trip_id", "predicted_s"
            )
        ]

    assert (
        forecast_with_override("duration_s", 0)
        == forecast_with_override("duration_s", 10**6)
        != []
    )
    assert all(
        0 < seconds < 10**5
        for seconds in forecast_with_override("direction_tag", "unseen")
    )
    assert set(
        forecast_with_override("duration_s", 0, cutoff=datetime(2020, 1, 1))
    ) == {None}


def test_leg_forecast_beats_median_baseline_and_upper_bound_is_calibrated(
    spark, sample, tmp_path
):
    legs = run_sql_definition("leg_travel_times", sample).to_pandas()
    baseline = nearest_rank_quantile(list(legs[legs.trip_id < CUTOFF].travel_s), 0.5)
    predictions = queries.forecast_leg_times(
        spark, sample, report_dir=str(tmp_path)
    ).toPandas()
    mae = (predictions.predicted_s - predictions.actual_s).abs().mean()
    baseline_mae = (baseline - predictions.actual_s).abs().mean()
    coverage = (predictions.actual_s <= predictions.upper_s).mean()

    assert len(predictions) == (legs.trip_id >= CUTOFF).sum()
    assert (
        (predictions.predicted_s > 0) & (predictions.predicted_s <= predictions.upper_s)
    ).all()
    assert mae <= 0.97 * baseline_mae
    assert 0.84 <= coverage <= 0.96
    assert read_report(tmp_path)["coverage"] == pytest.approx(coverage)


def test_direction_inference_is_accurate_on_held_out_readings(spark, sample, tmp_path):
    predictions = queries.infer_missing_directions(
        spark, sample, report_dir=str(tmp_path)
    ).toPandas()
    labelled = predictions.dropna(subset="known_tag")
    accuracy = (labelled.known_tag == labelled.predicted_tag).mean()
    assert accuracy >= 0.9
    assert read_report(tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_infers_valid_route_direction_for_every_non_training_reading(spark, odd_tables):
    database = Database(spark, odd_tables)
    cutoff = datetime(2024, 1, 22, 12)
    route_directions = set(
        collect_sorted_tuples(
            database.read(DIRECTIONS).dropna(subset="route_tag"), "route_tag", "tag"
        )
    )
    expected = [
        (row["reading_key"], row["direction_tag"] if is_labelled else None)
        for row in load_timestamped_readings(spark, odd_tables)
        for is_labelled in [
            (row["route_tag"], row["direction_tag"]) in route_directions
        ]
        if has_valid_position(row) and row["route_tag"] in dict(route_directions)
        if not (is_labelled and row["read_time"] < cutoff)
    ]
    predictions = infer_directions(
        database.read(READINGS), database.read(DIRECTIONS), cutoff
    ).predictions
    assert collect_sorted_tuples(predictions, "reading_key", "known_tag") == sorted(
        expected
    )
    assert (
        set(collect_sorted_tuples(predictions, "route_tag", "predicted_tag"))
        <= route_directions
    )


def test_direction_clusters_are_compact_and_numbered_by_smallest_tag(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in load_timestamped_readings(spark, data_dir):
        hourly_counts[row["direction_tag"]][row["read_time"].hour] += 1
    direction_tags = collect_sorted_tuples(
        Database(spark, data_dir).read(DIRECTIONS), "tag"
    )

    actual = collect_sorted_tuples(queries.cluster_direction_profiles(spark, data_dir))
    tags, reading_counts, clusters, distances = map(np.array, zip(*actual))
    assert list(tags) == [
        tag for (tag,) in direction_tags if hourly_counts[tag].sum() >= 30
    ]
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    hourly_shares = (
        np.array([hourly_counts[tag] for tag in tags]) / reading_counts[:, None]
    )
    centroids = np.array(
        [hourly_shares[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((hourly_shares[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(squared_distances.min(axis=1))
    assert (
        distances.sum()
        <= 0.85 * ((hourly_shares - hourly_shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, distinct):
    rows = [
        (f"d{i}", 30, [float(hour == i % distinct) for hour in range(24)])
        for i in range(9)
    ]
    actual = profiles.cluster_profiles(
        spark.createDataFrame(rows, ["direction_tag", "readings", "profile"])
    )
    assert collect_sorted_tuples(actual) == [
        (f"d{i}", 30, i % distinct, 0.0) for i in range(9)
    ]


def test_injected_anomalies_are_flagged_with_expected_top_score_component(
    spark, tmp_path
):
    def make_trip_readings(vehicle, points, step_s=60):
        return [
            {"reading_key": f"{vehicle}{i:02d}", "id": vehicle, "direction_tag": "A"}
            | {
                "lat": north / 300,
                "lon": east / 300,
                "read_time": at(0) + i * timedelta(0, step_s),
            }
            for i, (north, east) in enumerate(points)
        ]

    path = [(north, 0) for north in range(20)]
    readings = [
        row
        for n in range(15)
        for row in make_trip_readings(f"normal{n}-", path, 53 + n)
    ]
    readings += make_trip_readings(
        "detour", [(north, 2 * (4 < north < 14)) for north, _ in path], 66
    )
    readings += make_trip_readings("crawl", path, 150)
    readings += make_trip_readings("halt", path[:10] + [path[9]] * 10 + path[10:], 42)
    stops = [
        {"stop_key": f"{n}", "direction_tag": "A", "lat": n / 300, "lon": 0.0}
        for n in range(20)
    ]
    input_dir = write_tables(
        tmp_path, vehicle_locations=readings, stops=stops, directions=[{"tag": "A"}]
    )

    scored_trips = records(trip_anomaly_scores(spark, input_dir))
    top_components = {
        row["vehicle_id"]: max(
            ("path", "pace", "stopping"), key=lambda name: row[f"{name}_score"]
        )
        for row in scored_trips
        if row["unusual"]
    }
    assert len(scored_trips) == 18
    assert top_components == {"detour": "path", "crawl": "pace", "halt": "stopping"}


def test_every_trip_gets_a_finite_score(spark, odd_tables):
    scored_trips = collect_sorted_tuples(
        trip_anomaly_scores(spark, odd_tables), "vehicle_id", "trip_id", "score"
    )
    trips = collect_sorted_tuples(
        run_sql_definition("trip_summaries", odd_tables), "vehicle_id", "trip_id"
    )
    assert [row[:2] for row in scored_trips] == trips
    assert all(0 <= row[2] < float("inf") for row in scored_trips)


def test_detects_logged_disruptions_with_low_false_positive_rate(spark, sample):
    def load_intervals(
        name: str, start_col: str, end_col: str | None = None
    ) -> pd.DataFrame:
        df = run_sql_definition(name, sample).to_pandas()
        return df[["vehicle_id"]].assign(
            start=df[start_col], end=df[end_col or start_col]
        )

    # Some log entries are false alarms, so only count those confirmed by a rule-based detector.
    detections = {
        "detour": load_intervals("off_route_readings", "read_time"),
        "breakdown": load_intervals("stalled_vehicles", "start_time", "end_time"),
        "crawl": load_intervals("slow_leg_anomalies", "depart_time"),
    }
    disruption_log = Database(spark, sample).read(DISRUPTION_LOG).toPandas()
    incidents = pd.concat(
        df.assign(kind=kind) for kind, df in detections.items()
    ).merge(disruption_log)
    incidents = incidents[
        (incidents.start <= incidents.end_time)
        & (incidents.start_time <= incidents.end)
    ]

    trips = trip_anomaly_scores(spark, sample).toPandas()
    pairs = trips.reset_index().merge(incidents, on="vehicle_id")
    midpoint_offset = (
        pairs.start_time + (pairs.end_time - pairs.start_time) / 2 - pairs.trip_id
    )
    is_during_trip = midpoint_offset.dt.total_seconds().between(0, pairs.duration_s)
    is_disrupted = trips.index.isin(pairs["index"][is_during_trip])
    assert is_disrupted.sum() > 30 and trips.unusual[is_disrupted].mean() >= 0.8
    assert trips.unusual[~is_disrupted].mean() <= 0.05
