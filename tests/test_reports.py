"""Test report behaviour that full-result comparisons miss: ordering, filters, reruns and custom jobs."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from kerbside.catalog import get_all_queries
from kerbside.cli import main
from kerbside.reports.grouped import GroupJob
from kerbside.sources.database import Database
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    records,
    collect_sorted_tuples,
    write_tables,
)

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    "name, columns, descending",
    [
        ("all_stops", ["direction_tag", "stop_order"], False),
        ("list_stops_along_direction", ["direction_tag", "stop_order"], False),
        ("stops_on_direction", ["direction_tag", "stop_number"], False),
        ("busiest_routes", ["reads_taken"], True),
    ],
)
def test_reports_have_expected_sort_order(spark, sample, name, columns, descending):
    sort_keys = [
        [row[column] for column in columns]
        for row in records(QUERIES[name](spark, sample))
    ]
    sort_keys = [key for key in sort_keys if None not in key]
    assert len(sort_keys) > 5 and sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize("name", ["list_stops_along_direction", "stops_on_direction"])
def test_stop_list_can_be_filtered_by_direction(spark, small_sample, name):
    all_rows = records(run_sql_definition(name, small_sample))
    expected = [
        tuple(row.values()) for row in all_rows if row["direction_tag"] == "40_0_40"
    ]
    assert 0 < len(expected) < len(all_rows)
    assert_same_rows(
        collect_sorted_tuples(
            QUERIES[name](spark, small_sample, direction_tag="40_0_40")
        ),
        expected,
    )


def test_connections_scan_returns_written_rows(spark, small_sample, tmp_path):
    options = {"target": str(tmp_path), "distance_m": 20}
    written_rows = collect_sorted_tuples(
        QUERIES["stop_connections"](spark, small_sample, **options)
    )
    assert (
        0
        < len(written_rows)
        < len(run_sql_definition("stop_connections", small_sample))
    )
    assert (
        collect_sorted_tuples(QUERIES["connections_scan"](spark, str(tmp_path)))
        == written_rows
    )


@pytest.mark.parametrize(
    "name, folder",
    [
        ("feed_scan", "landing"),
        ("csv_scan", "target"),
        ("grouped_apply_query", "target"),
    ],
)
def test_rerun_to_existing_path_fails_unless_mode_is_ignore(
    spark, small_sample, tmp_path, name, folder
):
    options = {folder: str(tmp_path / "out")}
    first_run_rows = collect_sorted_tuples(
        QUERIES[name](spark, small_sample, **options)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        QUERIES[name](spark, small_sample, **options)
    with pytest.raises(ValueError, match="mode must be"):
        QUERIES[name](spark, small_sample, mode="overwrite", **options)
    assert_same_rows(
        collect_sorted_tuples(
            QUERIES[name](spark, small_sample, mode="ignore", **options)
        ),
        first_run_rows,
    )


def test_group_job_applies_function_to_csv_and_query_sources(spark, tmp_path):
    def sum_ids(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tag": key, "total": group["id"].sum()})

    job = GroupJob(["tag"], sum_ids, "tag string, total long")
    rows = [(1, "a"), (2, "b"), (4, "a")]
    (tmp_path / "rows.csv").write_text("\n".join(f"{id_};{tag}" for id_, tag in rows))
    csv_result_df = job.over_csv(
        spark, f"{tmp_path}/rows.csv", "id long, tag string", {"sep": ";"}
    )
    assert collect_sorted_tuples(csv_result_df) == [("a", 5), ("b", 2)]

    data_dir = write_tables(
        tmp_path, agencies=[{"id": id_, "tag": tag} for id_, tag in rows]
    )
    statement = "SELECT * FROM agencies WHERE id > :least"
    query_result_df = job.over_query(Database(spark, data_dir), statement, {"least": 1})
    assert collect_sorted_tuples(query_result_df) == [("a", 4), ("b", 2)]


def test_transit_edge_is_excluded_from_path_on_key_collision_with_walking_edge(
    spark, tmp_path
):
    # Transit edge "a" -> "b" on direction "d" and walking edge "a" -> "b_d" share the key "a_b_d".
    stop_lats = {"a": 0.0, "b": 0.01, "c": 0.02, "b_d": 0.0001}
    stops = [
        {"stop_key": tag, "tag": tag, "lat": lat, "lon": 0.0, "agency_tag": "x"}
        | {
            "direction_tag": "d" if stop_order < 3 else None,
            "stop_along_direction": stop_order,
        }
        for stop_order, (tag, lat) in enumerate(stop_lats.items())
    ]
    readings = [
        {"reading_key": key, "direction_tag": "d", "lat": lat, "lon": 0.0}
        for key, lat in [("first link", 0.005), ("second link", 0.015)]
    ]
    data_dir = write_tables(
        tmp_path,
        agencies=[{"id": 1, "tag": "x"}],
        directions=[{"tag": "d", "agency_tag": "x"}],
        stops=stops,
        vehicle_locations=readings,
    )
    assert collect_sorted_tuples(
        QUERIES["off_route_readings"](spark, data_dir), "reading_key"
    ) == [("first link",)]


def test_cli_does_not_default_to_sample_values(spark, small_sample, capsys):
    with pytest.raises(SystemExit, match="--set origin="):
        main(f"query fastest_routes --database {small_sample}".split())
    main(f"query reads_per_hour --database {small_sample}".split())
    assert "2024-01-30" not in capsys.readouterr().out
