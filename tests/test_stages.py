from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from kerbside.cli import main
from kerbside.plans import queries, stages
from kerbside.schemas import AGENCIES, COLLECTED_TABLES, INPUT_TABLES, TRANSIT_TABLES
from kerbside.settings import Settings
from kerbside.sources.database import Database
from kerbside.sources.feed import write_landing_responses
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    records,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def given(small_sample):
    specs = (*COLLECTED_TABLES, *INPUT_TABLES)
    return {
        s.name: records(pq.read_table(f"{small_sample}/{s.name}.parquet"))
        for s in specs
    }


@pytest.fixture(scope="module")
def expected(given, tmp_path_factory):
    """Build the expected final tables by chaining the SQL definitions of all stages."""
    tables = dict(given)
    folder = tmp_path_factory.mktemp("expected")

    def run_stage_sql(definition):
        return records(run_sql_definition(definition, write_tables(folder, **tables)))

    directions = {
        row["tag"]: row
        for row in tables["directions"] + run_stage_sql("loaded_directions")
    }
    tables.update(
        routes=run_stage_sql("refresh_routes"),
        directions=list(directions.values()),
        stops=run_stage_sql("load_transit_config"),
    )
    tables["schedules"] = run_stage_sql("load_schedules")
    tables["vehicles"] = run_stage_sql("snapshot_active_vehicles")
    tables["vehicle_locations_validation"] = run_stage_sql("load_validation_locations")
    tables["vehicle_locations"] = [
        row
        for row in run_stage_sql("load_vehicle_locations")
        if row["read_time"] is None or row["read_time"] >= datetime(2024, 1, 25)
    ]
    derived_tables = {
        "connections": run_stage_sql("stop_connections"),
        "transit_graph": run_stage_sql("transit_graph"),
    }
    return tables | derived_tables


def assert_tables_equal(database, expected):
    for spec in TRANSIT_TABLES:
        expected_rows = [
            tuple(row[name] for name in spec.columns) for row in expected[spec.name]
        ]
        assert_same_rows(collect_sorted_tuples(database.read(spec)), expected_rows)


def test_initialise_database_creates_tables_and_is_idempotent(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    assert stages.initialise_database(database, "first") == [
        spec.name for spec in TRANSIT_TABLES
    ]
    assert stages.initialise_database(database, "second") == []
    assert collect_sorted_tuples(database.read(AGENCIES)) == [(1, "first")]
    for spec in TRANSIT_TABLES[1:]:
        parquet_df = spark.read.parquet(str(database.table(spec).path)).drop("period")
        assert parquet_df.schema == spec.schema
        assert parquet_df.isEmpty()


def test_stages_run_in_fixed_order_regardless_of_flag_order(spark, tmp_path, capsys):
    main(f"run --database {tmp_path} --apply-retention --stop-connections".split())
    assert capsys.readouterr().out == "ran: stop_connections, apply_retention\n"


def test_invalid_arguments_are_rejected_before_any_write(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unknown stages"):
        stages.run_stages(database, None, Settings(), ["typo"])
    with pytest.raises(ValueError, match="landed responses"):
        stages.run_stages(database, None, Settings(), ["load_schedules"])
    with pytest.raises(ValueError, match="retention_days"):
        Settings(as_of=date(2024, 1, 1), retention_days=0)
    assert not list(tmp_path.iterdir())


def test_query_command_passes_typed_options(spark, small_sample, tmp_path):
    command = f"query direction_activity_by_weekday --database {small_sample}"
    main(
        f"{command} --set route_tag=40 --set as_of=2024-02-05 --output {tmp_path}/out".split()
    )
    result = pq.read_table(tmp_path / "out")
    assert set(collect_sorted_tuples(result, "route_tag", "day")) <= {
        ("40", "Mon"),
        ("40", "Tue"),
    }
    assert result.num_rows
