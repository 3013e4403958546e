import uuid
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from kerbside.cli import main
from kerbside.reports import queries
from kerbside.reports.grouped import GroupJob
from kerbside.schemas import LONG, TEXT, TableSpec, columns
from kerbside.sources.database import Database
from kerbside.sources.sinks import (
    CatalogSink,
    FolderSink,
    Sink,
    UpsertSink,
    resolve_sink,
)
from tests.support import assert_matches_definition, collect_sorted_tuples

TOTALS = TableSpec("totals", columns(tag=TEXT, total=LONG), key=("tag",))


@pytest.fixture
def namespace(spark, tmp_path) -> Iterator[str]:
    """Create a temporary database in the session's in-memory catalog and yield its name."""
    name = f"results_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/warehouse'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def totals(spark, sink: Sink, rows: list[tuple]) -> list[tuple]:
    def sum_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tag": key, "total": group["n"].sum()})

    job = GroupJob(["tag"], sum_group, TOTALS.schema, sink)
    return collect_sorted_tuples(
        job.over(spark.createDataFrame(pd.DataFrame(rows, columns=["tag", "n"])))
    )


@pytest.mark.parametrize(
    "query", [queries.grouped_apply_csv, queries.grouped_apply_query]
)
def test_group_results_can_be_read_by_table_name(spark, small_sample, namespace, query):
    query(spark, small_sample, table=f"{namespace}.groups")
    assert_matches_definition(
        spark.sql(f"TABLE {namespace}.groups"), query.__name__, small_sample
    )


def test_catalog_sink_supports_error_ignore_and_append_but_rejects_overwrite(
    spark, namespace
):
    def make_sink(mode: str) -> Sink:
        return CatalogSink(f"{namespace}.totals", mode, partition_by=["tag"])

    assert totals(spark, make_sink("error"), [("07", 1), ("07", 4)]) == [("07", 5)]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        totals(spark, make_sink("error"), [("b", 2)])
    with pytest.raises(ValueError, match="mode must be"):
        totals(spark, make_sink("overwrite"), [("b", 2)])
    assert totals(spark, make_sink("ignore"), [("b", 2)]) == [("07", 5)]
    assert totals(spark, make_sink("append"), [("b", 2)]) == [("07", 5), ("b", 2)]
    assert collect_sorted_tuples(spark.sql(f"SHOW PARTITIONS {namespace}.totals")) == [
        ("tag=07",),
        ("tag=b",),
    ]


def test_upsert_sink_updates_existing_keys_on_rerun(spark, tmp_path):
    sink = UpsertSink(Database(spark, str(tmp_path)), TOTALS)
    assert totals(spark, sink, [("a", 1), ("b", 2)]) == [("a", 1), ("b", 2)]
    assert totals(spark, sink, [("a", 1), ("a", 4)]) == [("a", 5), ("b", 2)]


def test_folder_sink_supports_custom_format_and_options(spark, tmp_path):
    sink = FolderSink(f"{tmp_path}/out", format="csv", options={"sep": ";"})
    assert totals(spark, sink, [("a", 1), ("a", 4)]) == [("a", 5)]
    assert "".join(file.read_text() for file in tmp_path.glob("out/*.csv")) == "a;5\n"


def test_callable_can_be_used_as_sink(spark):
    assert totals(spark, lambda df: df.where("total > 1"), [("a", 1), ("b", 2)]) == [
        ("b", 2)
    ]


def test_folder_and_table_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        resolve_sink("/some/folder", "some_table")


def test_cli_saves_result_as_table(spark, small_sample, namespace):
    main(
        [
            "query",
            "fleet_size",
            "--database",
            small_sample,
            "--table",
            f"{namespace}.fleet",
        ]
    )
    assert_matches_definition(
        spark.table(f"{namespace}.fleet"), "fleet_size", small_sample
    )
