"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.definitions import get_sql_definition
from kerbside.schemas import COLLECTED_TABLES, INPUT_TABLES, TableSpec

Record = Mapping[str, Any]

# A Monday.
START = datetime(2024, 1, 22, 8)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(spec: TableSpec, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), _strip_timezones(to_arrow_schema(spec.schema))
    )


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to the folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in (*COLLECTED_TABLES, *INPUT_TABLES):
        table = make_arrow_table(spec, tables.pop(spec.name, []))
        # Parquet statistics exclude NaN, which makes DuckDB's min/max pruning incorrect.
        pq.write_table(table, folder / f"{spec.name}.parquet", write_statistics=False)
    assert not tables
    return str(folder)


def records(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Collect rows as dictionaries with timezone-naive timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return table.cast(_strip_timezones(table.schema)).to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in records(data)]
    return sorted(rows, key=_sort_key)


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(get_sql_definition(name)))


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql_definition(name, data_dir)
    assert _strip_timezones(actual.schema) == _strip_timezones(expected.schema)
    assert_same_rows(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            raise AssertionError(f"got {actual_row}, expected {expected_row}")
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _strip_timezones(schema: pa.Schema) -> pa.Schema:
    return pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in schema
    )


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    def key(value: Any) -> tuple:
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    return [key(value) for value in row]
