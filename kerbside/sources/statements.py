"""Ad-hoc SQL over the tables of a database."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from kerbside.functions.times import wall_clock
from kerbside.schemas import INPUT_TABLES, TRANSIT_TABLES
from kerbside.sources.database import Database


def register_views(database: Database, table_names: Iterable[str]) -> None:
    """Register tables, including any created by jobs, as temporary views with the same names."""
    specs = {spec.name: spec for spec in (*TRANSIT_TABLES, *INPUT_TABLES)}
    for name in table_names:
        if name in specs:
            df = database.read(specs[name])
        else:
            df = database.spark.read.parquet(str(database.folder / f"{name}.parquet"))
        df.createOrReplaceTempView(name)


def run_statement(
    database: Database,
    statement: str | Path,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query, given as a string or a file ``Path``.

    Parameters are bound to ``:name`` markers as values, which prevents SQL injection.
    """
    query = (
        statement.read_text(encoding="utf-8")
        if isinstance(statement, Path)
        else statement
    )
    query_args = {
        name: wall_clock(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    # Opening a table triggers a file listing, so register only tables named in the query.
    register_views(
        database, [name for name in database.table_names() if name in query.lower()]
    )
    return database.spark.sql(query, args=query_args)
