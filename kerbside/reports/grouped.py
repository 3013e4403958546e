"""Apply a user-defined pandas function to each group in CSV files or a SQL query result."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.grouped import Schema, apply_to_groups
from kerbside.sources.database import Database
from kerbside.sources.export import CsvOptions, read_csv
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.sinks import Sink
from kerbside.sources.statements import run_statement


@dataclass(frozen=True)
class GroupJob:
    """Arguments for ``apply_to_groups``. ``output`` defaults to a scratch path."""

    keys: Sequence[str]
    function: Callable
    schema: Schema
    output: Sink | str | None = None

    def over(self, df: DataFrame) -> DataFrame:
        output = self.output or new_scratch_path(df.sparkSession, "groups")
        return apply_to_groups(df, self.keys, self.function, self.schema, output)

    def over_csv(
        self,
        spark: SparkSession,
        path: str,
        csv_schema: Schema,
        options: CsvOptions = None,
    ) -> DataFrame:
        """Run the job on CSV files of any size. Groups may span multiple files."""
        return self.over(read_csv(spark, path, csv_schema, options))

    def over_query(
        self,
        database: Database,
        statement: str | Path,
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run the job on the result of a SQL query; see ``run_statement`` for the arguments."""
        return self.over(run_statement(database, statement, parameters))
