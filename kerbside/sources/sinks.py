"""Output sinks. A sink is any callable that writes a DataFrame and returns the target's contents.

The sinks in this module never truncate existing data; see ``SAVE_MODES``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from kerbside.schemas import TableSpec
from kerbside.sources.database import Database
from kerbside.sources.files import validate_save_mode

Sink = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FolderSink:
    """Write to a folder in any Spark format. ``options`` apply to both the writer and reader."""

    path: str
    mode: str = "error"
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, df: DataFrame) -> DataFrame:
        partition_cols = list(self.partition_by) or None
        df.write.save(
            self.path,
            self.format,
            validate_save_mode(self.mode),
            partition_cols,
            **self.options
        )
        stored_df = df.sparkSession.read.load(
            self.path, self.format, df.schema, **self.options
        )
        return stored_df.to(df.schema.toNullable())


@dataclass(frozen=True)
class CatalogSink:
    """Write to a session catalog table that can be queried with SQL or ``spark.table``.

    Appends resolve columns by name. Files are stored in the catalog's warehouse unless the
    ``path`` option is set. The table stays registered across sessions only in a persistent catalog.
    """

    name: str
    mode: str = "error"
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, df: DataFrame) -> DataFrame:
        partition_cols = list(self.partition_by) or None
        df.write.saveAsTable(
            self.name,
            self.format,
            validate_save_mode(self.mode),
            partition_cols,
            **self.options
        )
        return df.sparkSession.table(self.name).to(df.schema.toNullable())


@dataclass(frozen=True)
class UpsertSink:
    """Idempotently upsert into a keyed transit database table, creating it if needed."""

    database: Database
    spec: TableSpec

    def __call__(self, df: DataFrame) -> DataFrame:
        table = self.database.open(self.spec)
        table.upsert(df)
        return table.read()


def resolve_sink(
    folder: str | None, table_name: str | None, mode: str = "error"
) -> Sink | None:
    """Return a sink for the Parquet folder or catalog table, or None if neither is given."""
    if folder and table_name:
        raise ValueError("give a folder or a table, not both")
    if table_name:
        return CatalogSink(table_name, mode)
    return FolderSink(folder, mode) if folder else None
