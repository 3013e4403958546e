"""A transit database: a folder containing one ``<name>.parquet`` per table."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import AGENCIES, TRANSIT_TABLES, TableSpec
from kerbside.session import run_concurrently, configure_session
from kerbside.sources.files import SharedPath
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.table import TimeBound, Table


class Database:
    """A folder of tables. Creating an instance applies the library's settings to the session.

    ``period`` overrides the session's partition granularity for newly created tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.folder = SharedPath(spark, folder)
        self._period = period

    def table(self, spec: TableSpec) -> Table:
        return Table(self.folder, replace(spec, period=spec.period or self._period))

    def table_names(self) -> list[str]:
        entries = (entry.rpartition(".") for entry in self.folder.names())
        return [
            name for name, _, ext in entries if ext == "parquet" and name.isidentifier()
        ]

    def open(self, spec: TableSpec) -> Table:
        """Open a job-owned table for writing, creating or recovering it as needed."""
        table = self.table(spec)
        table.create()
        table.recover()
        return table

    def read(
        self, spec: TableSpec, since: TimeBound = None, until: TimeBound = None
    ) -> DataFrame:
        """Read a table. The event time range prunes partitions but does not filter rows."""
        return self.table(spec).read_around(since, until)

    def agency(self) -> str | None:
        """Return the tag of the database's agency, defined as the one with the lowest id."""
        first_row = self.read(AGENCIES).orderBy("id").first()
        return first_row["tag"] if first_row else None

    def create_missing(self, specs: Iterable[TableSpec] = TRANSIT_TABLES) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing_tables = [
            table for table in map(self.table, specs) if not table.exists()
        ]
        run_concurrently(self.spark, [table.create for table in missing_tables])
        return [table.spec.name for table in missing_tables]

    def copy(self, specs: Iterable[TableSpec], folder: str | None = None) -> "Database":
        """Copy the given tables to a writable database in ``folder`` or a scratch folder.

        Tables missing from the source are created empty. Tables that already exist in the
        target are skipped, so an interrupted job can resume with the same folder.
        """
        if not self.table_names():
            raise FileNotFoundError(f"{self.folder} holds no tables")
        if folder:
            target = Database(self.spark, folder)
        else:
            # A scratch copy receives a few large batches, which run faster with larger files.
            target = Database(
                self.spark, new_scratch_path(self.spark, "database"), period="day"
            )

        def copy_table(source: Table) -> None:
            target.table(source.spec).create(source.read() if source.exists() else None)

        run_concurrently(
            self.spark, [partial(copy_table, self.table(spec)) for spec in specs]
        )
        return target
