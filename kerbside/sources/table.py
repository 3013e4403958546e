"""A keyed Parquet table with in-place updates and crash recovery.

Parquet has no row-level updates, so a write rewrites each affected partition once. Partitions are
kept small: hourly for tables with a time column, or hash buckets for large tables without one.
Other tables, such as routes, have the single partition ``undated``.

Spark writes all new partitions to a hidden staging folder, then commits them one at a time. If the
commit is interrupted, readers see the staged rows and the next writer uses them to complete it.
Concurrent writers are not supported. Recovery relies on the staging folder and success marker of
Spark's default commit protocol, so updates under any other protocol are rejected.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbside.functions.columns import ColumnOrName
from kerbside.functions.times import to_datetime, wall_clock
from kerbside.operators.merge import keep_greatest, merge_rows
from kerbside.operators.partitioning import estimated_bytes, fits_one_task
from kerbside.schemas import TEXT, TableSpec
from kerbside.session import run_concurrently
from kerbside.sources.files import ManagedFolder, SharedPath
from kerbside.sources.scratch import materialize_and_measure, write_and_measure
from kerbside.sources.sweep import SweepMark

# Partition granularity for new tables; existing tables keep their layout. "hour" suits tables
# updated throughout the day. "day" produces fewer, larger files and disables hash bucketing.
PERIOD_SETTING = "spark.kerbside.partitionPeriod"
_PERIOD_FORMATS = {"day": "yyyy-MM-dd", "hour": "yyyy-MM-dd'T'HH"}
_NUM_BUCKETS = 64

UNDATED_PARTITION = "undated"

# Rows whose event time falls outside their key's period are stored in a sibling folder with this
# suffix. This allows all other folders to be pruned by event time.
_OUT_OF_PERIOD_SUFFIX = "-stray"

# Placeholder partition with a zero-row file, so other tools can infer an empty table's schema.
_SCHEMA_ONLY_PARTITION = "none"

_PARTITION_COLUMN = "period"

# Rebalance by partition only if the average file size would otherwise be below this threshold.
# The check uses conservative estimates of bytes written per task and bytes per stored row.
_SMALL_FILE_BYTES = 256 * 1024
_TASK_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 24

# Marker files for, respectively, a table initialized by ``create``, a fully staged write, and
# a staged write that has since been recovered.
_LAYOUT_MARKER = "_KERBSIDE_LAYOUT_{}"
_SUCCESS_MARKER = "_SUCCESS"
_FINISHED = "_FINISHED"
_STAGING_PREFIX = ".spark-staging-"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_COMMIT_PROTOCOL_SETTING = "spark.sql.sources.commitProtocolClass"
_COMMIT_PROTOCOL_CLASS = (
    "org.apache.spark.sql.execution.datasources.SQLHadoopMapReduceCommitProtocol"
)

TimeBound = date | datetime | None


class Table:
    """The table ``<name>.parquet`` in a database folder.

    Any such Parquet file or folder can be read. Only tables made by ``create`` are writable,
    so an incorrect path cannot corrupt unrelated data.
    """

    def __init__(self, database_folder: SharedPath, spec: TableSpec) -> None:
        self.spark = database_folder.spark
        self.spec = spec
        self.path = database_folder / f"{spec.name}.parquet"
        self._staging = database_folder / f"_staging/{spec.name}"

    def exists(self) -> bool:
        return self.path.exists()

    @cached_property
    def partition(self) -> Column:
        """Column expression that derives a row's partition name from its key."""
        if self.spec.time:
            return self._period_of(self.spec.time)
        if self.spec.bucket and self._period == "hour":
            bucket = F.pmod(F.xxhash64(F.expr(self.spec.bucket)), F.lit(_NUM_BUCKETS))
            return F.format_string("bucket%02d", bucket)
        return F.lit(UNDATED_PARTITION)

    def partition_at(self, timestamp: date | datetime) -> str:
        """Return the partition name for keys with the given timestamp."""
        day, time = to_datetime(timestamp).isoformat().split("T")
        return day if self._period == "day" else f"{day}T{time[:2]}"

    def dated_partitions(self) -> list[str]:
        """Return the sorted names of all time partitions ever written."""
        return sorted(
            {_partition_name(name) for name in _list_partition_folders(self.path)}
            - {UNDATED_PARTITION}
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions. The DataFrame is valid until the table is modified."""
        if partitions is None:
            return self._read(None)
        return self._read(lambda folder: _partition_name(folder) in partitions)

    def read_around(
        self, since: TimeBound = None, until: TimeBound = None
    ) -> DataFrame:
        """Read the partitions that may contain event times in the inclusive range.

        Other partitions, and those purged by retention, are pruned without listing their files.
        The caller must still filter the rows.
        """
        if not self._is_writable() or (since is None and until is None):
            return self.read()
        return self._read(self._folders_around(since, until))

    def create(self, df: DataFrame | None = None) -> bool:
        """Create the table if missing, either empty or from ``df``. Return True if created."""
        if self.exists():
            return False
        folder = ManagedFolder(self._staging, "new")
        if df is None:
            self._no_rows().write.parquet(
                str(_partition_path(folder, _SCHEMA_ONLY_PARTITION))
            )
        else:
            output_df = self._laid_out(
                df, gather=fits_one_task(df) or self._is_scattered(df)
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                str(folder), "append"
            )
        (folder / _LAYOUT_MARKER.format(self._period)).touch()
        folder.rename(self.path)
        return True

    def upsert(
        self, batch: DataFrame, prefer: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Update existing keys and insert new ones; see ``merge_rows``.

        The batch is deduplicated by key, keeping the row with the highest ``prefer`` values, and
        may include extra columns for that ordering. Rows with null keys are dropped. Returns the
        deduplicated batch.
        """
        return self._merge(batch, prefer, insert=True)

    def update(
        self, batch: DataFrame, prefer: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Like ``upsert``, but ignore keys that are not already in the table."""
        return self._merge(batch, prefer, insert=False)

    def expire(self, cutoff: date | datetime) -> None:
        """Delete rows with an event time before the cutoff. Rows with a null event time are kept.

        A ``SweepMark`` checkpoints progress, so a purge scans only the folders that have expired
        or received late-arriving rows since the previous purge, regardless of the table's age.
        """
        self.recover()
        is_expired = F.expr(self.spec.event_time or self.spec.time) < wall_clock(cutoff)
        folder_filter = self._folders_around(None, cutoff)
        affected_folders, populated_folders = (
            self._read_with_folders(folder_filter)
            .agg(
                *(
                    F.collect_set(F.when(condition, F.col(_PARTITION_COLUMN)))
                    for condition in (is_expired, ~is_expired)
                )
            )
            .first()
        )
        partitions = set(map(_partition_name, affected_folders))
        self.rewrite(
            lambda stored: stored.filter(~is_expired.eqNullSafe(True)), partitions
        )
        scanned_folders = list(
            filter(folder_filter, _list_partition_folders(self.path))
        )
        checkpoint = SweepMark.load(self._mark_file)
        checkpoint.revised(
            scanned_folders, populated_folders, self.partition_at(cutoff)
        ).save(self._mark_file)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        num_new_rows: int = 0,
    ) -> None:
        """Overwrite all or selected partitions with the result of applying ``transform`` to them.

        Output rows must belong to the same partitions or to ones that do not exist yet.
        Partitions with no output rows are truncated last, so ``transform`` must be safe to
        reapply after a failure. ``num_new_rows`` estimates how many rows it adds; providing
        it may avoid a shuffle.
        """
        self.recover()
        if partitions is not None and not partitions:
            return
        target_folders = {
            folder
            for folder in _list_partition_folders(self.path)
            if partitions is None or _partition_name(folder) in partitions
        }
        stored_df = self.read(partitions)
        should_rebalance = partitions is None or self._would_splinter(
            len(partitions), num_new_rows, stored_df
        )
        transformed_df = transform(stored_df)
        checkpoint = SweepMark.load(self._mark_file)
        # Late rows may repopulate purged folders, so reset the checkpoint until those are known.
        if checkpoint.before:
            SweepMark().save(self._mark_file)
        written_folders = self._overwrite(transformed_df, should_rebalance)["folders"]
        run_concurrently(
            self.spark,
            [
                partial(self._empty, name)
                for name in target_folders - set(written_folders)
            ],
        )
        if checkpoint.before:
            checkpoint.revised(target_folders, written_folders).save(self._mark_file)

    def recover(self) -> None:
        """Complete any write that was fully staged but interrupted during commit."""
        if not self._is_writable():
            raise PermissionError(f"{self.path} was not created as a writable table")
        if self.spark.conf.get(_COMMIT_PROTOCOL_SETTING) != _COMMIT_PROTOCOL_CLASS:
            raise RuntimeError(
                f"tables can be changed only with the default {_COMMIT_PROTOCOL_SETTING}"
            )
        for staging_path in self._unfinished():
            self._overwrite(
                self._scan(staging_path, _list_partition_folders(staging_path))
            )
            (staging_path / _FINISHED).touch()

    def _is_writable(self) -> bool:
        return (self.path / _LAYOUT_MARKER.format(self._period)).exists()

    @cached_property
    def _period(self) -> str:
        for period in _PERIOD_FORMATS:
            if (self.path / _LAYOUT_MARKER.format(period)).exists():
                return period
        period = self.spec.period or self.spark.conf.get(PERIOD_SETTING, "hour")
        if period not in _PERIOD_FORMATS:
            raise ValueError(f"{PERIOD_SETTING} must be one of {list(_PERIOD_FORMATS)}")
        return period

    @cached_property
    def _mark_file(self) -> SharedPath:
        return self.path / "_KERBSIDE_SWEPT"

    def _period_of(self, time: str) -> Column:
        name = F.date_format(F.expr(time), _PERIOD_FORMATS[self._period])
        return F.coalesce(name, F.lit(UNDATED_PARTITION))

    def _folders_around(
        self, since: TimeBound, until: TimeBound
    ) -> Callable[[str], bool]:
        """Return a predicate for folders that may currently contain event times in the range."""
        min_partition, max_partition = map(
            self.partition_at, (since or datetime.min, until or datetime.max)
        )
        checkpoint = SweepMark.load(self._mark_file)

        def should_scan(folder: str) -> bool:
            # Years outside the four-digit range have a leading sign and do not sort correctly by name.
            is_candidate = (
                min_partition <= folder <= max_partition
                or folder.endswith(_OUT_OF_PERIOD_SUFFIX)
                or not folder[0].isalnum()
            )
            return is_candidate and not checkpoint.clears(folder)

        return should_scan

    def _merge(
        self, batch: DataFrame, prefer: Sequence[ColumnOrName], insert: bool
    ) -> DataFrame:
        key_cols = list(self.spec.key)
        merge_cols = [
            name for name in batch.columns if name in self.spec.columns or not prefer
        ]
        deduped_df, metrics = materialize_and_measure(
            keep_greatest(
                batch.dropna(subset=key_cols), key_cols, [*prefer, *merge_cols]
            ).select(*merge_cols),
            partitions=F.collect_set(self.partition),
        )
        self.rewrite(
            lambda stored: merge_rows(stored, deduped_df, key_cols, insert=insert),
            metrics["partitions"],
        )
        return deduped_df

    def _read(self, folder_filter: Callable[[str], bool] | None) -> DataFrame:
        return self._read_with_folders(folder_filter).selectExpr(*self.spec.columns)

    def _read_with_folders(
        self, folder_filter: Callable[[str], bool] | None
    ) -> DataFrame:
        df = self._scan(
            self.path,
            folder_filter
            and list(filter(folder_filter, _list_partition_folders(self.path))),
        )
        for staging_path in self._unfinished():
            folders = list(filter(folder_filter, _list_partition_folders(staging_path)))
            df = df.filter(~F.col(_PARTITION_COLUMN).isin(folders)).union(
                self._scan(staging_path, folders)
            )
        return df

    def _scan(self, table: SharedPath, folders: list[str] | None) -> DataFrame:
        schema = StructType([*self.spec.schema, StructField(_PARTITION_COLUMN, TEXT)])
        reader = self.spark.read.schema(schema)
        if folders is None:
            return reader.parquet(str(table))
        if not folders:
            return self._no_rows().withColumn(
                _PARTITION_COLUMN, F.lit(UNDATED_PARTITION)
            )
        paths = (f"{table}/{_PARTITION_COLUMN}={name}" for name in folders)
        df = reader.option("basePath", str(table)).parquet(*paths)
        return df.filter(F.col(_PARTITION_COLUMN).between(min(folders), max(folders)))

    def _unfinished(self) -> list[SharedPath]:
        staging_paths = (
            self.path / name for name in self.path.names(f"{_STAGING_PREFIX}*")
        )
        return [
            p
            for p in staging_paths
            if (p / _SUCCESS_MARKER).exists() and not (p / _FINISHED).exists()
        ]

    def _is_scattered(self, df: DataFrame) -> bool:
        """Return True if a new table has too few rows per partition to skip rebalancing."""
        counts = df.agg(F.count_distinct(self.partition), F.count("*")).first()
        return self._would_splinter(*counts, stored=self._no_rows())

    def _would_splinter(
        self, partitions: int, num_new_rows: int, stored: DataFrame
    ) -> bool:
        """Return True if every task writing to every partition would produce small files."""
        total_bytes = estimated_bytes(stored) + num_new_rows * _ROW_BYTES
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, total_bytes / _TASK_BYTES
        )
        remaining_file_budget = total_bytes / _SMALL_FILE_BYTES - num_tasks * partitions
        return remaining_file_budget <= 0 or remaining_file_budget < len(
            stored.inputFiles()
        )

    def _laid_out(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Apply the schema and add the partition column. ``gather`` rebalances for fewer files."""
        folder = self.partition
        if self.spec.event_time:
            period_differs = self._period_of(self.spec.event_time) != folder
            is_out_of_period = F.expr(self.spec.event_time).isNotNull() & period_differs
            folder = F.when(
                is_out_of_period, F.concat(folder, F.lit(_OUT_OF_PERIOD_SUFFIX))
            ).otherwise(folder)
        df = (
            df.selectExpr(*self.spec.columns)
            .to(self.spec.schema)
            .withColumn(_PARTITION_COLUMN, folder)
        )
        is_partitioned = self.spec.time or (self.spec.bucket and self._period == "hour")
        return (
            df.hint("rebalance", _PARTITION_COLUMN) if is_partitioned and gather else df
        )

    def _overwrite(self, df: DataFrame, gather: bool = True) -> dict[str, Any]:
        """Run a dynamic partition overwrite and return the written folder names as ``folders``."""

        def write(output_df: DataFrame) -> None:
            writer = output_df.write.partitionBy(_PARTITION_COLUMN).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.option(_SUCCESS_MARKER_SETTING, True).parquet(
                str(self.path), "overwrite"
            )

        output_df = self._laid_out(df, gather)
        return write_and_measure(
            output_df, write, folders=F.collect_set(_PARTITION_COLUMN)
        )

    def _empty(self, name: str) -> None:
        """Truncate a partition folder. A partitioned write of zero rows creates no data files."""
        writer = (
            self._no_rows()
            .withColumn(_PARTITION_COLUMN, F.lit(name))
            .write.partitionBy(_PARTITION_COLUMN)
        )
        writer.option(_SUCCESS_MARKER_SETTING, False).parquet(
            str(_partition_path(self.path, name)), "overwrite"
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select().to(self.spec.schema)


def _partition_path(table: SharedPath, name: str) -> SharedPath:
    return table / f"{_PARTITION_COLUMN}={name}"


def _partition_name(folder: str) -> str:
    return folder.removesuffix(_OUT_OF_PERIOD_SUFFIX)


def _list_partition_folders(table: SharedPath) -> list[str]:
    names = (entry.partition("=")[2] for entry in table.names(f"{_PARTITION_COLUMN}=*"))
    return [name for name in names if name != _SCHEMA_ONLY_PARTITION]
