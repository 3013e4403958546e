"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from kerbside.sources.files import ManagedFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch data on exit so that it does not accumulate in long runs."""
    folder = ManagedFolder(_get_run_folder(spark), "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_run_folder(spark: SparkSession) -> ManagedFolder:
    with _lock:
        parent = get_shared_folder(spark)
        run_key = spark.sparkContext.applicationId, parent
        if run_key not in _run_folders:
            _run_folders[run_key] = ManagedFolder(SharedPath(spark, parent), "kerbside")
            _run_folders[run_key].remove_on_exit()
        return _run_folders[run_key]


def write_and_measure(
    rows: DataFrame, write: Callable[[DataFrame], None], /, **metrics: Column
) -> dict[str, Any]:
    """Call ``write`` on the rows and return the aggregate metrics observed in the same pass."""
    if not metrics:
        write(rows)
        return {}
    observation = Observation()
    write(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get


class ScratchTable:
    """An append-only temporary table in the scratch folder."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = new_scratch_path(spark, "rows")
        self._schema: StructType | None = None

    def append(self, rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
        """Append rows and return the aggregate metrics computed over them."""
        self._schema = rows.schema
        return write_and_measure(
            rows, lambda df: df.write.parquet(self._path, "append"), **metrics
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(self._path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage, avoids recomputation across consumers, and gives Spark
    accurate size statistics for choosing broadcast joins.
    """
    return materialize_and_measure(rows)[0]


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    table = ScratchTable(rows.sparkSession)
    metric_values = table.append(rows, **metrics)
    return table.read(), metric_values
