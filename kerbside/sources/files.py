"""Path utilities for the session's Hadoop file system: local, HDFS or an object store."""

import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Supported behaviours when the output folder exists: fail, skip the write, or append.
SAVE_MODES = ("error", "ignore", "append")


def validate_save_mode(mode: str) -> str:
    """Return ``mode`` if in ``SAVE_MODES``. Overwrite is rejected as it could wipe any folder."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    return mode


class SharedPath:
    """A file or folder accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._location.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        glob_filter = getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = self._file_system.listStatus(self._path, glob_filter)
        # Fetch all paths as a single string to avoid one Py4J round trip per entry.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.uri().rstrip('/')}/")[1:])

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._file_system.createNewFile(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        if not self.exists():
            raise FileNotFoundError(self._location)
        try:
            with closing(self._file_system.open(self._path)) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            raise OSError(f"cannot read {self}") from error

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file. An interrupted write may leave it truncated."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def rename(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")


class ManagedFolder(SharedPath):
    """A folder created and owned by this instance. It is the only path type that can be deleted."""

    def __init__(self, parent: SharedPath, label: str) -> None:
        super().__init__(
            parent.spark, f"{str(parent).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Remove the folder when the application ends."""
        self._file_system.deleteOnExit(self._path)
