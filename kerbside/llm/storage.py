"""Direct file I/O from Spark tasks, on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from kerbside.sources.files import SharedPath


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a job's output folder and return its URI. Raise if the folder is not empty."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.uri()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def read_partition(uri: str, column: str, value: int) -> list[pa.RecordBatch]:
    """Read the ``column=value`` partition of a Parquet table written by Spark."""
    file_system, path = _resolve_uri(uri)
    selector = fs.FileSelector(f"{path}/{column}={value}", allow_not_found=True)
    files = [
        f.path
        for f in file_system.get_file_info(selector)
        if f.base_name.startswith("part-")
    ]
    if not files and file_system.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(uri)
    batches = []
    for file in files:
        with pq.ParquetFile(file, filesystem=file_system) as parquet_file:
            batches += parquet_file.read(use_threads=False).to_batches()
    return batches


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` on success.

    A failed task leaves at most a hidden temporary file, which does not affect its retry.
    """
    file_system, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
