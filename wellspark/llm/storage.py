"""Scratch space on shared storage, and direct file I/O for Spark tasks."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wellspark.session import session_options
from wellspark.sources.files import Folder
from wellspark.sources.scratch import make_scratch_path, scratch_scope

_DISK_SAVING_OPTIONS = {
    # A step's shuffle files are no longer needed once its output table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope an operator's intermediate data so that only its result remains on disk.

    Tables materialized inside the block are deleted on exit. Yields a function that saves a single
    DataFrame to a location that outlives the block.
    """
    path = make_scratch_path(spark, "result")

    def save_result(df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch_scope(spark), session_options(spark, _DISK_SAVING_OPTIONS):
        yield save_result


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the fully qualified output folder, or raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path).qualified()
    if folder.last_name("*") is not None:
        raise FileExistsError(f"{path} is not empty")
    return folder


def is_local_path(path: str) -> bool:
    """Return whether a path is on the local filesystem, including network mounts."""
    return path.startswith(("/", "file:"))


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    filesystem, file_path = _locate(path)
    folder = file_path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def open_stream(path: str) -> pa.NativeFile:
    filesystem, file_path = _locate(path)
    return filesystem.open_input_stream(file_path, compression=None)


def memory_map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is local and read into memory otherwise."""
    filesystem, file_path = _locate(path)
    with (
        pa.memory_map(file_path)
        if is_local_path(path)
        else filesystem.open_input_file(file_path)
    ) as file:
        return file.read_buffer()


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if is_local_path(path):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
