"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wellspark.sources.files import Folder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, kept until the scope or application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch files created in the block on exit. Required for long-running jobs."""
    with Folder(spark, _get_application_folder(spark)).temporary_child(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    path = make_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.conf.get("spark.app.id"), checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(
            spark, checkpoint_dir
        ).make_temporary_child("wellspark")
    return _application_folders[cache_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
