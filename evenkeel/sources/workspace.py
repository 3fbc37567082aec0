"""Scratch directories for intermediate tables, and default output locations."""

import functools
import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import SparkSession

from evenkeel.sources.filesystem import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir``, or a unique path in the shared directory. Neither is cleaned up."""
    return output_dir or f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return f"{_scratch_folder(spark, shared_folder(spark))}/{uuid4().hex}"


def scoped_scratch_path(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a unique path in the shared directory, deleted on exit."""
    return SharedPath(spark, shared_folder(spark)).passing_child()


@functools.lru_cache(maxsize=64)
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    return SharedPath(spark, parent).new_temporary_child("scratch")


@functools.cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="evenkeel-")
