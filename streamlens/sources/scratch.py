"""Scratch directories and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import is_local
from streamlens.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is cleaned up when the process exits."""
    return tempfile.TemporaryDirectory(prefix="streamlens-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Only local sessions fall back to a local temporary directory, since other cluster nodes could not read it.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_root().name
    path = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the ``with`` block on exit. Consume any results inside the block."""
    scratch_dirs: list[str] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_dirs:
            Files(spark, path).remove(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so downstream joins only broadcast the table if it is actually small.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
