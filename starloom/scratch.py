"""Store intermediate results in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.files import TemporaryFolder

# Use the fastest Zstandard level, which still produces much smaller files than Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's temporary folder in the shared directory. It is removed when the application ends."""
    parent = shared_folder(spark)
    key = spark.sparkContext.applicationId, parent
    return _application_folders.get(key) or _application_folders.setdefault(
        key, TemporaryFolder(spark, parent)
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else with the application."""
    folder = _scope.get() or application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit to limit storage use in long runs."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage, freezes nondeterministic values, and gives downstream steps column
    pruning and accurate size statistics for query planning.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
