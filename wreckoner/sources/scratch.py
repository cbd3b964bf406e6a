"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wreckoner.errors import InputError
from wreckoner.session import is_local, settings
from wreckoner.sources.storage import child, resolve_hadoop_path

_MATERIALIZED_PATHS: list[str] = []
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wreckoner-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local(spark):
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current Spark application's scratch directory."""
    app_dir = f"wreckoner-{spark.sparkContext.applicationId}"
    return child(get_checkpoint_dir(spark), f"{app_dir}/{prefix}-{uuid4().hex}")


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives
    Spark accurate size statistics and allows column pruning in downstream steps.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    _MATERIALIZED_PATHS.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def low_disk_mode(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables per-job shuffle file cleanup and zstd compression.

    Peak disk usage for a chain of materialized steps is then that of the largest step rather than
    the sum of all steps. Cleanup or compression settings already on the session take precedence.
    """
    defaults = {
        key: value
        for key, value in _LOW_DISK_CONF.items()
        if not spark.conf.get(key, None)
    }
    return settings(spark, defaults)


def discard_intermediates(spark: SparkSession) -> None:
    """Delete only the scratch tables created by ``materialize`` in this process.

    Call this after all results are written or displayed, because they may still read these tables.
    """
    while _MATERIALIZED_PATHS:
        fs, path = resolve_hadoop_path(spark, _MATERIALIZED_PATHS.pop())
        fs.delete(path, True)
