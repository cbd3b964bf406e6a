"""SparkSession setup, library-specific configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting that tunes how work is distributed without affecting results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = Setting("spark.wreckoner.hotKeyRows", 20_000)
EDGES_PER_TASK = Setting("spark.wreckoner.edgesPerTask", 1_000_000)
GROUPS_PER_TASK = Setting("spark.wreckoner.groupsPerTask", 500_000)
PAIR_BLOCK_ITEMS = Setting("spark.wreckoner.pairBlockItems", 500)
BYTES_PER_BATCH = Setting("spark.wreckoner.bytesPerBatch", 256 * 2**30)
BATCHES_PER_COMPACTION = Setting("spark.wreckoner.batchesPerCompaction", 32)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    app_name: str = "wreckoner", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``spark-submit``."""
    defaults = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Recording a call site for each column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so that small tables don't leave the cluster idle."""
    items = list(items)
    if len(items) == 1:
        return [job(items[0])]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
