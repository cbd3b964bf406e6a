"""Idempotent micro-batch sinks that preserve exactly-once semantics on replay.

Each write is numbered from its batch ID and depends only on lower-numbered writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.session import BATCHES_PER_COMPACTION
from wreckoner.sources.tables import (
    append_rows,
    expire_superseded_writes,
    get_latest_write_number,
    read_table,
    table_path,
    write_table,
)

BatchHandler = Callable[[DataFrame, int], object]
Compactor = Callable[[DataFrame], DataFrame]


def build_append_writer(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Build a writer that appends to a table using Spark's built-in exactly-once file sink."""
    return df.writeStream.format("parquet").option("path", table_path(folder, name))


def build_stateful_batch_writer(
    df: DataFrame, handler: BatchHandler, folder: str, name: str
) -> DataStreamWriter:
    """Build a writer whose ``handler(batch_df, batch_id)`` reads each batch once to write ``name``.

    Spark only commits streaming state when the batch is evaluated. A replay skips any write that
    is already committed, so in that case a no-op write forces evaluation.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if get_latest_write_number(batch_df.sparkSession, folder, name) == batch_id:
            batch_df.write.format("noop").mode("append").save()
        handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)


def compute_running_totals(
    deltas: DataFrame, keys: Sequence[str], folder: str, name: str, batch_id: int
) -> DataFrame:
    """Return the per-key sum of ``deltas`` and the totals stored before ``batch_id``."""
    if batch_id > 0:
        previous_totals = read_table(
            deltas.sparkSession, folder, name, as_of=batch_id - 1
        )
        deltas = deltas.union(previous_totals.select(*deltas.columns))
    sums = (
        F.sum(column).alias(column) for column in deltas.columns if column not in keys
    )
    return deltas.groupBy(*keys).agg(*sums)


def replace(df: DataFrame, folder: str, name: str, write_number: int) -> DataFrame:
    """Overwrite the table with ``df`` and expire writes no longer needed for replay."""
    written_df = write_table(df, folder, name, number=write_number)
    expire_superseded_writes(df.sparkSession, folder, name, as_of=write_number - 1)
    return written_df


def append_changelog(
    changes: DataFrame, compact: Compactor, folder: str, name: str, batch_id: int
) -> DataFrame:
    """Append a micro-batch's ``changes`` to a table and return only the newly written rows.

    Existing rows are periodically rewritten with ``compact`` to limit how many batches readers
    scan. Each micro-batch therefore has two write numbers: compaction first, then the append.
    """
    spark = changes.sparkSession
    if batch_id > 0 and batch_id % BATCHES_PER_COMPACTION.get(spark) == 0:
        history_df = read_table(spark, folder, name, as_of=2 * batch_id - 1)
        replace(compact(history_df), folder, name, 2 * batch_id)
    return append_rows(changes, folder, name, number=2 * batch_id + 1)


def read_changelog_before(
    spark: SparkSession, folder: str, name: str, batch_id: int
) -> DataFrame:
    """Read the rows stored by ``append_changelog`` before micro-batch ``batch_id``."""
    return read_table(spark, folder, name, as_of=2 * batch_id)
