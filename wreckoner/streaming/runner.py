"""Read tables as streams and run streaming jobs from their checkpoints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wreckoner.errors import InputError
from wreckoner.functions.sql_text import to_schema_ddl
from wreckoner.operators import kernels
from wreckoner.session import BYTES_PER_BATCH, is_local
from wreckoner.sources import storage
from wreckoner.sources.tables import table_path

# State grows without bound, so store it on disk and checkpoint only its changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"
_QUERY_START_LOCK = Lock()


def read_stream(
    spark: SparkSession, folder: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream a table's existing and future Parquet files, using ``columns`` as the schema.

    Files are ingested regardless of modification time, so backfills are included. For tables
    written by this library, the stream covers the current snapshot and every later committed write.
    """
    source = table_path(folder, name)
    if not storage.exists(spark, source):
        raise InputError(f"{folder} lacks table {name}")
    if storage.is_file(spark, source):
        # The file stream source requires a directory or a glob pattern.
        source = storage.child(folder, f"{{{name}.parquet}}")
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH.get(spark), maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(to_schema_ddl(columns)).parquet(source)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the
    shuffle and overload one task. Each task therefore deduplicates locally first.
    """
    return df.mapInArrow(kernels.distinct_per_batch, df.schema).dropDuplicates()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys so a starting query copies them."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    spark: SparkSession,
    job: DataStreamWriter,
    output: str,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start ``job``, resuming from its checkpoint in ``output`` if one exists.

    It processes all available data and stops, unless ``every`` sets an interval such as '1 minute'.
    """
    job = job.trigger(processingTime=every) if every else job.trigger(availableNow=True)
    defaults = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition has its own state stores, so the default 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, defaults):
        return job.start(checkpointLocation=storage.child(output, f"progress/{name}"))
