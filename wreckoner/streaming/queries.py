"""Entry points that stream all available data from a dataset's tables and return the result.

Rerun with the same ``output`` to process only new files, or pass ``every='1 minute'`` to keep the
query running. Without ``output``, the query starts from the beginning in a scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.schema import (
    AMENDMENT_COLUMNS,
    CHARGES,
    DELIVERY_COLUMNS,
    PERSONS,
    UNITS,
)
from wreckoner.sources.scratch import new_scratch_path
from wreckoner.sources.tables import read_table
from wreckoner.streaming import jobs
from wreckoner.streaming.runner import read_stream, start


def _run_job(
    spark: SparkSession,
    job: Callable[[str, str], DataStreamWriter],
    table: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    output = output or new_scratch_path(spark, "stream")
    start(spark, job(output, table), output, table, every).awaitTermination()
    return read_table(spark, output, table)


def stream_csv_ingest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ingest each delivered charge file exactly once."""
    deliveries = read_stream(spark, data_dir, "csv_files", DELIVERY_COLUMNS)
    return _run_job(
        spark, partial(jobs.ingest_csv, deliveries), "delivered_charges", **options
    )


def stream_dedupe_charges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Deduplicate charges, regardless of how late duplicates arrive."""
    charges = read_stream(spark, data_dir, "charges", CHARGES.columns)
    return _run_job(
        spark, partial(jobs.pass_on_once, charges), "distinct_charges", **options
    )


def stream_crashes_by_gender_state(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Maintain ranked crash counts per gender and licence state."""
    persons = read_stream(spark, data_dir, "persons", PERSONS.columns)
    job = partial(jobs.count_crashes_by_gender_state, persons)
    return _run_job(spark, job, "crashes_by_gender_state", **options)


def stream_daily_casualties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain daily vehicle and casualty totals as late and corrected reports arrive."""
    units = read_stream(spark, data_dir, "units", UNITS.columns)
    return _run_job(
        spark,
        partial(jobs.total_daily_casualties, units),
        "daily_casualties",
        **options,
    )


def stream_alcohol_zips(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join the vehicle and person streams to maintain alcohol-related crash counts per ZIP code."""
    units = read_stream(spark, data_dir, "units", UNITS.columns)
    persons = read_stream(spark, data_dir, "persons", PERSONS.columns)
    job = partial(jobs.count_alcohol_crashes_by_zip, units, persons)
    return _run_job(spark, job, "alcohol_crashes_by_zip", **options)


def stream_speeding_charges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Enrich licensed persons' incoming speeding charges with stored vehicle data."""
    charges = read_stream(spark, data_dir, "charges", CHARGES.columns)
    job = partial(jobs.report_speeding_charges, charges, data_dir)
    return _run_job(spark, job, "speeding_charges", **options)


def stream_latest_amendments(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Maintain each amended vehicle's latest record from an out-of-order feed with duplicates."""
    amendments = read_stream(spark, data_dir, "unit_amendments", AMENDMENT_COLUMNS)
    return _run_job(
        spark, partial(jobs.track_amendments, amendments), "amended_units", **options
    )
