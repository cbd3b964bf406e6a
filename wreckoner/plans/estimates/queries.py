"""Entry points for estimates and samples.

``options`` are forwarded to the underlying function. ``output`` is the output directory and
defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.plans.estimates import sampling, sketches
from wreckoner.sources.scratch import new_scratch_path
from wreckoner.sources.tables import (
    read_dataset,
    read_table,
    write_dataset,
    write_table,
)


def approx_crashes_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct crashes per home ZIP code and gender."""
    return sketches.approx_crashes_by_zip(read_table(spark, data_dir, "persons"))


def approx_vehicles_by_period(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct vehicles by month, year and overall."""
    monthly_sketches = sketches.monthly_vehicle_sketches(
        read_table(spark, data_dir, "units")
    )
    output = output or new_scratch_path(spark, "sketches")
    return sketches.vehicles_by_period(
        write_table(monthly_sketches, output, "monthly_vehicle_sketches")
    )


def approx_frequent_charges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the most frequent charge descriptions without counting every rare value."""
    return sketches.approx_frequent_charges(
        read_table(spark, data_dir, "charges"), **options
    )


def approx_filing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's filing delays, which indicate when its data is nearly complete."""
    return sketches.approx_filing_delay(read_table(spark, data_dir, "units"))


def audit_sample(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **options
) -> DataFrame:
    """Sample crashes stratified by severity, and write all their rows as a six-table dataset."""
    tables = read_dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "sample")
    sampled = write_table(
        sampling.sample_crashes(tables["units"], **options), output, "drawn_crashes"
    )
    write_dataset(spark, sampling.filter_tables_by_crashes(tables, sampled), output)
    return sampled
