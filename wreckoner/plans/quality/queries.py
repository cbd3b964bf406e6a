"""Entry points for cleaning the stored tables and running data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators.cleaning import drop_duplicates
from wreckoner.plans.quality import links, master, profiles
from wreckoner.schema import PERSON_KEY, UNIT_KEY
from wreckoner.sources.scratch import new_scratch_path
from wreckoner.sources.tables import (
    read_dataset,
    read_table,
    read_tables,
    write_dataset,
)


def dedupe_rows(
    spark: SparkSession, data_dir: str, *, table: str = "units"
) -> DataFrame:
    """Drop exact duplicate rows from ``table`` (the vehicle table by default)."""
    return drop_duplicates(read_table(spark, data_dir, table))


def dedupe_by_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "persons",
    keys: Sequence[str] = tuple(PERSON_KEY),
) -> DataFrame:
    """Deduplicate ``table`` on ``keys``, keeping one whole row per key (per person by default)."""
    return drop_duplicates(read_table(spark, data_dir, table), keys)


def vehicle_master(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each vehicle's latest known values as one record and quarantine null-key rows."""
    units = read_table(spark, data_dir, "units")
    tables = {
        "vehicle_master": master.vehicle_master(units),
        "keyless_units": units.filter("crash_id IS NULL OR unit_nbr IS NULL"),
    }
    return write_dataset(spark, tables, output or new_scratch_path(spark, "master"))[
        "vehicle_master"
    ]


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's grain by counting duplicates on its candidate keys."""
    return profiles.duplicate_profile(read_dataset(spark, data_dir))


def unit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles that have conflicting rows, and the columns that differ."""
    return profiles.find_key_conflicts(read_table(spark, data_dir, "units"), UNIT_KEY)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value tokens, placeholders and distinct values in every column."""
    return profiles.missing_value_profile(read_dataset(spark, data_dir))


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every label with its frequency to help spot placeholders, codes and misspellings."""
    tables = read_dataset(
        spark, data_dir, "units", "persons", "endorsements", "restrictions"
    )
    return profiles.label_frequencies(tables)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that joins drop because their vehicle, person or crash is missing."""
    return links.orphan_keys(read_dataset(spark, data_dir))


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out that duplicate keys would cause in the joins used by the analyses."""
    tables = read_dataset(spark, data_dir, "units", "persons", "charges", "damages")
    return links.join_fanout_profile(tables)


def casualty_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose casualty counts are lower than their person records show."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return links.casualty_reconciliation(units, persons)
