"""Entry points for queries on the free-text columns.

``options`` are forwarded to the function of the same name in this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.plans.text import offences, search, wordings
from wreckoner.sources.storage import exists
from wreckoner.sources.tables import read_table, read_tables, table_path


def contains_pattern(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Search charges with named regular expressions and compare with the 'SPEED' keyword search."""
    return search.contains_pattern(read_table(spark, data_dir, "charges"), **options)


def damaged_property_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notes, crashes and alcohol-related crashes for each term in the damage notes."""
    damages, units = read_tables(spark, data_dir, "damages", "units")
    return search.damaged_property_terms(damages, units)


def charge_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring pairs of charges and compute their lift."""
    return wordings.charge_cooccurrence(read_table(spark, data_dir, "charges"))


def charge_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of a charge under the most frequent variant."""
    return wordings.charge_spelling_groups(read_table(spark, data_dir, "charges"))


def charge_offence_types(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify charges into offence types, training on ``charge_labels`` if that table exists."""
    has_labels = exists(spark, table_path(data_dir, "charge_labels"))
    labels = read_table(spark, data_dir, "charge_labels") if has_labels else None
    return offences.charge_offence_types(
        read_table(spark, data_dir, "charges"), labels, **options
    )


def speeding_makes_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count licensed speeders per make using the classifier, and report keyword search errors."""
    units, charges, persons = read_tables(
        spark, data_dir, "units", "charges", "persons"
    )
    classified_charges = charge_offence_types(spark, data_dir)
    return offences.speeding_makes_by_meaning(
        units, charges, persons, classified_charges
    )
