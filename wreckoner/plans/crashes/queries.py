"""Entry points for crash-level tables and analyses.

``options`` are forwarded to the function of the same name in this package. ``output`` is the
output directory and defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.plans.crashes import fault, outcomes, people, tables, trails, trends
from wreckoner.sources.scratch import new_scratch_path
from wreckoner.sources.tables import read_table, read_tables, write_table


def crash_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the crash table: one row per crash with its vehicles, people, casualties and flags."""
    input_dfs = read_tables(spark, data_dir, "units", "persons", "charges", "damages")
    output = output or new_scratch_path(spark, "crashes")
    return write_table(tables.crash_summary(*input_dfs), output, "crashes")


def crash_severity_ranking(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all crashes by descending severity, globally sorted across files in file name order."""
    ranking_df = tables.crash_severity_ranking(read_table(spark, data_dir, "units"))
    output = output or new_scratch_path(spark, "ranking")
    return write_table(ranking_df, output, "crash_severity_ranking")


def charge_details(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the charges joined to their vehicle and person, as a base for offence analyses."""
    details_df = tables.charge_details(
        *read_tables(spark, data_dir, "charges", "units", "persons")
    )
    return write_table(
        details_df, output or new_scratch_path(spark, "details"), "charge_details"
    )


def licence_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each crashed vehicle with its driver's licence endorsements and restrictions."""
    input_dfs = read_tables(spark, data_dir, "units", "endorsements", "restrictions")
    return tables.licence_conditions(*input_dfs)


def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, vehicles and fatal crashes by year, make and style, with all subtotals."""
    return outcomes.casualty_cube(read_table(spark, data_dir, "units"))


def factor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute casualties per contributing factor and fatality risk relative to other vehicles."""
    return outcomes.factor_outcomes(read_table(spark, data_dir, "units"))


def collision_style_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions per pair of body styles, and how often they result in casualties."""
    return outcomes.collision_style_matrix(read_table(spark, data_dir, "units"))


def motorcycle_endorsement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deaths and charges of riders with and without a motorcycle endorsement."""
    input_dfs = read_tables(spark, data_dir, "units", "endorsements", "charges")
    return outcomes.motorcycle_endorsement_gap(*input_dfs)


def circumstance_itemsets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find frequent itemsets of body style, factors, damage, insurance cover and outcome."""
    return outcomes.circumstance_itemsets(
        read_table(spark, data_dir, "units"), **options
    )


def daily_crash_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each state's daily crash count with the preceding four weeks, and flag spikes."""
    return trends.daily_crash_trend(read_table(spark, data_dir, "units"), **options)


def weekly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile crashes, alcohol involvement and deaths by hour of the week, for patrol planning."""
    return trends.weekly_risk_profile(read_table(spark, data_dir, "units"))


def fault_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's ratio of at-fault to not-at-fault vehicles in two-vehicle crashes."""
    return fault.fault_ratios(*read_tables(spark, data_dir, "units", "persons"))


def monthly_crash_nowcast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each month's final crash count, adjusting for reporting lag."""
    return trends.monthly_crash_nowcast(read_table(spark, data_dir, "units"), **options)


def age_band_outcomes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare deaths, serious injuries and alcohol involvement across age bands."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return people.age_band_outcomes(units, persons, **options)


def restriction_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles driven in breach of a licence restriction, and whether anyone was charged."""
    input_dfs = read_tables(spark, data_dir, "units", "restrictions", "charges")
    return people.restriction_breaches(*input_dfs)


def repeat_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat crashes of the same vehicle, with the previous crash and the days since it."""
    return trails.repeat_vehicles(read_table(spark, data_dir, "units"))


def twice_reported_crashes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find likely duplicate reports: the same vehicle under two crash IDs within half an hour."""
    return trails.twice_reported_crashes(
        read_table(spark, data_dir, "units"), **options
    )


def linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crashes connected by shared vehicles to identify fleets and staged-crash rings."""
    return trails.linked_crash_groups(read_table(spark, data_dir, "units"))
