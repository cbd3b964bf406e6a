"""Entry points for the eight questions and their reports.

``options`` are forwarded to the function of the same name in ``standard``, ``exploratory`` or
``as_worded``. ``output`` is the output directory and defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.plans.questions import as_worded, exploratory, report, standard
from wreckoner.sources.scratch import materialize, new_scratch_path
from wreckoner.sources.tables import read_dataset, read_table, read_tables, write_table


def _write_report(report_df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a report and return a DataFrame that stays readable if a rerun overwrites it."""
    if not output:
        return write_table(
            report_df, new_scratch_path(report_df.sparkSession, "report"), name
        )
    return materialize(write_table(report_df, output, name), name)


def crash_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    parameters: report.Parameters | None = None,
) -> DataFrame:
    """Answer all eight questions in one run and write them as the table ``crash_report``."""
    report_df = report.build_report(
        read_dataset(spark, data_dir), report.STANDARD_SECTIONS, parameters
    )
    return _write_report(report_df, output, "crash_report")


def crash_report_ties(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    parameters: report.Parameters | None = None,
) -> DataFrame:
    """Write the exploratory report, treating missing-value tokens as null and keeping ties."""
    report_df = report.build_report(
        read_dataset(spark, data_dir), report.EXPLORATORY_SECTIONS, parameters
    )
    return _write_report(report_df, output, "crash_report_ties")


def crashes_by_gender(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 1: count the crashes involving a person of a given gender."""
    return standard.crashes_by_gender(read_table(spark, data_dir, "persons"), **options)


def vehicles_by_body_style(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 2: count crashed vehicles of a given body style (two-wheelers by default)."""
    return standard.vehicles_by_body_style(
        read_table(spark, data_dir, "units"), **options
    )


def top_state_by_gender(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 3: find the licence state with the most crashes involving a given gender."""
    return standard.top_state_by_gender(
        read_table(spark, data_dir, "persons"), **options
    )


def makes_by_injury_rank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 4: list the makes ranked 5 to 15 by injuries in vehicles with a death."""
    return standard.makes_by_injury_rank(
        read_table(spark, data_dir, "units"), **options
    )


def ethnicity_by_body_style(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 5: find the most frequent ethnic group in each body style."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return standard.ethnicity_by_body_style(units, persons, **options)


def top_alcohol_zips(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 6: find the five home ZIP codes with the most alcohol-related crashes."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return standard.top_alcohol_zips(units, persons, **options)


def insured_no_property_damage(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 7: count crashes with a damaged insured car and a no-property-damage record."""
    units, damages = read_tables(spark, data_dir, "units", "damages")
    return standard.insured_no_property_damage(units, damages, **options)


def top_speeding_makes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 8: find the top five makes of licensed speeders in the top colours and states."""
    units, charges, persons = read_tables(
        spark, data_dir, "units", "charges", "persons"
    )
    return standard.top_speeding_makes(units, charges, persons, **options)


def top_vehicle_colours(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the ten most common colours of crashed vehicles."""
    return standard.top_vehicle_colours(read_table(spark, data_dir, "units"), **options)


def top_offence_states(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the 25 registration states with the most citations."""
    units, charges = read_tables(spark, data_dir, "units", "charges")
    return standard.top_offence_states(units, charges, **options)


def top_state_by_gender_ties(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 3, exploratory: find every known licence state tied for first place."""
    return exploratory.top_state_by_gender_ties(
        read_table(spark, data_dir, "persons"), **options
    )


def makes_by_injury_position(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 4, exploratory: list the known makes at positions 5 to 15, breaking ties."""
    return exploratory.makes_by_injury_position(
        read_table(spark, data_dir, "units"), **options
    )


def ethnicity_by_body_style_all(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 5, exploratory: find the most frequent ethnic group in each body style.

    Placeholder labels such as 'UNKNOWN' are included.
    """
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return exploratory.ethnicity_by_body_style_all(units, persons, **options)


def top_alcohol_zips_ties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 6, exploratory: find the top five known ZIP codes, with ties."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return exploratory.top_alcohol_zips_ties(units, persons, **options)


def insured_no_property_damage_rows(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 7, exploratory: list the crash id of each (damaged car, no-damage record) pair."""
    units, damages = read_tables(spark, data_dir, "units", "damages")
    return exploratory.insured_no_property_damage_rows(units, damages, **options)


def top_speeding_makes_ties(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 8, exploratory: find the top ten makes from complete records, with ties."""
    units, charges, persons = read_tables(
        spark, data_dir, "units", "charges", "persons"
    )
    return exploratory.top_speeding_makes_ties(units, charges, persons, **options)


def fatal_crashes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 as worded: count the crashes in which a person of each gender was killed."""
    return as_worded.fatal_crashes_by_gender(read_table(spark, data_dir, "persons"))


def makes_by_casualty_rank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Question 4 as worded: rank makes by injuries plus deaths, counting each vehicle once."""
    return as_worded.makes_by_casualty_rank(
        read_table(spark, data_dir, "units"), **options
    )


def ethnicity_shares_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5, full breakdown: compute each ethnic group's share and lift per body style."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return as_worded.ethnicity_shares_by_body_style(units, persons)


def car_alcohol_share_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6 as worded: compute each ZIP code's alcohol share and rank for car crashes."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return as_worded.car_alcohol_share_by_zip(units, persons)


def heavy_damage_no_property_loss(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 7 as worded: list crashes with a heavily damaged insured car and no property loss.

    By default, heavy damage means a damage level above 4.
    """
    units, damages = read_tables(spark, data_dir, "units", "damages")
    return as_worded.heavy_damage_no_property_loss(units, damages, **options)


def speeding_makes_per_state(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Question 8 per registration state: find the five makes with the most licensed speeders."""
    units, charges, persons = read_tables(
        spark, data_dir, "units", "charges", "persons"
    )
    return as_worded.speeding_makes_per_state(units, charges, persons, **options)
