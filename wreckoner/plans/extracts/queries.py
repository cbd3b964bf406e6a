"""Entry points that each apply one step to whole tables: a filter, a join, a count or a ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from wreckoner.functions import conditions, labels
from wreckoner.operators import ranking
from wreckoner.operators.cleaning import (
    select_distinct_non_null,
    drop_nulls,
    replace_tokens_with_null,
)
from wreckoner.operators.skew import skew_join, semi_join
from wreckoner.plans.crashes import tables
from wreckoner.plans.questions import common, standard
from wreckoner.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY
from wreckoner.sources.tables import read_table, read_tables


def vehicle_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, body style, make and colour of every vehicle row."""
    units = read_table(spark, data_dir, "units")
    return units.select(*UNIT_KEY, "veh_body_styl_id", "veh_make_id", "veh_color_id")


def vehicle_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each vehicle row's deaths and injuries, and their sum as ``casualties``."""
    return read_table(spark, data_dir, "units").selectExpr(
        *UNIT_KEY,
        "death_cnt AS deaths",
        "tot_injry_cnt AS injuries",
        "coalesce(death_cnt, 0L) + coalesce(tot_injry_cnt, 0L) AS casualties",
    )


def persons_of_gender(
    spark: SparkSession, data_dir: str, *, gender: str = "FEMALE"
) -> DataFrame:
    """Return person rows with the given gender."""
    return read_table(spark, data_dir, "persons").filter(col("prsn_gndr_id") == gender)


def vehicles_with_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle rows whose colour is neither 'NA' nor null."""
    colours = read_table(spark, data_dir, "units").select(*UNIT_KEY, "veh_color_id")
    return colours.filter(col("veh_color_id") != labels.NOT_AVAILABLE)


def fatal_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle rows with at least one death."""
    fatal = read_table(spark, data_dir, "units").filter(conditions.has_death())
    return fatal.select(*UNIT_KEY, "veh_make_id", "death_cnt", "tot_injry_cnt")


def vehicles_of_model_years(
    spark: SparkSession, data_dir: str, *, first: int = 2005, last: int = 2015
) -> DataFrame:
    """Return vehicle rows with a model year between ``first`` and ``last``, inclusive."""
    years = read_table(spark, data_dir, "units").select(
        *UNIT_KEY, "veh_make_id", "veh_mod_year"
    )
    return years.filter(col("veh_mod_year").between(first, last))


def licensed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person rows with one of the full licence types."""
    licensed = read_table(spark, data_dir, "persons").filter(conditions.is_licensed())
    return licensed.select(*PERSON_KEY, "drvr_lic_type_id")


def vehicles_with_known_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle rows whose body style is not a placeholder value."""
    styles = read_table(spark, data_dir, "units").select(*UNIT_KEY, "veh_body_styl_id")
    return styles.filter(
        conditions.is_known("veh_body_styl_id", labels.UNKNOWN_BODY_STYLES)
    )


def persons_with_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person rows whose ZIP code is not null."""
    person_zips = read_table(spark, data_dir, "persons").select(*PERSON_KEY, "drvr_zip")
    return drop_nulls(person_zips, ["drvr_zip"])


def alcohol_vehicles_other_than_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-car vehicle rows with alcohol as either contributing factor."""
    units = read_table(spark, data_dir, "units")
    return units.filter(
        conditions.involves_alcohol() & ~conditions.has_body_style("CAR")
    ).select(*UNIT_KEY, "veh_body_styl_id", "contrib_factr_1_id", "contrib_factr_2_id")


def speeding_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charge rows that contain 'SPEED'."""
    return read_table(spark, data_dir, "charges").filter(
        conditions.is_speeding_charge()
    )


def vehicles_damaged_above(
    spark: SparkSession, data_dir: str, *, above: str = "DAMAGED 4"
) -> DataFrame:
    """Return vehicle rows whose first damage scale is known and sorts after ``above``."""
    scale_col = "veh_dmag_scl_1_id"
    scales = read_table(spark, data_dir, "units").select(*UNIT_KEY, scale_col)
    return scales.filter(
        conditions.is_known_and_greater(scale_col, above, labels.UNKNOWN_DAMAGE_SCALES)
    )


def vehicles_without_numeric_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle rows whose registration state is not a numeric code."""
    states = read_table(spark, data_dir, "units").select(*UNIT_KEY, "veh_lic_state_id")
    return states.filter(conditions.is_non_numeric("veh_lic_state_id"))


def damage_notes_with_body_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each damage row to its crash's vehicle row counts per body style."""
    damages, units = read_tables(spark, data_dir, "damages", "units")
    style_counts = units.groupBy("crash_id", "veh_body_styl_id").agg(
        count("*").alias("vehicle_rows")
    )
    return skew_join(damages, style_counts, CRASH_KEY)


def persons_with_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person row that has an ethnicity to each body style of its vehicle."""
    return common.persons_with_body_style(
        *read_tables(spark, data_dir, "units", "persons")
    )


def charges_per_make_and_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join charges, vehicles and persons, and count the rows per make and licence type."""
    details = tables.charge_details(
        *read_tables(spark, data_dir, "charges", "units", "persons")
    )
    return details.groupBy("veh_make_id", "drvr_lic_type_id").agg(
        count("*").alias("row_count")
    )


def persons_in_alcohol_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join person rows to vehicles with alcohol as a factor, avoiding fan-out."""
    units, persons = read_tables(spark, data_dir, "units", "persons")
    return semi_join(persons, units.filter(conditions.involves_alcohol()), UNIT_KEY)


def vehicles_in_top_colours(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return vehicle rows that have one of the ``n`` most common colours."""
    units = read_table(spark, data_dir, "units").select(*UNIT_KEY, "veh_color_id")
    top_colours = standard.top_vehicle_colours(units, n)
    return ranking.filter_by_top_keys(units, "veh_color_id", top_colours, "colour")


def vehicle_body_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct combination of vehicle key and body style."""
    return (
        read_table(spark, data_dir, "units")
        .select(*UNIT_KEY, "veh_body_styl_id")
        .distinct()
    )


def vehicle_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all vehicle rows, and those with a non-null crash ID."""
    units = read_table(spark, data_dir, "units")
    return units.agg(
        count("*").alias("row_count"), count("crash_id").alias("with_crash_id")
    )


def crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct crashes that have a vehicle row."""
    units = read_table(spark, data_dir, "units")
    return units.agg(count_distinct("crash_id").alias("crash_count"))


def rows_per_gender_and_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person rows per gender and ethnicity, with null as a group."""
    grouped = read_table(spark, data_dir, "persons").groupBy(
        "prsn_gndr_id", "prsn_ethnicity_id"
    )
    return grouped.agg(count("*").alias("row_count"))


def keyed_rows_per_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle rows with a non-null crash ID per colour, excluding missing colours."""
    group_cols = ["veh_color_id"]
    known = drop_nulls(
        replace_tokens_with_null(read_table(spark, data_dir, "units"), group_cols),
        group_cols,
    )
    return known.groupBy(*group_cols).agg(count("crash_id").alias("row_count"))


def injuries_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the injuries in vehicle rows with a death, per make."""
    return common.injuries_in_fatal_vehicles(read_table(spark, data_dir, "units"))


def crashes_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct crashes per home ZIP code."""
    grouped = persons_with_zip(spark, data_dir).groupBy(col("drvr_zip").alias("zip"))
    return grouped.agg(count_distinct("crash_id").alias("crash_count"))


def vehicles_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct complete vehicle keys per make, including 'NA' and null makes."""
    return common.vehicles_per_make(read_table(spark, data_dir, "units"))


def vehicles_per_known_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct vehicles per make, excluding missing makes."""
    units = replace_tokens_with_null(
        read_table(spark, data_dir, "units"), ["veh_make_id"]
    )
    vehicles = select_distinct_non_null(units, [*UNIT_KEY, "veh_make_id"])
    return vehicles.groupBy("veh_make_id").agg(count("*").alias("vehicle_count"))


def makes_ranked_by_vehicles(
    spark: SparkSession, data_dir: str, *, first: int = 5, last: int = 15
) -> DataFrame:
    """Return makes ranked ``first`` to ``last`` by vehicle count; ties share a rank."""
    counts = vehicles_per_make(spark, data_dir)
    return ranking.filter_by_rank(counts, "vehicle_count", first, last, "make_rank")


def zips_positioned_by_crashes(
    spark: SparkSession, data_dir: str, *, first: int = 5, last: int = 15
) -> DataFrame:
    """Return ZIP codes in a row number range by crash count, breaking ties by ascending ZIP."""
    counts = crashes_per_zip(spark, data_dir)
    return ranking.filter_by_row_number(
        counts, "crash_count", "zip", first, last, "zip_position"
    )


def nth_colour_per_make(spark: SparkSession, data_dir: str, *, n: int = 2) -> DataFrame:
    """Return the nth most frequent colour for each make."""
    units = read_table(spark, data_dir, "units")
    counts = units.groupBy("veh_make_id", "veh_color_id").agg(
        count("*").alias("row_count")
    )
    return ranking.nth_per_group(counts, "veh_make_id", "row_count", "veh_color_id", n)


def zips_sorted_by_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all ZIP codes by descending crash count."""
    return crashes_per_zip(spark, data_dir).orderBy(
        *ranking.ranking_order("crash_count", "zip")
    )


def most_crashed_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single make with the most crashed vehicles."""
    return ranking.top_n(vehicles_per_make(spark, data_dir), "vehicle_count", "make", 1)


def top_zips(spark: SparkSession, data_dir: str, *, n: int = 25) -> DataFrame:
    """Return the top ``n`` ZIP codes by crash count."""
    return ranking.top_n(crashes_per_zip(spark, data_dir), "crash_count", "zip", n)


def top_zips_with_ties(spark: SparkSession, data_dir: str, *, n: int = 25) -> DataFrame:
    """Return the top ``n`` ZIP codes by crash count, including ties at the cutoff."""
    return ranking.top_n_with_ties(crashes_per_zip(spark, data_dir), "crash_count", n)
