"""Exploratory variants of the eight questions.

Tokens such as 'NA' are treated as missing values, missing values are excluded from grouping, and
top-N results include ties at the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wreckoner.functions import conditions
from wreckoner.functions.labels import MISSING_TOKENS
from wreckoner.functions.sql_text import is_in_sql
from wreckoner.operators.cleaning import (
    drop_duplicates,
    drop_nulls,
    replace_tokens_with_null,
)
from wreckoner.operators.combining import repeat_rows, count_rows_per_key
from wreckoner.operators.ranking import (
    nth_per_group,
    filter_by_row_number,
    top_n_with_ties,
)
from wreckoner.operators.skew import repartition_unless_skewed, skew_join
from wreckoner.plans.questions import common, standard
from wreckoner.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY
from wreckoner.sources.scratch import materialize


def _drop_missing_values(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is null or a missing-value token."""
    return df.filter(
        " AND ".join(f"NOT {is_in_sql(name, MISSING_TOKENS)}" for name in columns)
    )


def crashes_by_gender(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """Question 1: count the crashes involving a person of ``gender``."""
    return standard.crashes_by_gender(
        _drop_missing_values(persons, "prsn_gndr_id"), gender
    )


def vehicles_by_body_style(units: DataFrame, style: str = "MOTORCYCLE") -> DataFrame:
    """Question 2: count distinct unit rows with a crash id whose body style contains ``style``."""
    # Filter on the raw column first so the body style predicate is pushed down to the scan.
    candidates = drop_nulls(units, CRASH_KEY).filter(conditions.has_body_style(style))
    return standard.vehicles_by_body_style(replace_tokens_with_null(candidates), style)


def top_state_by_gender_ties(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Question 3: return every licence state tied for the most crashes involving ``gender``."""
    valid_persons = _drop_missing_values(persons, "drvr_lic_state_id", "prsn_gndr_id")
    return top_n_with_ties(
        common.crashes_per_licence_state(valid_persons, gender), "crash_count", 1
    )


def makes_by_injury_position(
    units: DataFrame, first: int = 5, last: int = 15
) -> DataFrame:
    """Question 4: return makes at positions ``first`` to ``last`` by injuries in fatal vehicles."""
    totals = common.injuries_in_fatal_vehicles(
        _drop_missing_values(units, "veh_make_id")
    )
    totals = totals.fillna({"injury_count": 0})
    return filter_by_row_number(
        totals, "injury_count", "make", first, last, "injury_rank"
    )


def ethnicity_by_body_style_all(
    units: DataFrame, persons: DataFrame, position: int = 1
) -> DataFrame:
    """Question 5: return the ethnic group at ``position`` for each body style.

    Placeholder labels such as 'UNKNOWN' are included.
    """
    counts = common.person_rows_per_style_and_ethnicity(
        _drop_missing_values(units, "veh_body_styl_id"),
        _drop_missing_values(persons, "prsn_ethnicity_id"),
    )
    return nth_per_group(counts, "body_style", "person_count", "ethnicity", position)


def top_alcohol_zips_ties(
    units: DataFrame, persons: DataFrame, n: int = 5
) -> DataFrame:
    """Question 6: return the top ``n`` home ZIP codes by alcohol-related crashes, with ties."""
    counts = common.alcohol_crashes_per_zip(
        units, _drop_missing_values(persons, "drvr_zip")
    )
    return top_n_with_ties(counts, "crash_count", n)


def insured_no_property_damage_pairs(
    units: DataFrame, damages: DataFrame, above: str = "DAMAGED 4"
) -> DataFrame:
    """Question 7: count (damaged insured car, no-property-damage record) pairs per crash.

    Exact duplicates count once, and rows with a null crash id are grouped as one crash. Row counts
    are multiplied, so the pairs are never materialized.
    """
    cars = replace_tokens_with_null(
        common.damaged_insured_cars(units, above, MISSING_TOKENS)
    )
    no_damage_records = replace_tokens_with_null(
        damages.filter(conditions.indicates_no_damage())
    )
    return (
        count_rows_per_key(
            {
                "cars": drop_duplicates(cars),
                "notes": drop_duplicates(no_damage_records),
            },
            CRASH_KEY,
        )
        .selectExpr("crash_id", "cars * notes AS pair_count")
        .filter("pair_count > 0")
    )


def insured_no_property_damage_rows(
    units: DataFrame, damages: DataFrame, above: str = "DAMAGED 4"
) -> DataFrame:
    """Question 7: expand ``insured_no_property_damage_pairs`` into one crash id row per pair."""
    return repeat_rows(
        insured_no_property_damage_pairs(units, damages, above), "pair_count"
    )


def top_speeding_makes_ties(
    units: DataFrame,
    charges: DataFrame,
    persons: DataFrame,
    states: int = 25,
    colours: int = 10,
    makes: int = 10,
) -> DataFrame:
    """Question 8: return the top speeding makes from complete records only.

    Ties are kept at the state, colour and make cutoffs. States, including numeric codes, are
    ranked by distinct charges rather than citations. Colours are ranked by distinct
    (vehicle, colour, state, make) combinations rather than vehicles.
    """
    attr_columns = ["veh_color_id", "veh_lic_state_id", "veh_make_id"]
    units = _drop_missing_values(units, *attr_columns)
    unit_attrs = repartition_unless_skewed(
        units.select(*UNIT_KEY, *attr_columns), UNIT_KEY
    ).distinct()
    valid_charges = drop_nulls(
        _drop_missing_values(charges, "charge").select(*PERSON_KEY, "charge")
    )
    charge_counts = (
        repartition_unless_skewed(valid_charges, UNIT_KEY)
        .distinct()
        .groupBy(*UNIT_KEY)
        .count()
    )
    totals = (
        unit_attrs.join(charge_counts, UNIT_KEY, "left")
        .groupBy("veh_color_id", "veh_lic_state_id")
        .agg(count("*").alias("descriptions"), F.sum("count").alias("charges"))
    )
    # With ties, the top colour and state lists have no fixed size. Materialize the totals they
    # derive from so the joins below have accurate size statistics.
    totals = materialize(totals, "label-totals")

    speeding_units = common.speeding_vehicle_rows(units, charges, persons).distinct()
    for label, measure, n in (
        ("veh_color_id", "descriptions", colours),
        ("veh_lic_state_id", "charges", states),
    ):
        label_totals = (
            drop_nulls(totals, [measure])
            .groupBy(label)
            .agg(F.sum(measure).alias(measure))
        )
        top_labels = top_n_with_ties(label_totals, measure, n)
        speeding_units = skew_join(
            speeding_units, top_labels, [label], "left_semi", sample_from=units
        )
    return top_n_with_ties(
        common.vehicles_per_make(speeding_units), "vehicle_count", makes
    )
