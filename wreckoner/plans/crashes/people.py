"""Vehicle occupant analyses: injury outcomes by age, and licence restriction breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, trim, upper, when

from wreckoner.functions import conditions, labels
from wreckoner.operators.cleaning import select_distinct_non_null, drop_nulls
from wreckoner.operators.skew import skew_join
from wreckoner.schema import PERSON_KEY, UNIT_KEY

# Higher ages, such as 999, are sentinel values.
_MAX_AGE = 119


def age_band_outcomes(
    units: DataFrame, persons: DataFrame, years: int = 10
) -> DataFrame:
    """Summarize persons, deaths, serious injuries and alcohol involvement per ``years``-year band.

    Each person is counted once, with their lowest valid age and most severe injury. ``age_from`` is
    null for persons with no valid age. Alcohol involvement comes from the contributing factors of
    the person's vehicle.
    """
    age = col("prsn_age")
    severity = col("prsn_injry_sev_id")
    person_outcomes_df = (
        drop_nulls(persons, PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(
            F.min(when(age.between(0, _MAX_AGE), age - age % years)).alias("age_from"),
            conditions.any_true(severity == labels.KILLED).alias("killed"),
            conditions.any_true(severity == labels.SERIOUSLY_INJURED).alias("serious"),
        )
    )
    alcohol_vehicles_df = select_distinct_non_null(
        units.filter(conditions.involves_alcohol()), UNIT_KEY
    )
    alcohol_flags_df = alcohol_vehicles_df.withColumn("alcohol", lit(True))
    return (
        skew_join(
            person_outcomes_df, alcohol_flags_df, UNIT_KEY, "left", sample_from=persons
        )
        .groupBy("age_from")
        .agg(
            expr("count(*) AS person_count"),
            expr("count_if(killed) AS killed_count"),
            expr("count_if(serious AND NOT killed) AS serious_count"),
            expr("count_if(killed OR serious) / count(*) AS killed_or_serious_share"),
            expr("count(alcohol) / count(*) AS alcohol_share"),
        )
    )


def restriction_breaches(
    units: DataFrame, restrictions: DataFrame, charges: DataFrame
) -> DataFrame:
    """Return the vehicles that crashed while in breach of a licence restriction.

    A breach is a crash at night under 'DAYLIGHT ONLY', or involving alcohol under 'BREATH LOCK'.
    Restrictions are trimmed and matched case-insensitively. ``charged`` indicates whether the
    vehicle has any row in ``charges``.
    """
    breach_rules = {
        "DAYLIGHT ONLY": conditions.is_at_night(),
        "BREATH LOCK": conditions.involves_alcohol(),
    }
    join_keys = [*UNIT_KEY, "restriction"]
    potential_breach = explode(
        array(*(when(condition, name) for name, condition in breach_rules.items()))
    )
    candidates_df = select_distinct_non_null(
        units.withColumn("restriction", potential_breach), join_keys
    )
    restricted_df = restrictions.withColumn(
        "restriction", upper(trim("drvr_lic_restric_id"))
    )
    restricted_df = select_distinct_non_null(
        restricted_df.filter(col("restriction").isin(*breach_rules)), join_keys
    )
    charged_df = select_distinct_non_null(charges, UNIT_KEY).withColumn(
        "charged", lit(True)
    )
    return (
        restricted_df.join(candidates_df, join_keys)
        .join(charged_df, UNIT_KEY, "left")
        .fillna({"charged": False})
    )
