"""Regex search over charges and a term index of damage notes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from wreckoner.functions import conditions
from wreckoner.functions.sql_text import literal
from wreckoner.functions.text import distinct_terms
from wreckoner.operators.cleaning import select_distinct_non_null
from wreckoner.operators.skew import skew_join
from wreckoner.schema import CRASH_KEY

# Regular expressions for common charge searches.
CHARGE_PATTERNS = {
    "speeding": "SPEED|SPD|TOO FAST",
    "clocked": "[0-9]+ IN A [0-9]+ ZONE",
    "drink": "ALCOHOL|DRUNK|BREATH",
    "give_way": "^DID NOT GIVE WAY",
}


def contains_pattern(
    charges: DataFrame, patterns: Mapping[str, str] = CHARGE_PATTERNS
) -> DataFrame:
    """Count matching rows, unmatched rows and distinct matching crashes for each named pattern.

    ``literal_count`` is the number of matches also found by the 'SPEED' keyword search. All
    patterns are evaluated in a single scan.
    """
    flag_patterns = {f"hit_{i}": pattern for i, pattern in enumerate(patterns.values())}
    flagged = charges.select(
        "crash_id",
        conditions.is_speeding_charge().alias("literal"),
        *(
            conditions.matches_pattern("charge", flag_patterns[flag]).alias(flag)
            for flag in flag_patterns
        ),
    )
    # Unmatched rows need no crash ID. Null it so they aggregate into one group before the shuffle.
    per_crash = flagged.groupBy(
        expr(f"if({' OR '.join(flag_patterns)}, crash_id, NULL) AS crash_id")
    ).agg(
        expr("count(*) AS all_rows"),
        *(expr(f"count_if({flag}) AS {flag}_rows") for flag in flag_patterns),
        *(
            expr(f"count_if({flag} AND literal) AS {flag}_literal")
            for flag in flag_patterns
        ),
    )
    stats_sql = ", ".join(
        f"""struct(
            {literal(name)} AS pattern_name,
            coalesce(sum({flag}_rows), 0) AS row_count,
            coalesce(sum(all_rows - {flag}_rows), 0) AS unmatched_count,
            count_if({flag}_rows > 0 AND crash_id IS NOT NULL) AS crash_count,
            coalesce(sum({flag}_literal), 0) AS literal_count)"""
        for name, flag in zip(patterns, flag_patterns)
    )
    return per_crash.selectExpr(f"array({stats_sql}) AS patterns").selectExpr(
        "inline(patterns)"
    )


def damaged_property_terms(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Count distinct notes, crashes and alcohol-related crashes per term in the damage notes."""
    notes = select_distinct_non_null(damages, ["crash_id", "damaged_property"])
    alcohol_crashes = select_distinct_non_null(
        units.filter(conditions.involves_alcohol()), CRASH_KEY
    )
    notes = skew_join(
        notes,
        alcohol_crashes.withColumn("alcohol", lit(True)),
        CRASH_KEY,
        "left",
        sample_from=damages,
    )
    return (
        notes.withColumn("term", explode(distinct_terms(col("damaged_property"))))
        .groupBy("term", "crash_id", "alcohol")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("note_count"),
            count("*").alias("crash_count"),
            count("alcohol").alias("alcohol_crash_count"),
        )
    )
