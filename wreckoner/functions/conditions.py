"""Shared predicates that define alcohol involvement, speeding, damage and similar conditions.

Substring matches are case-sensitive and ignore word boundaries. A predicate on a null returns null,
which a filter treats as false; ``any_true`` and ``null_as_false`` make that explicit where a flag
is returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    hour,
    lit,
    nullif,
    regexp_extract,
    when,
)

from wreckoner.functions.labels import FULL_LICENCES


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls replaced by false."""
    return coalesce(condition, lit(False))


def any_true(condition: Column) -> Column:
    """Aggregate to true if any row in the group satisfies ``condition``. Nulls count as false."""
    return bool_or(null_as_false(condition))


def is_known(column: str, unknown_labels: Sequence[str]) -> Column:
    """Check whether the label is neither null nor in ``unknown_labels``."""
    label = col(column)
    return ~label.isin(*unknown_labels) if unknown_labels else label.isNotNull()


def null_if_unknown(column: str, unknown_labels: Sequence[str]) -> Column:
    """Return the label, or null if it is in ``unknown_labels``."""
    return when(is_known(column, unknown_labels), col(column))


def is_known_and_greater(
    column: str, threshold: str, unknown_labels: Sequence[str] = ()
) -> Column:
    """Check whether the label is known and lexicographically greater than ``threshold``."""
    return (col(column) > threshold) & is_known(column, unknown_labels)


def is_non_numeric(column: str) -> Column:
    """Check whether the code is null or cannot be cast to a 32-bit integer."""
    code = col(column)
    # A failed cast throws a costly exception inside Spark, so skip it for codes without a digit.
    return when(code.rlike("[0-9]"), code.try_cast("int")).isNull()


def matches_pattern(column: str, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the string. Return false for null."""
    return null_as_false(col(column).rlike(pattern))


def has_factor(keyword: str) -> Column:
    """Check whether either of a unit's contributing factors contains ``keyword``."""
    return col("contrib_factr_1_id").contains(keyword) | col(
        "contrib_factr_2_id"
    ).contains(keyword)


def involves_alcohol() -> Column:
    """Check whether a unit has alcohol as a contributing factor."""
    return has_factor("ALCOHOL")


def involves_speed() -> Column:
    """Check whether a unit has speed as a contributing factor."""
    return has_factor("SPEED")


def has_body_style(keyword: str) -> Column:
    """Check whether a unit's body style contains ``keyword``; 'CAR' also matches 'CARGO VAN'."""
    return col("veh_body_styl_id").contains(keyword)


def mentions_insurance() -> Column:
    """Check whether a unit's proof of cover mentions insurance; 'NO INSURANCE' also matches."""
    return col("fin_resp_type_id").contains("INSURANCE")


def is_insured() -> Column:
    """Check whether a unit's proof of cover is a type of insurance."""
    return mentions_insurance() & ~col("fin_resp_type_id").contains("NO INSURANCE")


def has_death() -> Column:
    """Check whether a unit has at least one fatality."""
    return col("death_cnt") > 0


def has_injury() -> Column:
    """Check whether a unit has at least one non-fatal injury."""
    return col("tot_injry_cnt") > 0


def has_casualty() -> Column:
    """Check whether a unit has at least one fatality or injury."""
    return has_death() | has_injury()


def is_at_night() -> Column:
    """Check whether a unit's crash time is between 22:00 and 04:59, inclusive."""
    return ~hour("crash_ts").between(5, 21)


def is_old_vehicle() -> Column:
    """Check whether a unit's model year is before 2005."""
    return col("veh_mod_year") < 2005


def has_usable_vin() -> Column:
    """Check whether a unit has a complete VIN, which uniquely identifies the vehicle."""
    return col("vin").rlike(r"\A[A-Z0-9]{17}\z")


def damage_level(column: str) -> Column:
    """Extract a unit's damage level from a label like 'DAMAGED 7 WRECKED'; null for other labels."""
    digits = regexp_extract(column, r"\ADAMAGED ([0-9]{1,2})(?![0-9])", 1)
    return nullif(digits, lit("")).cast("int")


def damage_level_including_zero(column: str) -> Column:
    """Return a unit's ``damage_level``, mapping 'NO DAMAGE' to 0."""
    return when(col(column) == "NO DAMAGE", 0).otherwise(damage_level(column))


def is_licensed() -> Column:
    """Check whether a person holds a full licence."""
    return col("drvr_lic_type_id").isin(*FULL_LICENCES)


def is_speeding_charge() -> Column:
    """Check whether a charge's description mentions speed."""
    return col("charge").contains("SPEED")


def indicates_no_damage() -> Column:
    """Check whether a damage record indicates that no property was damaged."""
    return col("damaged_property").contains("NONE")
