"""Merge the amendment feed into the vehicle table, or build a version history from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wreckoner.operators import ordered
from wreckoner.operators.cleaning import drop_duplicates, drop_nulls
from wreckoner.operators.combining import union_all
from wreckoner.operators.skew import anti_join
from wreckoner.schema import UNIT_KEY

_ORDER_COLUMNS = ["filed_ts", "amendment_id"]


def is_upsert() -> Column:
    """Return a predicate that is true for upserts and false for deletes."""
    return col("change_type") != "DELETE"


def filter_missing_keys(amendments: DataFrame) -> DataFrame:
    """Return the amendments that cannot be applied because a vehicle key column is null."""
    return amendments.filter("crash_id IS NULL OR unit_nbr IS NULL")


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each vehicle, which may be a delete."""
    return drop_duplicates(
        drop_nulls(amendments, UNIT_KEY), UNIT_KEY, latest_by=_ORDER_COLUMNS
    )


def apply_amendments(units: DataFrame, amendments: DataFrame) -> DataFrame:
    """Merge each vehicle's latest amendment into ``units``, replacing or deleting all its rows."""
    unchanged_df = anti_join(units, amendments, UNIT_KEY)
    upserts_df = get_latest_amendments(amendments).filter(is_upsert())
    return union_all([unchanged_df, upserts_df.drop("amendment_id", "change_type")])


def casualty_history(amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of vehicle casualty counts, with one numbered version per upsert.

    A version is valid until the vehicle's next amendment, which may be a delete.
    """
    changes_df = drop_nulls(amendments, UNIT_KEY).select(
        *UNIT_KEY,
        *_ORDER_COLUMNS,
        is_upsert().alias("upsert"),
        "death_cnt",
        "tot_injry_cnt",
    )
    versions_df = ordered.apply_window_functions(
        changes_df.distinct(),
        UNIT_KEY,
        _ORDER_COLUMNS,
        {
            "version": ordered.RunningTotal(col("upsert").cast("int")),
            "valid_to": ordered.lead("filed_ts"),
        },
        sample_from=changes_df,
    )
    return versions_df.filter("upsert").selectExpr(
        "amendment_id",
        *UNIT_KEY,
        "version",
        "filed_ts AS valid_from",
        "valid_to",
        "death_cnt",
        "tot_injry_cnt",
    )
