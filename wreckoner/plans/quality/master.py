"""Merge duplicate, corrected and inconsistently formatted rows into vehicle master records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    sort_array,
    struct,
    trim,
    when,
)

from wreckoner.functions.labels import MISSING_TOKENS, UNINFORMATIVE_LABELS
from wreckoner.functions.text import ascii_upper
from wreckoner.plans.vehicles import aggregate_per_vehicle
from wreckoner.schema import UNIT_KEY, UNITS

_DAMAGE_AREAS = ["veh_dmag_area_1_id", "veh_dmag_area_2_id"]


def _clean_column(column: str) -> Column:
    normalised = ascii_upper(trim(column))
    return when(
        ~col(column).isin(*MISSING_TOKENS) & ~normalised.isin(*UNINFORMATIVE_LABELS),
        normalised,
    )


def _latest_non_null(column: str) -> Column:
    timestamped_value = struct(
        col("filed_ts").alias("filed"), col(column).alias("value")
    )
    return F.max(when(col(column).isNotNull(), timestamped_value))["value"].alias(
        column
    )


def vehicle_master(units: DataFrame) -> DataFrame:
    """Return each vehicle with the latest non-null value per column and all its ``damage_areas``.

    Strings are trimmed and uppercased, and placeholders such as 'UNKNOWN' become null. Each column
    is resolved independently, so a correction can overwrite a value but never set it to null. Rows
    without a filing timestamp are treated as the oldest, and ties go to the larger value.
    """
    string_columns = [
        column for column, dtype in UNITS.columns.items() if dtype == "string"
    ]
    value_columns = [column for column in UNITS.columns if column not in UNIT_KEY]
    # Partial aggregation deduplicates each vehicle's damage areas before the single shuffle.
    damage_areas = array_union(*map(collect_set, _DAMAGE_AREAS))
    return aggregate_per_vehicle(
        units.withColumns({column: _clean_column(column) for column in string_columns}),
        *map(_latest_non_null, value_columns),
        sort_array(damage_areas).alias("damage_areas"),
    )
