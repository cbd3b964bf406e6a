"""Deterministic crash-level sampling that preserves referential integrity across tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from wreckoner.functions import conditions
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.skew import semi_join
from wreckoner.schema import CRASH_KEY

_HASH_RANGE = 2**53


def sample_crashes(
    units: DataFrame,
    seed: int = 0,
    fatal_rate: float = 1.0,
    injury_rate: float = 0.1,
    other_rate: float = 0.02,
) -> DataFrame:
    """Return sampled crashes, each with its ``stratum`` and inverse-probability ``weight``.

    Selection uses a hash of the seed and crash ID, so it is independent of row order, duplicates,
    retries and other crashes.
    """
    fatal, injury = col("fatal"), col("injury")
    stratum = when(fatal, "fatal").when(injury, "injury").otherwise("other")
    rate = when(fatal, fatal_rate).when(injury, injury_rate).otherwise(other_rate)
    crash_hash = pmod(xxhash64(lit(seed).cast("bigint"), "crash_id"), lit(_HASH_RANGE))
    return (
        drop_nulls(units, CRASH_KEY)
        .groupBy("crash_id")
        .agg(
            conditions.any_true(conditions.has_death()).alias("fatal"),
            conditions.any_true(conditions.has_injury()).alias("injury"),
        )
        .filter(crash_hash < rate * _HASH_RANGE)
        .select("crash_id", stratum.alias("stratum"), (1 / rate).alias("weight"))
    )


def filter_tables_by_crashes(
    tables: Mapping[str, DataFrame], crashes: DataFrame
) -> dict[str, DataFrame]:
    """Filter each table to the rows that belong to the given crashes."""
    return {name: semi_join(df, crashes, CRASH_KEY) for name, df in tables.items()}
