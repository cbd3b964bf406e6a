"""Pushdown predicates that let a scan skip files and row groups that cannot match a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

_BIT_SHIFTS = range(0, 64, 3)


def build_range_filter(keys_df: DataFrame, column: str, max_ranges: int = 48) -> Column:
    """Build a range predicate that covers every value of the integer ``column`` in ``keys_df``.

    Values are grouped into the narrowest buckets that give at most roughly ``max_ranges`` ranges,
    so some false positives may pass. Unlike a single min/max range, these ranges stay selective
    when there are outliers.
    """
    bucket_counts = keys_df.selectExpr(
        *(
            f"approx_count_distinct(shiftright({column}, {shift}))"
            for shift in _BIT_SHIFTS
        )
    ).first()
    shift = next(
        shift for shift, count in zip(_BIT_SHIFTS, bucket_counts) if count <= max_ranges
    )
    ranges_df = (
        keys_df.groupBy(shiftright(column, shift))
        .agg(F.min(column), F.max(column))
        .dropna()
    )
    predicates = [
        f"{column} BETWEEN {low} AND {high}"
        for _, low, high in sorted(ranges_df.collect())
    ]
    return expr(" OR ".join(predicates) or "false")
