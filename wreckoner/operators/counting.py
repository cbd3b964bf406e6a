"""Exact bitmap-based distinct counts of sequential ids, shuffling less than ``count_distinct``.

Spark shuffles one row per distinct value. Ids that are assigned sequentially and stored roughly
in order can share rows: 64 consecutive ids are packed into one bitmap, and tasks merge bitmaps with
a bitwise OR. Sparse ids are still counted exactly, at the usual cost of one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def bitmap_bucket_sql(column: str) -> str:
    """Return SQL for the bitmap bucket of an integer id. Each bucket covers 64 ids."""
    return f"shiftright({column}, 6)"


def bitmap_bit_sql(column: str) -> str:
    """Return SQL for the id's bit mask within its bucket."""
    return f"shiftleft(1L, int({column} & 63))"


def count_distinct_keys(
    df: DataFrame,
    group_by: Sequence[str],
    keys: Sequence[str],
    alias: str,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct combinations of ``keys`` per group as ``alias``, ignoring any with a null.

    The first column of ``keys`` must be an integer. ``sum_columns`` are summed in the same pass,
    treating null as 0. If ``group_by`` is empty, the result has exactly one row.
    """
    id_column, *other_keys = keys
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in keys)
    totals = [expr(f"coalesce(sum({column}), 0) AS {column}") for column in sum_columns]
    return (
        df.groupBy(*group_by, expr(bitmap_bucket_sql(id_column)), *other_keys)
        .agg(
            expr(f"bit_or(if({not_null}, {bitmap_bit_sql(id_column)}, 0)) AS _ids"),
            *totals,
        )
        .groupBy(*group_by)
        .agg(expr(f"coalesce(sum(bit_count(_ids)), 0) AS {alias}"), *totals)
    )
