"""Ranking operators that order rows by a measure, descending with nulls last.

A *row number* is unique: ties are broken by ascending key, nulls last. A *rank* is one plus the
number of rows with a larger measure, so ties share it. No operator here sorts all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
)

from wreckoner.operators.skew import fits_broadcast, null_safe_join, skew_join
from wreckoner.sources.scratch import materialize


def ranking_order(measure: str, key: str) -> list[Column]:
    """Return the ranking sort order: ``measure`` descending, then ``key`` ascending, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(key)]


def top_n(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top ``n`` rows in order. Each task emits only its local top ``n``."""
    return df.orderBy(*ranking_order(measure, key)).limit(n)


def _top_n_measures(df: DataFrame, measure: str, n: int) -> DataFrame:
    return df.select(measure).orderBy(desc_nulls_last(measure)).limit(n)


def top_n_with_ties(df: DataFrame, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` rows plus any rows tied with the last one.

    The ``n`` largest measures are broadcast for a semi join, so tied rows are never shuffled,
    however many there are. Both reads of ``df`` reuse its last shuffle.
    """
    top_measures_df = broadcast(_top_n_measures(df, measure, n))
    return null_safe_join(df, top_measures_df, [measure], "left_semi")


def filter_by_rank(
    df: DataFrame, measure: str, start: int, end: int, output_col: str
) -> DataFrame:
    """Return the rows ranked ``start`` to ``end`` inclusive, with the rank in ``output_col``.

    The ``end`` largest measures determine every rank in the range, so only they are ranked. They
    are then broadcast and joined back to ``df``, as in ``top_n_with_ties``.
    """
    ranks_df = (
        _top_n_measures(df, measure, end)
        .withColumn(
            output_col,
            F.rank().over(Window.orderBy(desc_nulls_last(measure))).cast("bigint"),
        )
        .filter(col(output_col) >= start)
        .distinct()
    )
    return null_safe_join(df, broadcast(ranks_df), [measure])


def filter_by_row_number(
    df: DataFrame, measure: str, key: str, start: int, end: int, output_col: str
) -> DataFrame:
    """Return rows ``start`` to ``end`` inclusive, with the row number in ``output_col``."""
    row_number = F.row_number().over(Window.orderBy(*ranking_order(measure, key)))
    top_df = top_n(df, measure, key, end).withColumn(
        output_col, row_number.cast("bigint")
    )
    return top_df.filter(col(output_col) >= start)


def filter_by_row_number_per_group(
    df: DataFrame,
    group_col: str,
    measure: str,
    key: str,
    start: int,
    end: int,
    output_col: str,
) -> DataFrame:
    """Return each group's rows ``start`` to ``end`` inclusive, numbered in ``output_col``.

    Spark applies the upper bound before the shuffle, so each task emits at most ``end`` rows per
    group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*ranking_order(measure, key))
    )
    filtered_df = df.withColumn(output_col, row_number).filter(
        col(output_col).between(start, end)
    )
    return filtered_df.withColumn(output_col, col(output_col).cast("bigint"))


def nth_per_group(
    df: DataFrame, group_col: str, measure: str, key: str, n: int
) -> DataFrame:
    """Return the ``n``-th row of each group, omitting groups with fewer than ``n`` rows."""
    return filter_by_row_number_per_group(
        df, group_col, measure, key, n, n, "_position"
    ).drop("_position")


def with_rank(
    df: DataFrame, measure: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank as ``output_col``, globally or partitioned by the ``within`` columns.

    Only the distinct measures are sorted. Counts that sum to N have fewer than sqrt(2N) + 1
    distinct values, regardless of the number of rows. ``df`` should be cheap to re-read.
    """
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(desc_nulls_last(measure))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("_tied").over(preceding_window), lit(0)) + 1
    measure_counts_df = df.groupBy(*within, measure).agg(count("*").alias("_tied"))
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = struct(*within, measure).alias("_tier")
    ranks_df = measure_counts_df.select(join_key, rank.alias(output_col))
    if not fits_broadcast(ranks_df):
        # Materialize for accurate size statistics; otherwise Spark estimates one rank per row.
        ranks_df = materialize(ranks_df, "ranks")
    return skew_join(df.select("*", join_key), ranks_df, ["_tier"]).drop("_tier")


def filter_by_top_keys(
    df: DataFrame, column: str, top_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``column`` matches a ``key`` in ``top_df``. Nulls never match.

    ``top_df`` is broadcast, so it must come from ``top_n``, which bounds its size.
    """
    top_keys_df = top_df.select(col(key).alias("_leader"))
    return df.join(broadcast(top_keys_df), col(column) == col("_leader"), "left_semi")
