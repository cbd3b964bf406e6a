"""Running totals and lag/lead over groups that may be too large for one task.

A Spark window sorts an entire group in one task. Here, groups with hot keys are range-partitioned
by the sort order and each range is windowed independently. One summary row per range carries
totals and boundary values over to the other ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wreckoner.operators.skew import find_hot_keys, null_safe_join
from wreckoner.session import get_shuffle_partitions
from wreckoner.sources.scratch import materialize

_RANGE_COL = "_range"


class WindowFunction(Protocol):
    """A window function that can be evaluated over an entire group or range by range."""

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over a window that covers the entire group."""

    def summary(self, sort_key: Column) -> Column:
        """Aggregate a range, ordered by ``sort_key``, into the state that other ranges need."""

    def carried(self, summary_column: str, summary_window: WindowSpec) -> Column:
        """Compute a range's carry-over value from a window over the range summaries."""

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        """Evaluate the function over a single range, applying its carry-over value."""


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a non-null ``value``, including the current row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary_column: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_column).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        return self.over(window) + coalesce(carry, lit(0))


@dataclass(frozen=True)
class OffsetValue:
    """``value`` from the previous (``step`` -1) or next (``step`` 1) row; null if there is none."""

    value: Column
    step: int

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.step).over(window)

    def summary(self, sort_key: Column) -> Column:
        return (min_by if self.step > 0 else max_by)(self.value, sort_key)

    def carried(self, summary_column: str, summary_window: WindowSpec) -> Column:
        return F.lead(summary_column, self.step).over(summary_window)

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        at_boundary = F.lead(_RANGE_COL, self.step).over(window).isNull()
        return when(at_boundary, carry).otherwise(self.over(window))


def position() -> RunningTotal:
    """Return a window function for the 1-based row number within the group."""
    return RunningTotal(lit(1))


def lag(column: str) -> OffsetValue:
    """Return a window function for ``column`` in the group's previous row."""
    return OffsetValue(col(column), -1)


def lead(column: str) -> OffsetValue:
    """Return a window function for ``column`` in the group's next row."""
    return OffsetValue(col(column), 1)


def apply_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    functions: Mapping[str, WindowFunction],
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of ``functions``, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` is ascending and must be unique within a group; negate a number to sort it
    descending. If ``keys`` is empty, all rows form one group and the result is sorted. Hot keys are
    detected in ``sample_from``, which defaults to ``df``.
    """
    if not keys:
        return _apply_window_by_range(df, keys, order_by, functions)
    hot_keys = find_hot_keys(df if sample_from is None else sample_from, keys)
    if hot_keys is None:
        return _apply_window_by_group(df, keys, order_by, functions)
    unskewed = _apply_window_by_group(
        null_safe_join(df, hot_keys, keys, "left_anti"), keys, order_by, functions
    )
    skewed = _apply_window_by_range(
        null_safe_join(df, hot_keys, keys, "left_semi"), keys, order_by, functions
    )
    return unskewed.unionByName(skewed)


def _apply_window_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: fn.over(window) for name, fn in functions.items()})


def _apply_window_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize once to give both passes the same partitions.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    partitioned = materialize(
        partitioned.withColumn(_RANGE_COL, spark_partition_id()), "ranges"
    )

    sort_key = struct(*order_by)
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_COL)
    carry_values = (
        partitioned.groupBy(*keys, _RANGE_COL)
        .agg(*(fn.summary(sort_key).alias(name) for name, fn in functions.items()))
        .select(
            *keys,
            _RANGE_COL,
            *(
                fn.carried(name, summary_window).alias(f"_{name}")
                for name, fn in functions.items()
            ),
        )
    )

    # Safe to broadcast: the row count is at most the number of ranges plus the number of hot keys.
    joined = null_safe_join(partitioned, broadcast(carry_values), [*keys, _RANGE_COL])
    range_window = Window.partitionBy(*keys, _RANGE_COL).orderBy(*order_by)
    return joined.repartitionById(num_partitions, _RANGE_COL).select(
        *df.columns,
        *(
            fn.resumed(range_window, col(f"_{name}")).alias(name)
            for name, fn in functions.items()
        ),
    )
