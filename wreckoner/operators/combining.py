"""Operators that combine tables using unions and aggregations.

Each task pre-aggregates its rows before a single shuffle, so hot keys add no extra cost and there
is none of the row explosion of a many-to-many join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from wreckoner.functions.sql_text import identifier
from wreckoner.operators.skew import prefilter_by_broadcast
from wreckoner.session import get_shuffle_partitions

# Maximum number of rows that a single row is exploded into per step.
_MAX_COPIES_PER_SLICE = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_columns(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Return ``df`` with the columns of ``reference`` first (null if missing), then its own."""
    return union_all([reference.filter("false"), df])


def count_rows_per_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table."""
    tagged_dfs = (
        df.selectExpr(*keys, f"true AS {name}") for name, df in tables.items()
    )
    return (
        union_all(tagged_dfs)
        .groupBy(*keys)
        .agg(*(count(name).alias(name) for name in tables))
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``. Nulls compare equal.

    If the incoming row hashes are small enough to broadcast, existing rows with no matching hash
    are filtered out during the scan, so a small batch never shuffles a large table.
    """
    columns = [identifier(name) for name in incoming.columns]
    row_hash = f"xxhash64({', '.join(columns)}) AS _hash"
    existing = prefilter_by_broadcast(
        existing.selectExpr("*", row_hash), incoming.selectExpr(row_hash)
    )
    return (
        incoming.selectExpr(*columns, "false AS _stored")
        .union(existing.selectExpr(*columns, "true AS _stored"))
        .groupBy(*columns)
        .agg(bool_or("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def append_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append new ``incoming`` rows (see ``find_new_rows``) to ``existing``, merging the schemas."""
    existing = union_all([existing, incoming.filter("false")])
    return existing.union(find_new_rows(align_columns(incoming, existing), existing))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    Large counts are first split into slices and shuffled, so many tasks generate the copies.
    """

    def split_counts(input_df: DataFrame, slice_size: int) -> DataFrame:
        starts = sequence(lit(0), col(count_column) - 1, lit(slice_size))
        return input_df.withColumn("_start", explode(starts)).withColumns(
            {
                count_column: least(col(count_column) - col("_start"), lit(slice_size)),
                "_slice": xxhash64("_slice", "_start"),
            }
        )

    unsplit = df.filter(col(count_column) > 0).withColumn(
        "_slice", xxhash64(*df.columns)
    )
    slices = split_counts(
        split_counts(unsplit, _MAX_COPIES_PER_SLICE**2), _MAX_COPIES_PER_SLICE
    )
    # The slices are tiny, so without an explicit partition count Spark would coalesce them.
    repartitioned = slices.repartition(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return split_counts(repartitioned, 1).drop(count_column, "_start", "_slice")
