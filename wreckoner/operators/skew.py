"""Skew-aware joins that stay parallel when a few keys account for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side has just been deduplicated or aggregated on the join key. That
applies to nearly every join here, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wreckoner.functions.sql_text import identifier
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.session import GROUPS_PER_TASK, HOT_KEY_ROWS, get_shuffle_partitions
from wreckoner.sources.scratch import materialize

NUM_SALTS_COL = "_pieces"
_SALT_COL = "_salt"
_BLOCK_PAIR_COLS = ["_left_block", "_right_block"]

# Several salt buckets can hash to one task, so keep each well below the average rows per task.
_SALTS_PER_TASK_SHARE = 8
# Expected number of sampled rows for the smallest key that can qualify as hot.
_SAMPLES_PER_HOT_KEY = 50


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. For a stored table, this is its size on disk."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_broadcast(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi join on all columns of ``keys_df``.

    This is only an optimization ahead of an exact filter or join: if ``keys_df`` is too large to
    broadcast, ``rows`` is returned unchanged.
    """
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(broadcast(keys_df), keys_df.columns, "left_semi")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their salt counts in ``NUM_SALTS_COL``, or None if there are none.

    A key is hot if it has more than half the average rows per task, so there are fewer than two
    hot keys per task. The keys come from a sample and are collected to the driver, so every use
    of the result sees the same keys, even after an executor is lost.
    """
    cached_json = (
        rows.select(*keys).schema[0].metadata.get(_hot_key_metadata_name(keys))
    )
    hot_keys = (
        _sample_hot_keys(rows, keys) if cached_json is None else json.loads(cached_json)
    )
    if not hot_keys:
        return None
    schema = to_arrow_schema(rows.select(*keys, lit(0).alias(NUM_SALTS_COL)).schema)
    return broadcast(
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(hot_keys, schema))
    )


def with_hot_key_metadata(rows: DataFrame, *keys: Sequence[str]) -> DataFrame:
    """Sample a table's hot keys once and cache them for joins on any selection from the table.

    They are stored in the first key column's metadata, which ``find_hot_keys`` checks before
    sampling. Each entry in ``keys`` lists integer columns and must extend the previous entry, so
    it can only have hot keys if that prefix does.
    """
    metadata, hot_keys = {}, not fits_broadcast(rows)
    for key_cols in keys:
        hot_keys = _sample_hot_keys(rows, key_cols) if hot_keys else []
        metadata[_hot_key_metadata_name(key_cols)] = json.dumps(hot_keys)
    return rows.withMetadata(keys[0][0], metadata)


def _hot_key_metadata_name(keys: Sequence[str]) -> str:
    return f"hot values of {', '.join(keys)}"


def _sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[dict]:
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = HOT_KEY_ROWS.get(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    total_and_top_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(expr("grouping_id() > 0 AS _is_total"), expr("count(*) AS _rows"))
        .where(col("_rows") >= fraction * min_rows)
        .orderBy(desc("_is_total"), desc("_rows"))
        .take(2 * num_partitions)
    )
    hot_keys = []
    for row in total_and_top_keys[1:]:
        skew_ratio = num_partitions * row["_rows"] / total_and_top_keys[0]["_rows"]
        if skew_ratio > 0.5:
            hot_keys.append(
                {
                    **row.asDict(True),
                    NUM_SALTS_COL: ceil(_SALTS_PER_TASK_SHARE * skew_ratio),
                }
            )
    return hot_keys


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys, then repartition by ``keys`` unless skewed or broadcastable.

    Shuffling once lets downstream joins and aggregations on ``keys`` reuse the partitioning. If a
    key is hot, the partitioning is left unchanged so each step reduces the rows before it shuffles.
    """
    rows = drop_nulls(rows, keys)
    if fits_broadcast(rows) or find_hot_keys(rows, keys) is not None:
        return rows
    return rows.repartition(*keys)


def estimate_aggregation_partitions(rows: DataFrame, groups_per_row: int = 1) -> int:
    """Estimate the number of partitions needed for an aggregation of ``rows`` to fit in memory.

    Spark sizes tasks by compressed shuffle bytes, but a hash table can be hundreds of times larger.
    """
    spark = rows.sparkSession
    required_partitions = ceil(
        rows.count() * groups_per_row / GROUPS_PER_TASK.get(spark)
    )
    return max(required_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_aggregation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by high-cardinality ``keys`` to limit the number of groups per task.

    Broadcastable input is returned unchanged. So is input with a hot key, so that each task can
    partially aggregate before the shuffle.
    """
    if fits_broadcast(rows) or find_hot_keys(rows, keys) is not None:
        return rows
    return rows.repartition(estimate_aggregation_partitions(rows), *keys)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Equivalent to ``rows.join(lookup_df, keys, how)`` for inner, left, semi and anti joins. A small
    lookup is left for Spark to broadcast. Otherwise each hot key is salted to spread its rows
    across tasks, and its lookup rows are replicated for every salt value.

    Detecting hot keys takes an extra scan of the key columns. If ``rows`` is expensive to compute,
    pass its source table as ``sample_from``.
    """
    keys = list(keys)
    sample_source_df = rows if sample_from is None else sample_from
    hot_keys_df = (
        None if fits_broadcast(lookup_df) else find_hot_keys(sample_source_df, keys)
    )
    if hot_keys_df is None:
        return rows.join(lookup_df, keys, how)

    num_salts = coalesce(NUM_SALTS_COL, lit(1))
    # The partition ID spreads out duplicate rows and, unlike a random salt, is stable on retry.
    row_hash = xxhash64(spark_partition_id(), *map(identifier, rows.columns))
    salted_df = null_safe_join(rows, hot_keys_df, keys, "left").withColumn(
        _SALT_COL, pmod(row_hash, num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        _SALT_COL, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(NUM_SALTS_COL)
        .join(replicated_df.drop(NUM_SALTS_COL), [*keys, _SALT_COL], how)
        .drop(_SALT_COL)
    )


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    key_counts_df: DataFrame,
) -> DataFrame:
    """Inner join two deduplicated DataFrames where a key may have many rows on one or both sides.

    ``key_counts_df`` has each key's ``left_rows`` and ``right_rows``. Skew is measured by their
    product, which sampling one side cannot reveal. If it is large, the key's output is split into
    a grid whose cells go to different tasks, with more blocks along the larger side. A null count
    is treated as zero.
    """
    spark, keys = left_df.sparkSession, list(keys)
    num_partitions = get_shuffle_partitions(spark)
    target_cells_sql = f"double(left_rows) * right_rows / {HOT_KEY_ROWS.get(spark)}"
    left_blocks_sql = "int(ceil(least(cells, sqrt(cells * left_rows / right_rows))))"
    grids_df = (
        key_counts_df.where(f"{target_cells_sql} > 1")
        .selectExpr(
            "*",
            f"least({target_cells_sql}, {_SALTS_PER_TASK_SHARE * num_partitions}) AS cells",
        )
        .selectExpr(
            *keys,
            f"array({left_blocks_sql}, int(ceil(cells / {left_blocks_sql}))) AS _grid",
        )
    )
    grids_df = materialize(grids_df, "grids")
    if grids_df.isEmpty():
        return left_df.join(right_df, keys)

    def salt_join_side(rows: DataFrame, side: int) -> DataFrame:
        num_blocks, num_replicas = (
            coalesce(col("_grid")[i], lit(1)) for i in (side, 1 - side)
        )
        return (
            skew_join(rows, grids_df, keys, "left")
            .withColumn(
                _BLOCK_PAIR_COLS[side],
                pmod(F.hash(*map(identifier, rows.columns)), num_blocks),
            )
            .withColumn(
                _BLOCK_PAIR_COLS[1 - side], explode(sequence(lit(0), num_replicas - 1))
            )
            .drop("_grid")
            # Cell inputs are tiny, so an explicit partition count is needed to stop AQE coalescing.
            .repartition(num_partitions, *keys, *_BLOCK_PAIR_COLS)
        )

    return (
        salt_join_side(left_df, 0)
        .join(salt_join_side(right_df, 1), [*keys, *_BLOCK_PAIR_COLS])
        .drop(*_BLOCK_PAIR_COLS)
    )


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other_df``. Either side may be skewed; nulls never match."""
    return skew_join(rows, _select_join_keys(other_df, keys), keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no matching key in ``other_df``, the complement of ``semi_join``."""
    return skew_join(rows, _select_join_keys(other_df, keys), keys, "left_anti")


def _select_join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys_df = rows.select(*keys)
    return keys_df if fits_broadcast(keys_df) else keys_df.distinct()
