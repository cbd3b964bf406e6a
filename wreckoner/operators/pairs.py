"""Find item pairs that co-occur in multiple groups without a full self-join of each group."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wreckoner.operators.skew import skew_join
from wreckoner.session import PAIR_BLOCK_ITEMS, get_shuffle_partitions
from wreckoner.sources.scratch import materialize


def find_cooccurring_pairs(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return every pair of items that co-occurs in at least two groups.

    ``df`` must have distinct, null-free rows and should be cheap to re-read. The result has
    ``item_a`` < ``item_b``, the number of groups containing both as ``holders``, and the number
    of groups containing each item as ``holders_a`` and ``holders_b``.

    Each item is excluded from its largest group (its ``owner``) before pairs are generated, so
    the largest group overall generates no pairs, nor does an item found in only one group. A
    co-occurring pair is still generated by all of its groups except possibly the largest, which
    then owns one of the two items. One lookup per pair checks whether that owner has the other.
    """
    group_cols = list(group_cols)
    df = df.select(*group_cols, col(item_col).alias("item"))
    sizes_df = df.groupBy(*group_cols).agg(count("*").alias("size")).filter("size > 1")
    group_key = struct("size", *group_cols).alias("holder")
    memberships_df = materialize(
        skew_join(df, sizes_df, group_cols).select(group_key, "item"), "holdings"
    )
    owners_df = (
        memberships_df.groupBy("item")
        .agg(F.max("holder").alias("owner"))
        .join(df.groupBy("item").agg(count("*").alias("holders")), "item")
    )
    non_owner_df = (
        skew_join(memberships_df, owners_df, ["item"])
        .filter("holder != owner")
        .selectExpr(
            "holder", "holder.size AS size", "struct(item, owner, holders) AS entry"
        )
    )

    pair_counts_df = (
        generate_blocked_pairs(non_owner_df, ["holder"]).groupBy("a", "b").count()
    )
    a_has_smaller_owner = col("a.owner") < col("b.owner")
    candidates_df = pair_counts_df.withColumns(
        {
            "holder": least("a.owner", "b.owner"),
            "item": when(a_has_smaller_owner, col("b.item")).otherwise(col("a.item")),
        }
    )
    return (
        candidates_df.join(
            memberships_df.withColumn("found", lit(1)), ["holder", "item"], "left"
        )
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "count + coalesce(found, 0) AS holders",
            "a.holders AS holders_a",
            "b.holders AS holders_b",
        )
        .filter(col("holders") > 1)
    )


def generate_blocked_pairs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Generate all pairs ``a`` < ``b`` of ``entry`` values in each group of a pre-pruned ``df``.

    ``size`` must be an upper bound on the group's entry count. Large groups are split into blocks
    and each pair of blocks is joined separately, which spreads the work across many tasks.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    join_keys = [*group_cols, "row", "column"]
    # Each entry is replicated once per block, so cap the grid at 16 cells per partition.
    num_blocks = least(
        ceil(col("size") / PAIR_BLOCK_ITEMS.get(spark)), lit(isqrt(16 * num_partitions))
    )
    block_id = pmod(xxhash64("entry"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))

    def build_join_side(
        alias: str, row_block: Column, column_block: Column
    ) -> DataFrame:
        entry = col("entry").alias(alias)
        return df.select(
            *group_cols, row_block.alias("row"), column_block.alias("column"), entry
        )

    return (
        build_join_side("a", block_id, all_block_ids)
        .repartition(num_partitions, *join_keys)
        .join(build_join_side("b", all_block_ids, block_id).hint("merge"), join_keys)
        .filter("a < b")
        .select(*group_cols, "a", "b")
    )
