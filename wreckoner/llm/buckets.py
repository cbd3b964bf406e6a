"""Pairwise comparison within index buckets, without materializing all candidate pairs.

An entry has a ``bucket`` and a ``node``. Every entry probes its bucket, and some are also
``indexed`` in it. A large bucket is split into tiles, each pairing an index block with a probe
block, so no task holds an unbounded group and no pair is missed. A task emits only a spanning
forest of the matches it finds, which has fewer edges than the task has rows.

A hot bucket is usually a single cluster of near-duplicates, so it is first compared with just one
index block. This connects most of the cluster into one component, the bucket's *core*. Pairs within
the core are already connected, so only entries outside it are then compared with the whole bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, expr, lit, max_by

from wreckoner.llm.arrays import (
    Batches,
    enumerate_counts,
    find_runs,
    slice_by_size,
    rebatch_by_group,
)
from wreckoner.llm.frames import store
from wreckoner.operators.graph import connected_components
from wreckoner.operators.skew import skew_join
from wreckoner.session import get_shuffle_partitions

# Takes a batch and returns a function that checks which pairs of its row indices match.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_TILE_KEYS = ["bucket", "index_block", "probe_block"]
_ENTRY_COLUMNS = ["bucket", "node", "indexed", "weight"]
_INDEX_BLOCK_EXPR = "pmod(xxhash64(node, 1), index_blocks)"
_PROBE_BLOCK_EXPR = "pmod(xxhash64(node, 2), probe_blocks)"
# Up to this many index blocks, comparing all tiles is cheaper than finding the core component.
_HOT_BUCKET_BLOCK_THRESHOLD = 8
_PAIRS_PER_BATCH = 50_000


def link_buckets(
    entries: DataFrame,
    verifier: Verifier,
    block_size: int,
    weight: Column | None = None,
    contents: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all verified pairs.

    A block holds about ``block_size`` entries, or that much total ``weight``. The verifier receives
    each entry's ``node`` and that node's row in ``contents``. It may be called on pairs in which
    both entries are probe-only.
    """

    def find_edges(entries_with_grid: DataFrame) -> DataFrame:
        tiles = (
            _explode_to_tiles(entries_with_grid)
            if contents is None
            else _explode_to_tiles(entries_with_grid).join(contents, "node")
        )
        return (
            tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "probing", desc("indexed"))
            .mapInArrow(
                partial(_build_spanning_forests, verifier=verifier), "a long, b long"
            )
        )

    entries = entries.withColumn("weight", lit(1) if weight is None else weight).select(
        *_ENTRY_COLUMNS
    )
    grids = _compute_bucket_grids(entries, block_size)
    is_hot = col("index_blocks") > _HOT_BUCKET_BLOCK_THRESHOLD
    regular_entries = skew_join(entries, grids.filter(~is_hot), ["bucket"])
    if grids.filter(is_hot).isEmpty():
        return find_edges(regular_entries)

    hot_entries = store(
        skew_join(entries, grids.filter(is_hot), ["bucket"]), "crowded-entries"
    )
    first_block_columns = {
        "indexed": expr(f"indexed AND {_INDEX_BLOCK_EXPR} = 0"),
        "index_blocks": lit(1),
    }
    components = connected_components(
        find_edges(hot_entries.withColumns(first_block_columns))
    )
    reindexed_entries = _index_outside_heaviest_component(
        skew_join(hot_entries, components, ["node"], "left")
    )
    reindexed_entries = skew_join(
        reindexed_entries,
        _compute_bucket_grids(reindexed_entries, block_size),
        ["bucket"],
    )
    first_pass_edges = components.filter("node != component").selectExpr(
        "node AS a", "component AS b"
    )
    return find_edges(regular_entries.unionByName(reindexed_entries)).unionByName(
        first_pass_edges
    )


def _compute_bucket_grids(entries: DataFrame, block_size: int) -> DataFrame:
    """Compute ``index_blocks`` and ``probe_blocks`` for each bucket that has candidate pairs."""
    grids = (
        entries.groupBy("bucket")
        .agg(
            ceil(expr("sum(IF(indexed, weight, 0))") / block_size).alias(
                "index_blocks"
            ),
            ceil(F.sum("weight") / block_size).alias("probe_blocks"),
            (F.min("node") < F.max("node")).alias("shared"),
        )
        .filter("shared AND index_blocks > 0")
        .drop("shared")
    )
    return store(grids, "grids")


def _explode_to_tiles(entries_with_grid: DataFrame) -> DataFrame:
    """Explode each entry, already joined to its bucket's grid, to one row per tile it is in."""
    format_tile = "named_struct('index_block', {}, 'probe_block', {}, 'indexed', {}, 'probing', {})".format
    probe_tile = format_tile(
        "bigint(i)", _PROBE_BLOCK_EXPR, f"indexed AND i = {_INDEX_BLOCK_EXPR}", "true"
    )
    index_tile = format_tile(_INDEX_BLOCK_EXPR, "j", "true", "false")
    other_probe_blocks = (
        f"filter(sequence(0, probe_blocks - 1), j -> j != {_PROBE_BLOCK_EXPR})"
    )
    return entries_with_grid.selectExpr(
        "bucket",
        "node",
        f"""inline(
            transform(sequence(0, index_blocks - 1), i -> {probe_tile})
            || transform(IF(indexed, {other_probe_blocks}, array()), j -> {index_tile})
        )""",
    )


def _index_outside_heaviest_component(entries: DataFrame) -> DataFrame:
    """Index only entries outside a bucket's heaviest ``component``, if that shrinks the index."""
    entries = store(
        entries.withColumn("component", coalesce("component", "node")), "scouted"
    )
    core_components = (
        entries.groupBy("bucket", "component")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(IF(indexed, weight, 0)) AS in_index"),
        )
        .groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("core"),
            expr("sum(weight) - max(weight) < sum(in_index) AS saves_work"),
        )
        .filter("saves_work")
    )
    is_indexed = coalesce(col("component") != col("core"), "indexed")
    entries_with_core = skew_join(
        entries, store(core_components, "cores"), ["bucket"], "left"
    )
    return entries_with_core.withColumn("indexed", is_indexed).select(*_ENTRY_COLUMNS)


def _build_spanning_forests(
    batches: Batches, verifier: Verifier
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        nodes, row_to_node = np.unique(tiles["node"].to_numpy(), return_inverse=True)
        parent = np.arange(len(nodes))
        verify_pairs = verifier(tiles)
        for left, right in _generate_candidate_pairs(tiles):
            row_to_root = parent[row_to_node]
            is_disconnected = row_to_root[left] != row_to_root[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_match = verify_pairs(left, right)
            parent = union_roots(
                parent, row_to_root[left[is_match]], row_to_root[right[is_match]]
            )
        is_child = parent != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_child], "b": nodes[parent[is_child]]})


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each indexed row with later probe rows in its tile. Index-only rows must come first."""
    starts, sizes = find_runs(*(tiles[key].to_numpy() for key in _TILE_KEYS))
    probe_counts = np.add.reduceat(np.asarray(tiles["probing"]), starts, dtype=np.int64)
    indexed_rows = np.flatnonzero(tiles["indexed"])
    probe_end = np.repeat(starts + sizes, sizes)[indexed_rows]
    probe_start = np.maximum(
        indexed_rows + 1, probe_end - np.repeat(probe_counts, sizes)[indexed_rows]
    )
    for batch_slice in slice_by_size(probe_end - probe_start, _PAIRS_PER_BATCH):
        row_idx, probe_offset = enumerate_counts(
            probe_end[batch_slice] - probe_start[batch_slice]
        )
        yield indexed_rows[batch_slice][row_idx], probe_start[batch_slice][
            row_idx
        ] + probe_offset


def union_roots(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees rooted at ``left`` and ``right``, with full path compression."""
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def with_class_representative(
    members: DataFrame, edges: DataFrame, rank: Column
) -> DataFrame:
    """Add ``first`` (the minimum ``rank``) and ``class_size`` for each member's equivalence class.

    Members are in the same class if they share a ``node`` or ``edges`` connect their nodes.
    """
    with_component = skew_join(members, connected_components(edges), ["node"], "left")
    with_component = store(
        with_component.withColumn("component", coalesce("component", "node")), "classed"
    )
    representatives = (
        with_component.groupBy("component")
        .agg(F.min(rank).alias("first"), count("*").alias("class_size"))
        .filter("class_size > 1")
    )
    singleton_defaults = {
        "first": coalesce("first", rank),
        "class_size": coalesce("class_size", lit(1)),
    }
    with_representative = skew_join(
        with_component, store(representatives, "firsts"), ["component"], "left"
    )
    return with_representative.withColumns(singleton_defaults).drop("component")
