"""Test that oversized buckets preserve connectivity and near-duplicate clusters scale linearly."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from tests.llm.corpus import brute_force_components
from wreckoner.llm.buckets import link_buckets
from wreckoner.operators.graph import connected_components


def find_linked_groups(spark, entries, reach, block_size):
    """Link nodes at most ``reach`` apart and return the components and total tile row count."""
    tile_row_count = spark.sparkContext.accumulator(0)

    def make_verifier(tiles):
        tile_row_count.add(len(tiles))
        nodes = tiles["node"].to_numpy()
        return lambda left, right: np.abs(nodes[left] - nodes[right]) <= reach

    entries = spark.createDataFrame(entries, "bucket long, node long, indexed boolean")
    groups = defaultdict(set)
    for row in connected_components(
        link_buckets(entries, make_verifier, block_size)
    ).collect():
        groups[row.component].add(row.node)
    return set(map(frozenset, groups.values())), tile_row_count.value


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    dense_nodes = [*range(4_000), 5_900, 7_800, 9_700]
    distant_pair = [50_000, 51_000]
    entries = [(1, node, True) for node in [*dense_nodes, *distant_pair, 99_000]]
    groups, tile_row_count = find_linked_groups(
        spark, entries, reach=2_000, block_size=40
    )
    assert groups == {frozenset(dense_nodes), frozenset(distant_pair)}
    # A full 100 x 100 block grid would replicate each entry 200 times.
    assert tile_row_count < 5 * len(entries)


def test_sparse_and_multi_cluster_buckets_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    sparse_nodes = rng.sample(range(3_000), 150)
    clustered_nodes = [*range(10_000, 10_060), *range(11_000, 11_050), 10_069, 10_078]
    entries = [(1, node, True) for node in sparse_nodes] + [
        (2, node, True) for node in clustered_nodes
    ]
    entries += [
        (2, 9_991, False),
        (2, 10_088, False),
        (3, 20_000, True),
        (3, 20_010, False),
    ]
    components = brute_force_components(
        (node for _, node, _ in entries), lambda a, b: abs(a - b) <= 10
    )
    expected = {frozenset(group) for group in components.values() if len(group) > 1}
    assert find_linked_groups(spark, entries, reach=10, block_size=8)[0] == expected
