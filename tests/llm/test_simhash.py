"""Test SimHash fingerprints and groups against brute force, plus bit partition planning."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    documents,
    random_text,
    supplied,
)
from tests.support import assert_rows, data_dir
from wreckoner.llm import pigeonhole, simhash
from wreckoner.llm.pigeonhole import BitPartition
from wreckoner.llm.queries import simhash_groups


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 4


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components(
        (fingerprint for _, fingerprint in fingerprints), near
    )

    def get_component_id(fingerprint):
        ids = {
            doc_id for doc_id, other in fingerprints if other in components[fingerprint]
        }
        return min(ids - {None}, default=None)

    return [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def test_supplied_documents_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in supplied("documents", "sf0.001")]
    assert_rows(simhash_groups(spark, data_dir("sf0.001")), reference_groups(rows))


def test_edge_cases_and_large_near_duplicate_group_match_brute_force(spark):
    rows = [
        (doc_id, f"{random_text(0, 150)} {random_text(doc_id, doc_id % 9)}")
        for doc_id in range(120)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (200, "Ä B"), (201, "Ä\tb"), (202, "ä b")]
    groups = simhash.find_near_duplicate_groups(documents(spark, rows)).selectExpr(
        "doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id"
    )
    assert_rows(groups, reference_groups(rows))


@pytest.mark.parametrize("thresholds", [[0, 0, 0, 0, 0], [2, -1, 1]])
def test_any_plan_preserves_components_when_buckets_are_tiled(
    spark, as_if_large, thresholds
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.choice([3, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    plan = [
        BitPartition(tuple(range(k, 64, len(thresholds))), t)
        for k, t in enumerate(thresholds)
    ]
    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
    edges = set(
        map(
            frozenset,
            simhash.find_hamming_edges(nodes_df, plan, 4, block_size=4).collect(),
        )
    )
    components = brute_force_components(
        nodes.tolist(), lambda *pair: frozenset(pair) in edges
    )
    assert components == brute_force_components(nodes.tolist(), near)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5)).cumsum(axis=1).tolist()
    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    best = min(
        feasible,
        key=lambda allocation: sum(
            costs[p][t] for p, t in enumerate(allocation) if t >= 0
        ),
    )
    assert pigeonhole.allocate_thresholds(costs, 4)[1] == list(best)


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    fingerprints = np.random.default_rng(0).integers(2**63, size=200_000) << 1
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = (
        fingerprints & ~correlated_mask
        | (np.arange(len(fingerprints)) % 2) * correlated_mask
    )
    plan = pigeonhole.plan_partitions(
        spark.createDataFrame(pa.table({"node": fingerprints})), 4
    )
    assert sorted(bit for partition in plan for bit in partition.bits) == list(
        range(64)
    )
    assert sum(partition.threshold for partition in plan) == 4 - len(plan) + 1
    assert [
        partition.threshold
        for partition in plan
        if not partition.mask() & ~correlated_mask
    ] == [-1]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 5, 6, 9, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
