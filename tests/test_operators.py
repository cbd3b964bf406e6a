"""Test generic operators against Python references, including skewed keys and large-table paths."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from tests.support import assert_rows, collect_sorted_rows
from wreckoner.operators import (
    cleaning,
    combining,
    graph,
    kernels,
    ordered,
    pairs,
    ranking,
    skew,
)
from wreckoner.session import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
MEASURES = [
    ("b", 9),
    ("a", 9),
    ("c", 5),
    (None, 5),
    ("d", 5),
    ("e", 1),
    ("f", None),
    ("g", None),
]


def reference_components(edges) -> set[frozenset]:
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def measures(spark):
    return spark.createDataFrame(MEASURES, "key string, measure bigint")


def test_top_n_breaks_ties_by_ascending_key_with_nulls_last(measures):
    top_rows = ranking.top_n(measures, "measure", "key", 7).collect()
    assert [row.key for row in top_rows] == ["a", "b", "c", "d", None, "e", "f"]


@pytest.mark.parametrize(("first", "last"), [(1, 1), (2, 2), (2, 3), (4, 7), (1, 99)])
def test_tied_rows_share_rank_and_leave_gaps(measures, first, last):
    ranks = {9: 1, 5: 3, 1: 6, None: 7}
    ranked_rows = [(key, value, ranks[value]) for key, value in MEASURES]
    expected = [row for row in ranked_rows if first <= row[2] <= last]
    assert_rows(
        ranking.filter_by_rank(measures, "measure", first, last, "rank"), expected
    )
    ranked_df = ranking.with_rank(measures, "measure", "rank")
    assert_rows(ranked_df.filter(col("rank").between(first, last)), expected)


def test_row_numbers_are_unique(measures):
    result_df = ranking.filter_by_row_number(
        measures, "measure", "key", 2, 3, "position"
    )
    assert_rows(result_df, [("b", 9, 2), ("c", 5, 3)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = (
        [(1, "a")] * 200
        + [(2, "a")] * 90
        + [(None, "a")] * 90
        + [(n, "b") for n in range(50)]
    )
    skewed_df = spark.createDataFrame(keys, "k int, j string").withColumn(
        "payload", lit("x")
    )
    lookup_df = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 2), (None, "a", 3), (7, "b", 4), (99, "z", 5)],
        "k int, j string, found int",
    )
    salted_df = skew.skew_join(skewed_df, lookup_df, ["k", "j"], how)
    assert "_salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(
        salted_df, collect_sorted_rows(skewed_df.join(lookup_df, ["k", "j"], how))
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")
    lookup_df = spark.range(30_000).selectExpr("id AS k").distinct()
    with settings(spark, NO_COALESCE_CONF):
        counts_df = (
            skew.skew_join(df, lookup_df, ["k"]).groupBy(spark_partition_id()).count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_repartition_is_skipped_for_skewed_keys(spark, as_if_large):
    def is_repartitioned(key_expr: str) -> bool:
        df = skew.repartition_unless_skewed(
            spark.range(3_000).selectExpr(f"{key_expr} AS k"), ["k"]
        )
        return "Repartition" in df._jdf.queryExecution().optimizedPlan().toString()

    assert is_repartitioned("id DIV 20")
    assert not is_repartitioned("if(id % 3 = 0, 0, id)")


def test_window_functions_span_partition_boundaries_of_skewed_groups(
    spark, as_if_large
):
    rng = Random(1)
    keys = ["hot"] * 300 + [None] * 120 + [f"small {n % 40}" for n in range(100)]
    rows = [
        (key, index, rng.randint(-3, 9), rng.choice([None, "x", "y"]))
        for index, key in enumerate(rng.sample(keys, len(keys)))
    ]
    expected = []
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        notes = [None, *(row[3] for row in group), None]
        for n, row in enumerate(group, 1):
            running_total = sum(frame_row[2] for frame_row in group[:n])
            expected.append((*row, n, running_total, notes[n - 1], notes[n + 1]))

    windowed_df = ordered.apply_window_functions(
        spark.createDataFrame(
            rows[::-1], "key string, place int, amount int, note string"
        ),
        ["key"],
        ["place"],
        {
            "position": ordered.position(),
            "total": ordered.RunningTotal(col("amount")),
            "before": ordered.lag("note"),
            "after": ordered.lead("note"),
        },
    )
    assert_rows(windowed_df, expected)


def test_global_window_returns_sorted_rows_from_multiple_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        windowed_df = ordered.apply_window_functions(
            spark.range(1_000), [], [-col("id")], {"position": ordered.position()}
        )
        rows = windowed_df.withColumn("task", spark_partition_id()).collect()
    assert [(row.id, row.position) for row in rows] == [
        (999 - n, n + 1) for n in range(1_000)
    ]
    assert len({row.task for row in rows}) == 8


def test_drop_duplicates_keeps_one_intact_row_per_key(spark):
    rows = [(1, "a", None), (1, None, "z"), (None, "b", "y"), (None, "b", "y")]
    df = spark.createDataFrame(rows, "k int, `odd.name` string, other string")
    assert_rows(cleaning.drop_duplicates(df), rows[:3])
    assert_rows(cleaning.drop_duplicates(df, ["K"]), [rows[0], rows[2]])
    assert_rows(cleaning.drop_duplicates(df, ["k"], latest_by=["other"]), rows[1:3])


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("a", 1_234_567), (None, 2), ("c", 0)], "k string, n bigint"
    )
    repeated_df = combining.repeat_rows(counts_df, "n").withColumn(
        "task", spark_partition_id()
    )
    actual = collect_sorted_rows(
        repeated_df.groupBy("k").agg(count("*"), count_distinct("task") > 3)
    )
    assert actual == [("a", 1_234_567, True), (None, 2, False)]


def test_connected_components_on_chain_star_and_random_edges(spark, as_if_large):
    rng = Random(2)
    chain = rng.sample(range(-(2**62), 2**62, 2**40), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1, leaf) for leaf in range(2, 90)),
        *((rng.randint(100, 200), rng.randint(100, 200)) for _ in range(50)),
        (500, 500),
    ]
    assignments = collect_sorted_rows(
        graph.connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    assert len(assignments) == len({node for edge in edges for node in edge})
    assert reference_components(assignments) == reference_components(edges)
    assert len({component for _, component in assignments}) == len(
        reference_components(edges)
    )


def test_one_edit_edges_are_valid_and_match_reference_components(spark):
    long_text = "".join(Random(3).choices("AB ", k=600_000))
    short_texts = Random(4).sample(
        ["".join(p) for n in (5, 6) for p in product("AÉ🚗", repeat=n)], 70
    )
    texts = ["", "A", "AAAAAAAAA", "AAAAAAAAAA", *short_texts]
    reference_edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(x, y)
    ]
    reference_edges.append((len(texts), len(texts) + 1))
    texts += [long_text + "X", long_text + "Y", "Z" + long_text + "Z"]

    texts_df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    edges = collect_sorted_rows(graph.build_one_edit_edges(texts_df.coalesce(2)))
    assert {tuple(sorted(edge)) for edge in edges} <= set(reference_edges)
    assert reference_components(edges) == reference_components(reference_edges)


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0🚗", max_size=6), min_size=1, max_size=8))
def test_deletion_hashes_map_one_to_one_to_variants(texts):
    batch = pa.record_batch({"id": list(range(len(texts))), "text": texts})
    seen = set()
    for row in pa.Table.from_batches(kernels.deletion_hashes([batch])).to_pylist():
        text, index = texts[row["id"]], row["place"]
        variant = (
            text if index == kernels.WHOLE_TEXT else text[:index] + text[index + 1 :]
        )
        seen.add((variant, (row["high"], row["low"])))
    assert (
        len(seen)
        == len({text for text, _ in seen})
        == len({digest for _, digest in seen})
    )


def test_cooccurring_pairs_with_multiple_large_baskets(spark, as_if_large):
    rng = Random(5)
    sizes = [60, 60, 45, *(rng.randint(1, 5) for _ in range(80))]
    baskets = {
        basket: sorted(rng.sample(range(90), size)) for basket, size in enumerate(sizes)
    }
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = defaultdict(int)
    for items in baskets.values():
        for pair in combinations(items, 2):
            pair_counts[pair] += 1

    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    pairs_df = pairs.find_cooccurring_pairs(
        spark.createDataFrame(rows, "who int, what int"), ["who"], "what"
    )
    expected = [
        (a, b, n, support[a], support[b]) for (a, b), n in pair_counts.items() if n > 1
    ]
    assert_rows(pairs_df, expected)


def test_cooccurring_pairs_scale_when_one_basket_contains_all_items(spark):
    full_basket_df = spark.range(200_000).selectExpr("-1L AS who", "id AS what")
    small_baskets_df = spark.range(200_000).selectExpr("id DIV 2 AS who", "id AS what")
    pairs_df = pairs.find_cooccurring_pairs(
        full_basket_df.union(small_baskets_df), ["who"], "what"
    )
    assert_rows(pairs_df.groupBy("holders").count(), [(2, 100_000)])
