"""Graph operators: connected components, and edges between near-duplicate texts."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lag, min_by, when

from wreckoner.operators import kernels
from wreckoner.operators.skew import skew_join
from wreckoner.session import EDGES_PER_TASK
from wreckoner.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for undirected edges (``a``, ``b``) of bigint ids.

    A component's id is one of its node ids. The algorithm is randomised contraction (Bögeholz,
    Brand and Todor, 2020): each task merges the nodes connected within its partition, and the
    contracted graph is solved recursively. Each level removes a constant fraction of the nodes, so
    even a single long chain needs only O(log n) levels. Each level is materialized to truncate
    the lineage.
    """
    return _compute_components(edges, level=0)


def _compute_components(edges: DataFrame, level: int) -> DataFrame:
    edges = materialize(edges.select("a", "b"), "edges")
    num_partitions = ceil(edges.count() / EDGES_PER_TASK.get(edges.sparkSession))

    def find_local_leaders(partitioned_edges: DataFrame) -> DataFrame:
        kernel = partial(kernels.local_leaders, seed=level)
        return partitioned_edges.mapInArrow(
            kernel, "node bigint, leader bigint, priority bigint"
        )

    if num_partitions <= 1:
        local_components = find_local_leaders(edges.coalesce(1)).selectExpr(
            "node", "leader AS component"
        )
        return materialize(local_components, "components")

    # Range partitions stay balanced regardless of node degree and co-locate a hub's edges.
    candidates = find_local_leaders(edges.repartitionByRange(num_partitions, "b", "a"))
    leaders = candidates.groupBy("node").agg(
        min_by("leader", "priority").alias("leader")
    )
    leaders = materialize(leaders, "leaders")

    leader_edges = edges
    for endpoint in ("a", "b"):
        lookup = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        leader_edges = skew_join(leader_edges, lookup, [endpoint], sample_from=edges)
    contracted = (
        leader_edges.filter("leader_a != leader_b")
        .selectExpr(
            "greatest(leader_a, leader_b) AS a", "least(leader_a, leader_b) AS b"
        )
        .distinct()
    )
    leader_components = _compute_components(contracted, level + 1).withColumnRenamed(
        "node", "leader"
    )
    components = skew_join(leaders, leader_components, ["leader"], "left").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
    return materialize(components, "components")


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all distinct (``id``, ``text``) at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Two texts are one edit apart if deleting
    a character from one gives the other, or if deleting the same position from both makes them
    equal. Texts are grouped by the hashes of these deletion variants and chained within each group,
    so the work is linear in the total length, with no pairwise comparisons. Each group has at most
    one text per deleted character and position.
    """
    variants = texts.select("id", "text").mapInArrow(
        kernels.deletion_hashes, "id bigint, place int, high bigint, low bigint"
    )
    window = Window.partitionBy("high", "low").orderBy("place", "id")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    deletion_match = first(when(col("place") == kernels.WHOLE_TEXT, col("id"))).over(
        running_window
    )
    substitution_match = when(
        lag("place").over(window) == col("place"), lag("id").over(window)
    )
    return (
        variants.select(
            col("id").alias("a"),
            coalesce(deletion_match, substitution_match).alias("b"),
        )
        .filter("a != b")
        .distinct()
    )
