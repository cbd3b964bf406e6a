"""Test that results are unchanged when all shuffle output is lost partway through collection."""

from __future__ import annotations

import pytest

from tests.support import data_dir, sort_rows
from tests.test_executor_loss import collect_with_executor_loss
from wreckoner.llm import queries
from wreckoner.session import settings


@pytest.mark.parametrize(
    "query", [queries.deduplicated_passages, queries.packed_pieces]
)
def test_results_are_unchanged_after_executor_loss(spark, as_if_large, query):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = query(spark, data_dir("sf0.001"))
        expected = result.select("*").collect()
        actual = collect_with_executor_loss(result, after_rows=len(expected) // 3)
    assert sort_rows(actual) == sort_rows(expected)
