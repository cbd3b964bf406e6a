"""Tests that results stay correct when all shuffle output and cached data are lost mid-query."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import sort_rows, collect_sorted_rows, run_sql
from wreckoner.definitions import load_sql_definition
from wreckoner.plans.amendments import feed
from wreckoner.plans.crashes import tables, trails
from wreckoner.plans.text import wordings
from wreckoner.session import settings
from wreckoner.sources.tables import read_tables

# Jobs that partition rows by salts, sampled ranges or generated IDs.
JOBS = {
    "units_upsert": (feed.apply_amendments, ["units", "unit_amendments"]),
    "unit_history": (feed.casualty_history, ["unit_amendments"]),
    "crash_severity_ranking": (tables.crash_severity_ranking, ["units"]),
    "linked_crash_groups": (trails.linked_crash_groups, ["units"]),
    "charge_spelling_groups": (wordings.charge_spelling_groups, ["charges"]),
}


def simulate_executor_loss(spark: SparkSession) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def collect_with_executor_loss(df: DataFrame, after_rows: int) -> list[Row]:
    """Collect one partition at a time, so those after the executor loss must be recomputed."""
    rows = []
    for row in df.toLocalIterator():
        rows.append(row)
        if len(rows) == after_rows:
            simulate_executor_loss(df.sparkSession)
    return rows


@pytest.mark.parametrize("name", JOBS)
def test_recomputed_partitions_are_consistent(spark, as_if_large, awkward_dir, name):
    job, input_tables = JOBS[name]
    expected = collect_sorted_rows(run_sql(awkward_dir, load_sql_definition(name)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = job(*read_tables(spark, awkward_dir, *input_tables))
        assert (
            sort_rows(collect_with_executor_loss(result, len(expected) // 3))
            == expected
        )
