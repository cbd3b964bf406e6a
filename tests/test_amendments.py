"""Idempotency tests for applying the amendment feed."""

from __future__ import annotations

from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows
from wreckoner.plans.amendments import feed, queries
from wreckoner.sources.tables import read_table


def test_upsert_is_idempotent_and_rejects_null_keys(
    spark, awkward, awkward_dir, tmp_path
):
    merged = queries.units_upsert(spark, awkward_dir, output=str(tmp_path))
    reapplied = feed.apply_amendments(
        merged, read_table(spark, awkward_dir, "unit_amendments")
    )
    assert_matches_sql(reapplied, awkward_dir, "units_upsert")

    null_key_ids = [
        (row["amendment_id"],)
        for row in awkward["unit_amendments"]
        if None in (row["crash_id"], row["unit_nbr"])
    ]
    rejected = read_table(spark, str(tmp_path), "rejected_amendments")
    assert null_key_ids
    assert_rows(rejected.select("amendment_id"), null_key_ids)


def test_make_totals_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = queries.make_totals_refresh(spark, awkward_dir, output=str(tmp_path))
    rerun = queries.make_totals_refresh(
        spark, awkward_dir, output=str(tmp_path), rebuild=False
    )
    expected = [
        (make, injuries, injuries, rank, rank)
        for make, _, injuries, _, rank in collect_sorted_rows(first_run)
        if rank is not None
    ]
    assert_rows(rerun, expected)
