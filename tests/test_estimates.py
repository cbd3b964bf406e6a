"""Tests for the error bounds of approximate queries and for sampling rates and completeness."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest

from tests.support import assert_rows, data_dir, collect_sorted_rows, run_sql
from wreckoner.plans.estimates import queries, sampling, sketches
from wreckoner.schema import TABLES
from wreckoner.sources.tables import read_table


@pytest.fixture(params=["supplied", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir) -> str:
    folders = {
        "supplied": data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return folders[request.param]


def collect_by_key(result) -> dict:
    return {tuple(key): value for *key, value in collect_sorted_rows(result)}


def test_approx_crashes_by_zip_is_within_bounds(spark, folder):
    estimates = collect_by_key(queries.approx_crashes_by_zip(spark, folder))
    sql = """SELECT drvr_zip, prsn_gndr_id, count(DISTINCT crash_id) FROM persons
             WHERE crash_id IS NOT NULL AND drvr_zip IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(run_sql(folder, sql))
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_distinct_estimates_ignore_row_order_and_duplicates(spark):
    persons = spark.range(1, 2**17, numPartitions=1).selectExpr(
        "id AS crash_id",
        "string(floor(log2(id))) AS drvr_zip",
        "'MALE' AS prsn_gndr_id",
    )
    with_duplicates = persons.union(persons.filter("crash_id % 3 = 0")).repartition(5)
    estimates = collect_sorted_rows(sketches.approx_crashes_by_zip(persons))
    assert_rows(sketches.approx_crashes_by_zip(with_duplicates), estimates)
    assert all(abs(n / 2 ** int(power) - 1) < 0.05 for power, _, n in estimates)


def test_approx_vehicles_is_within_bounds_with_small_mergeable_sketches(
    spark, folder, tmp_path
):
    estimates = collect_by_key(
        queries.approx_vehicles_by_period(spark, folder, output=str(tmp_path))
    )
    sql = """SELECT period, count(DISTINCT vin) FROM (
                 SELECT vin, unnest([crash_ts.strftime('%Y-%m'), crash_ts.strftime('%Y'), 'all'])
                     AS period
                 FROM units WHERE regexp_full_match(vin, '[A-Z0-9]{17}') AND crash_ts IS NOT NULL
             ) GROUP BY ALL"""
    exact = collect_by_key(run_sql(folder, sql))
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.03 * count, 2)
        for key, count in exact.items()
    )

    stored = read_table(spark, str(tmp_path), "monthly_vehicle_sketches")
    assert stored.filter("length(vehicles) > 33000").isEmpty()
    assert (
        collect_by_key(sketches.vehicles_by_period(stored.union(stored))) == estimates
    )


def assert_frequent_within_bounds(result, exact: dict) -> None:
    estimates = collect_by_key(result)
    total = sum(exact.values())
    assert {
        key for key, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.004 * total and abs(estimate - exact[key]) <= 0.001 * total
        )


def test_frequent_charges_are_within_bounds(spark, folder):
    sql = "SELECT charge, count(*) FROM charges WHERE charge IS NOT NULL GROUP BY ALL"
    result = queries.approx_frequent_charges(spark, folder)
    assert_frequent_within_bounds(result, collect_by_key(run_sql(folder, sql)))


def test_frequent_charges_are_retained_when_followed_by_a_long_tail(spark):
    charge_expr = """CASE WHEN id < 2000 THEN 'AT THE LIMIT' WHEN id < 3599 THEN 'TOO RARE'
                      WHEN id > 270000 THEN 'HOT' ELSE string(id) END AS charge"""
    charges = spark.range(400_000, numPartitions=3).selectExpr(charge_expr)
    exact = collect_by_key(charges.groupBy("charge").count())
    assert_frequent_within_bounds(sketches.approx_frequent_charges(charges), exact)


def test_filing_delay_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """SELECT date_trunc('month', crash_ts)::DATE,
                 list_sort(list(floor((epoch_us(filed_ts) - epoch_us(crash_ts)) / 1e6)::BIGINT))
             FROM units WHERE crash_ts IS NOT NULL AND filed_ts IS NOT NULL GROUP BY ALL"""
    exact = dict(collect_sorted_rows(run_sql(folder, sql)))
    result = collect_sorted_rows(queries.approx_filing_delay(spark, folder))
    assert {month: count for month, count, *_ in result} == {
        m: len(d) for m, d in exact.items()
    }
    for month, count, *quantiles in result:
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            assert delay in exact[month]
            assert (
                bisect_right(exact[month], delay) >= (probability - 0.001) * count - 1
            )
            assert bisect_left(exact[month], delay) <= (probability + 0.001) * count + 1


def test_audit_sample_matches_stratum_rates_and_includes_all_related_rows(
    spark, folder, tmp_path
):
    sql = """SELECT crash_id, CASE WHEN max(death_cnt) > 0 THEN 'fatal'
                                   WHEN max(tot_injry_cnt) > 0 THEN 'injury' ELSE 'other' END
             FROM units WHERE crash_id IS NOT NULL GROUP BY crash_id"""
    strata = dict(collect_sorted_rows(run_sql(folder, sql)))
    rates = {"fatal": 1, "injury": 0.1, "other": 0.02}
    sample = collect_sorted_rows(
        queries.audit_sample(spark, folder, output=str(tmp_path))
    )
    assert all(
        strata[crash] == stratum and w == 1 / rates[stratum]
        for crash, stratum, w in sample
    )

    sizes = Counter(strata.values())
    sample_sizes = Counter(stratum for _, stratum, _ in sample)
    assert sample_sizes["fatal"] == sizes["fatal"]
    for stratum, rate in rates.items():
        expected = sizes[stratum] * rate
        assert abs(sample_sizes[stratum] - expected) <= 2 + 4 * sqrt(
            expected * (1 - rate)
        )

    ids = [crash for crash, _, _ in sample]
    for table in TABLES:
        related = run_sql(
            folder, f"FROM {table.name} WHERE crash_id IN (SELECT unnest({ids}))"
        )
        assert_rows(
            read_table(spark, str(tmp_path), table.name), collect_sorted_rows(related)
        )


def test_sample_is_deterministic_for_a_given_seed(spark):
    units = read_table(spark, data_dir("sf0.01"), "units")
    sample = collect_sorted_rows(sampling.sample_crashes(units, seed=1))
    assert_rows(
        sampling.sample_crashes(units.union(units).repartition(5), seed=1), sample
    )
    assert collect_sorted_rows(sampling.sample_crashes(units, seed=2)) != sample
