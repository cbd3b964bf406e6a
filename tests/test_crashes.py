"""Crash-level job tests that SQL can't cover: file order, parameters, hot keys and accuracy."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_rows,
    data_dir,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)
from wreckoner.plans.crashes import outcomes, queries, tables, trails, trends
from wreckoner.session import settings

VIN = "ABCDEFGHJ01234567"


def test_severity_ranking_is_sorted_across_output_files(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        queries.crash_severity_ranking(spark, data_dir("sf0.01"), output=str(tmp_path))
    files = sorted(tmp_path.glob("*/version-*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["crash_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        (0, [(1, 2, 1, 0)]),
        (
            30,
            [
                (1, 2, 1, 0),
                (1, 3, 1, 1799),
                (2, 3, 1, 1800),
                (1, 4, 1, 1800),
                (3, 4, 1, 0),
            ],
        ),
    ],
)
def test_duplicate_report_time_window_boundary_is_exact(spark, minutes, expected):
    noon = datetime(2023, 1, 1, 12, 0, 0, 500_000)
    offsets = [(1, 0, -1), (1, 0, 0), (1, 0, 1), (2, 0, 0), (3, 30, 0), (4, 30, 1)]
    rows = (
        {
            "crash_id": crash_id,
            "vin": VIN,
            "crash_ts": noon + timedelta(minutes=m, microseconds=us),
        }
        for crash_id, m, us in offsets
    )
    assert_rows(
        trails.twice_reported_crashes(make_dataframe(spark, "units", *rows), minutes),
        expected,
    )


def test_crash_pair_with_many_timestamps_is_compared_once(spark):
    units = spark.range(300_000).selectExpr(
        "id % 2 AS crash_id",
        f"'{VIN}' AS vin",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + id * INTERVAL 1 MILLISECOND AS crash_ts",
    )
    assert_rows(trails.twice_reported_crashes(units), [(0, 1, 1, 0)])


def test_collision_matrix_counts_pairs_without_materializing_them(spark):
    units = spark.range(300_000).selectExpr(
        "1L AS crash_id",
        "int(id) AS unit_nbr",
        "'VAN' AS veh_body_styl_id",
        "int(id = 0) AS death_cnt",
        "0 AS tot_injry_cnt",
    )
    matrix = outcomes.collision_style_matrix(units)
    assert_rows(matrix, [("VAN", "VAN", 300_000 * 299_999, 299_999, 1)])


def test_crashes_sharing_one_vin_form_a_single_group(spark):
    units = spark.range(5, 200_005).selectExpr("id AS crash_id", f"'{VIN}' AS vin")
    with settings(spark, {"spark.wreckoner.edgesPerTask": "30000"}):
        groups = trails.linked_crash_groups(units)
    sizes = groups.groupBy("group_id", "crash_count", "shared_vehicles").count()
    assert_rows(sizes, [(5, 200_000, 1, 200_000)])


def test_nowcast_predicts_late_arriving_reports(spark):
    def run_nowcast(**options) -> dict:
        months = queries.monthly_crash_nowcast(spark, data_dir("sf0.1"), **options)
        return {month.crash_month: month for month in months.collect()}

    june = date(2024, 6, 1)
    backtest = run_nowcast(as_of=date(2024, 6, 30))
    latest = run_nowcast()
    assert max(backtest) == june
    assert backtest[june].recorded_count < 0.9 * latest[june].recorded_count
    assert backtest[june].expected_count == pytest.approx(
        latest[june].recorded_count, rel=0.03
    )
    assert all(
        month.expected_count >= month.recorded_count for month in latest.values()
    )
    sql = "SELECT count(DISTINCT crash_id) FROM units WHERE crash_ts - filed_ts IS NOT NULL"
    [(crash_count,)] = collect_sorted_rows(run_sql(data_dir("sf0.1"), sql))
    assert sum(month.recorded_count for month in latest.values()) == crash_count


@pytest.mark.parametrize("stray", [datetime(2042, 5, 1), datetime(2025, 1, 2)])
def test_nowcast_is_robust_to_one_outlier_timestamp(spark, stray):
    units = spark.read.parquet(f"{data_dir('sf0.01')}/units.parquet").filter(
        "year(filed_ts) < 2025"
    )
    outlier = make_dataframe(
        spark, "units", {"crash_id": -1, "crash_ts": stray, "filed_ts": stray}
    )

    def run_nowcast(df) -> dict:
        months = trends.monthly_crash_nowcast(df).filter("year(crash_month) < 2025")
        return dict(months.select("crash_month", "expected_count").collect())

    assert run_nowcast(units.unionByName(outlier)) == pytest.approx(
        run_nowcast(units), rel=0.001
    )


def test_join_key_skewed_only_in_persons_and_units_is_spread_across_tasks(spark):
    key = {"crash_id": 1, "unit_nbr": 1}
    charges = make_dataframe(
        spark, "charges", *({**key, "prsn_nbr": 1, "charge": c} for c in "abc")
    )
    person_rows = ({**key, "prsn_nbr": 1, "drvr_zip": f"{n}"} for n in range(2_000))
    persons = make_dataframe(spark, "persons", *person_rows)
    units = make_dataframe(
        spark, "units", *({**key, "veh_make_id": f"{n}"} for n in range(500))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        details = tables.charge_details(charges, units, persons)
        partition_sizes = [
            n for _, n in details.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 3_000_000 / 4
