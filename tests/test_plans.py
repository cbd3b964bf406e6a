"""Regression tests for the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re
import time
from collections import Counter
from pathlib import Path

import pytest

from tests.support import assert_rows, data_dir, make_dataframe, store
from wreckoner import catalog
from wreckoner.operators import skew
from wreckoner.plans.crashes import outcomes
from wreckoner.plans.crashes.tables import crash_summary
from wreckoner.plans.extracts import queries as extracts
from wreckoner.plans.questions import queries, report, standard
from wreckoner.session import settings
from wreckoner.sources.tables import read_dataset

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip every AQE "Initial Plan" section, including the indented ones printed by subqueries.
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def get_query_plan(spark, name: str) -> str:
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        return get_final_plan(
            catalog.get_all_queries()[name](spark, data_dir("sf0.01"))
        )


@pytest.mark.parametrize(
    "sections", [report.STANDARD_SECTIONS, report.EXPLORATORY_SECTIONS]
)
def test_report_uses_no_python_udfs_and_only_equi_joins(spark, sections):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(
            report.build_report(read_dataset(spark, data_dir("sf0.01")), sections)
        )
    assert not re.search("Python|MapIn|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["crash_report", "crash_report_ties"])
def test_report_pushes_down_filters_and_samples_tables_once_per_join_key(
    spark, monkeypatch, name
):
    sampled_tables = []
    original_sample = skew._sample_hot_keys

    def sample_spy(df, keys):
        sampled_tables.append(Path(df.inputFiles()[0]).stem)
        return original_sample(df, keys)

    monkeypatch.setattr(skew, "_sample_hot_keys", sample_spy)
    monkeypatch.setattr(queries, "write_table", lambda df, *_: df)
    monkeypatch.setattr(standard, "materialize", lambda df, _: df)
    pushed_terms = set(
        re.findall(r"StringContains\(\w+,(\w+)\)", get_query_plan(spark, name))
    )
    assert pushed_terms >= {
        "MOTORCYCLE",
        "ALCOHOL",
        "SPEED",
        "CAR",
        "INSURANCE",
        "NONE",
    }
    # The variant that keeps ties also joins units on colour and on state.
    assert Counter(sampled_tables) == {
        "charges": 1,
        "persons": 1,
        "units": 1 + 2 * name.endswith("ties"),
    }


def test_scan_applies_predicate_pushdown_and_column_pruning(spark):
    plan = get_query_plan(spark, "makes_by_injury_rank")
    assert "GreaterThan(death_cnt,0)" in plan
    assert (
        "ReadSchema: struct<veh_make_id:string,death_cnt:int,tot_injry_cnt:int>" in plan
    )


def test_question_8_broadcasts_only_the_two_top_n_lookups(spark):
    plan = get_query_plan(spark, "top_speeding_makes")
    assert plan.count("BroadcastExchange") == 2
    assert plan.count("TakeOrderedAndProject") == 3


def test_question_8_scans_units_once(spark):
    tables = read_dataset(spark, data_dir("sf0.01"), "units", "charges", "persons")
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        plan = get_final_plan(standard._aggregate_vehicle_counts(**tables))
    assert len(re.findall("FileScan.*units.parquet", plan)) == 1
    assert "units.parquet" not in get_query_plan(spark, "top_speeding_makes")


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("makes_by_injury_rank", 1),
        ("makes_by_casualty_rank", 1),
        ("top_state_by_gender_ties", 1),
        ("top_alcohol_zips_ties", 2),
        ("ethnicity_shares_by_body_style", 2),
        ("circumstance_itemsets", 1),
        ("contains_pattern", 1),
    ],
)
def test_reused_result_is_computed_once(spark, name, scans):
    assert get_query_plan(spark, name).count("FileScan") == scans


def test_question_8_with_ties_scans_each_table_once_after_materializing_totals(spark):
    scans = re.findall(
        r"FileScan.*sf0.01/(\w+).parquet",
        get_query_plan(spark, "top_speeding_makes_ties"),
    )
    assert sorted(scans) == ["charges", "persons", "units"]


def test_each_table_is_shuffled_once_without_hot_keys(spark):
    assert (
        get_query_plan(spark, "top_offence_states").count(
            "Exchange hashpartitioning(crash_id"
        )
        == 2
    )


def test_cube_expands_after_last_large_shuffle(spark):
    post_expansion_plan = get_query_plan(spark, "casualty_cube").split("Generate")[0]
    assert post_expansion_plan.count("Exchange") == 1


def test_window_group_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_query_plan(spark, "speeding_makes_per_state")
    )


def test_many_to_many_join_does_not_replicate_unmatched_keys(spark):
    left_df = spark.range(0, 2)
    right_df = spark.range(1, 3)
    key_counts = [(0, 1, None), (1, 1, 1), (2, None, 1)]
    key_counts = spark.createDataFrame(
        key_counts, "id long, left_rows long, right_rows long"
    )
    joined_df = skew.many_to_many_join(left_df, right_df, ["id"], key_counts)
    assert "Generate" not in get_final_plan(joined_df)
    assert_rows(joined_df, [(1,)])


def test_charge_counts_do_not_replicate_uncharged_vehicles(spark, tmp_path):
    driver = {"crash_id": 1, "unit_nbr": 1, "prsn_nbr": 1}
    input_dir = store(
        tmp_path,
        charges=[{**driver, "charge": "SPEED"}],
        persons=[{**driver, "drvr_lic_type_id": "FULL"}],
        units=[{"crash_id": 1, "unit_nbr": n, "veh_make_id": "A"} for n in range(50)],
    )
    counts_df = extracts.charges_per_make_and_licence(spark, input_dir)
    assert "Generate" not in get_final_plan(counts_df)
    assert_rows(counts_df, [("A", "FULL", 1)])


def test_charge_counts_leave_no_uncharged_rows_or_stale_shuffle_files_on_disk(
    spark, tmp_path
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
        )
        return {
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        }

    keys = [{"crash_id": 1, "unit_nbr": n} for n in range(50)]
    input_dir = store(
        tmp_path,
        charges=[{**keys[0], "prsn_nbr": 1, "charge": "SPEED"}] * 2,
        persons=[
            {**key, "prsn_nbr": 1, "drvr_lic_type_id": "FULL"} for key in keys * 2
        ],
        units=[{**key, "veh_make_id": "A"} for key in keys * 2],
    )
    initial_files = list_shuffle_files()
    with settings(spark, NO_BROADCAST_CONF):
        counts_df = extracts.charges_per_make_and_licence(spark, input_dir)
    assert (
        spark.read.parquet(*counts_df.inputFiles()).select("crash_id").collect()
        == [(1,)] * 3
    )
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert_rows(counts_df, [("A", "FULL", 1)])


@pytest.mark.parametrize("crashes", [100, 200])
def test_cube_partition_count_scales_with_input_size(spark, crashes):
    units = make_dataframe(
        spark, "units", *({"crash_id": 64 * n, "unit_nbr": 1} for n in range(crashes))
    )
    with settings(spark, {"spark.wreckoner.groupsPerTask": "80"}):
        cube_df = outcomes.casualty_cube(units)
    [num_partitions] = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_final_plan(cube_df)
    )
    assert int(num_partitions) >= 16 * crashes / 80
    assert_rows(
        cube_df, [(level, None, None, None, crashes, crashes, 0) for level in range(8)]
    )


def test_crash_summary_repartitions_inputs_to_limit_groups_per_task(spark):
    vehicles = [{"crash_id": 1, "unit_nbr": n} for n in range(200)]
    persons = [{**vehicle, "prsn_nbr": 1} for vehicle in vehicles]
    with settings(spark, {**NO_BROADCAST_CONF, "spark.wreckoner.groupsPerTask": "10"}):
        summary_df = crash_summary(
            make_dataframe(spark, "units", *vehicles),
            make_dataframe(spark, "persons", *persons),
            make_dataframe(
                spark, "charges", *({**person, "charge": "SPEED"} for person in persons)
            ),
            make_dataframe(
                spark, "damages", {"crash_id": 1}, {"damaged_property": "FENCE"}
            ),
        )
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_final_plan(summary_df)
    )
    assert len(partition_counts) == 3 and min(map(int, partition_counts)) >= 20
    assert_rows(summary_df, [(1, None, 200, 0, 0, 200, 200, False, True, False)])
