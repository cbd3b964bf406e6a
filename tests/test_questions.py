"""Test the eight questions on small inputs with hand-calculated expected results."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_rows,
    data_dir,
    make_dataframe,
    collect_sorted_rows,
    store,
)
from wreckoner.errors import InputError
from wreckoner.plans.questions import as_worded, exploratory, queries, report, standard
from wreckoner.sources.tables import read_dataset, read_table

INSURED_CAR = {
    "veh_body_styl_id": "CAR, 4-DOOR",
    "fin_resp_type_id": "LIABILITY INSURANCE",
}


def vehicle(crash: int | None, unit: int | None = 1, **columns) -> dict:
    return {"crash_id": crash, "unit_nbr": unit, **columns}


def person(crash: int | None, unit: int = 1, **columns) -> dict:
    return vehicle(crash, unit, prsn_nbr=1, **columns)


def note(crash: int | None, text: str) -> dict:
    return {"crash_id": crash, "damaged_property": text}


def test_gender_queries_count_distinct_crashes_and_are_case_sensitive(spark):
    genders = [(1, "MALE"), (1, "MALE"), (2, "male"), (None, "MALE")]
    persons = make_dataframe(
        spark, "persons", *(person(n, prsn_gndr_id=gender) for n, gender in genders)
    )
    assert_rows(standard.crashes_by_gender(persons), [(1,)])
    assert_rows(standard.crashes_by_gender(persons, "FEMALE"), [(0,)])
    assert_rows(standard.top_state_by_gender(persons), [])


def test_vehicles_by_body_style_deduplicates_before_counting(spark):
    colours = [(1, "RED"), (1, "RED"), (1, "NA"), (1, "N/A"), (None, "RED")]
    rows = (
        vehicle(n, veh_body_styl_id="MOTORCYCLE", veh_color_id=c) for n, c in colours
    )
    units = make_dataframe(spark, "units", *rows)
    assert_rows(standard.vehicles_by_body_style(units), [(4,)])
    assert_rows(exploratory.vehicles_by_body_style(units), [(2,)])


def test_top_state_variants_break_ties_alphabetically_or_keep_ties(spark):
    states = enumerate(["B", "A", "NA", None])
    rows = (
        person(n, prsn_gndr_id="FEMALE", drvr_lic_state_id=state) for n, state in states
    )
    persons = make_dataframe(spark, "persons", *rows)
    assert_rows(standard.top_state_by_gender(persons), [("A", 1)])
    assert_rows(exploratory.top_state_by_gender_ties(persons), [("A", 1), ("B", 1)])


def test_injuries_per_make_across_query_variants(spark):
    fatal = vehicle(1, veh_make_id="A", death_cnt=1, tot_injry_cnt=2)
    non_fatal = vehicle(2, veh_make_id="A", death_cnt=0, tot_injry_cnt=9)
    null_injuries = vehicle(3, veh_make_id="B", death_cnt=1)
    units = make_dataframe(spark, "units", fatal, fatal, non_fatal, null_injuries)
    assert_rows(
        standard.makes_by_injury_rank(units, 1, 2), [("A", 4, 1), ("B", None, 2)]
    )
    assert_rows(
        exploratory.makes_by_injury_position(units, 1, 2), [("A", 4, 1), ("B", 0, 2)]
    )
    assert_rows(as_worded.makes_by_casualty_rank(units, 1, 1), [("A", 1, 11, 12, 1)])


def test_ethnicity_by_body_style_deduplicates_vehicles_but_not_persons(spark):
    units = make_dataframe(spark, "units", *[vehicle(1, veh_body_styl_id="VAN")] * 2)
    persons = make_dataframe(
        spark, "persons", *[person(1, prsn_ethnicity_id="GROUP A")] * 2
    )
    assert_rows(
        standard.ethnicity_by_body_style(units, persons), [("VAN", "GROUP A", 2)]
    )
    assert_rows(standard.ethnicity_by_body_style(units, persons, position=2), [])


def test_top_alcohol_zips_only_includes_vehicles_with_alcohol_factor(spark):
    units = make_dataframe(
        spark, "units", vehicle(1, contrib_factr_2_id="SMELL OF ALCOHOL"), vehicle(1, 2)
    )
    persons = make_dataframe(
        spark, "persons", person(1, drvr_zip="01234"), person(1, 2, drvr_zip="99999")
    )
    assert_rows(standard.top_alcohol_zips(units, persons), [("01234", 1)])


def test_heavy_damage_filter_across_query_variants(spark):
    scales = [
        "DAMAGED 4",
        "DAMAGED 5",
        "NO DAMAGE",
        "NA",
        "INVALID VALUE",
        "DAMAGED 10",
    ]
    rows = (
        vehicle(n, veh_dmag_scl_1_id=scale, **INSURED_CAR)
        for n, scale in enumerate(scales)
    )
    units = make_dataframe(spark, "units", *rows)
    damages = make_dataframe(spark, "damages", *(note(n, "NONE") for n in range(6)))
    assert_rows(standard.insured_no_property_damage(units, damages), [(2,)])
    assert_rows(
        exploratory.insured_no_property_damage_rows(units, damages), [(1,), (2,), (4,)]
    )
    assert_rows(
        as_worded.heavy_damage_no_property_loss(units, damages), [(1, 5), (5, 10)]
    )


def test_explicit_no_damage_note_differs_from_absence_of_damage(spark):
    rows = (
        vehicle(n, veh_dmag_scl_2_id="DAMAGED 6", **INSURED_CAR) for n in (1, 2, None)
    )
    units = make_dataframe(spark, "units", *rows)
    damages = make_dataframe(
        spark, "damages", note(2, "NONE"), note(2, "FENCE"), note(None, "NONE")
    )
    assert_rows(standard.insured_no_property_damage(units, damages), [(1,)])
    assert_rows(
        exploratory.insured_no_property_damage_rows(units, damages), [(2,), (None,)]
    )
    assert_rows(as_worded.heavy_damage_no_property_loss(units, damages), [(1, 6)])


def test_top_offence_states_excludes_only_numeric_codes(spark):
    states = list(enumerate(["TX", "98", "NA", None, " -1 "]))
    units = make_dataframe(
        spark, "units", *(vehicle(n, veh_lic_state_id=state) for n, state in states)
    )
    charge_rows = (
        person(n, citation_nbr=None if state == "TX" else "C") for n, state in states
    )
    result_df = standard.top_offence_states(
        units, make_dataframe(spark, "charges", *charge_rows)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("NA", 1),
        (None, 1),
        ("TX", 0),
    ]


def test_null_state_counts_toward_top_n_but_matches_no_vehicle(spark):
    states = list(enumerate([None, None, "TX"]))
    rows = (
        vehicle(n, veh_lic_state_id=s, veh_color_id="RED", veh_make_id="A")
        for n, s in states
    )
    tables = (
        make_dataframe(spark, "units", *rows),
        make_dataframe(
            spark,
            "charges",
            *(person(n, charge="SPEED", citation_nbr="C") for n, _ in states),
        ),
        make_dataframe(
            spark,
            "persons",
            *(person(n, drvr_lic_type_id="DRIVER LICENSE") for n, _ in states),
        ),
    )
    assert_rows(standard.top_speeding_makes(*tables, states=1), [])
    assert_rows(standard.top_speeding_makes(*tables, states=2), [("A", 1)])


def test_duplicating_input_affects_only_the_two_duplicate_sensitive_analyses(spark):
    tables = read_dataset(spark, data_dir("sf0.001"))
    duplicated_tables = {
        name: df.union(df).repartition(3) for name, df in tables.items()
    }
    duplicate_sensitive = ("makes_by_injury_rank", "ethnicity_by_body_style")
    expected = [
        (
            analysis,
            item,
            detail,
            measure and measure * (2 if analysis in duplicate_sensitive else 1),
        )
        for analysis, item, detail, measure in collect_sorted_rows(
            report.build_report(tables)
        )
    ]
    assert_rows(report.build_report(duplicated_tables), expected)


def test_rerun_with_different_parameters_overwrites_report(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path)
    initial_df = queries.crash_report(spark, input_dir, output=output_dir)
    queries.crash_report(
        spark, input_dir, output=output_dir, parameters={"top_alcohol_zips": {"n": 2}}
    )
    stored_df = read_table(spark, output_dir, "crash_report")
    assert stored_df.filter("analysis = 'top_alcohol_zips'").count() == 2
    assert stored_df.count() == initial_df.count() - 3


def test_report_errors_identify_missing_inputs_and_unknown_parameters(spark, tmp_path):
    input_dir = store(tmp_path / "data")
    tables = read_dataset(spark, input_dir)
    with pytest.raises(InputError, match="column units.death_cnt"):
        report.build_report({**tables, "units": tables["units"].drop("death_cnt")})
    with pytest.raises(InputError, match="no analysis top_zips"):
        report.build_report(tables, parameters={"top_zips": {}})
    with pytest.raises(InputError, match="takes n, not"):
        report.build_report(tables, parameters={"top_alcohol_zips": {"limit": 3}})
    for name in ("charges", "restrictions"):
        (tmp_path / "data" / f"{name}.parquet").unlink()
    with pytest.raises(InputError, match="table charges, table restrictions"):
        queries.crash_report(spark, input_dir)
