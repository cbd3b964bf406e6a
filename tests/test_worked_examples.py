"""Test queries on a three-crash dataset with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import assert_rows, side_by_side, store
from wreckoner import catalog

JAN_1, JAN_2, JAN_3, JAN_9 = (datetime(2023, 1, day, 12) for day in (1, 2, 3, 9))
VIN = "ABCDEFGHJ01234567"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


# Crash 1: a drunk driver kills a rider; the car's record is duplicated and then corrected. Crash 2:
# that car is hit by a speeding van. Crash 3 has no vehicle, and one vehicle has a null crash_id.
TABLES = {
    "units": table(
        "crash_id unit_nbr veh_body_styl_id veh_make_id veh_color_id veh_lic_state_id"
        " death_cnt tot_injry_cnt contrib_factr_1_id veh_dmag_area_1_id vin crash_ts filed_ts",
        (1, 1, "CAR", "A", "RED", "TX", 0, 1, "ALCOHOL", "FRONT", VIN, JAN_1, JAN_2),
        (1, 1, "CAR", "A", "RED", "TX", 0, 1, "ALCOHOL", "FRONT", VIN, JAN_1, JAN_2),
        (1, 1, "CAR", "NA", "blue ", "TX", 0, 2, "ALCOHOL", "DOOR", VIN, JAN_1, JAN_3),
        (
            1,
            2,
            "MOTORCYCLE",
            "B",
            "RED",
            "OK",
            1,
            None,
            "NONE",
            None,
            None,
            JAN_1,
            JAN_2,
        ),
        (2, 1, "CAR", "A", "RED", "TX", 0, 0, "NA", None, VIN, JAN_9, JAN_9),
        (2, 2, "VAN", "B", "RED", "OK", 2, 3, "SPEED", None, None, JAN_9, JAN_9),
        (None, 1, "MOTORCYCLE"),
    ),
    "persons": table(
        "crash_id unit_nbr prsn_nbr prsn_gndr_id prsn_ethnicity_id drvr_lic_state_id"
        " drvr_lic_type_id drvr_zip prsn_injry_sev_id",
        (1, 1, 1, "MALE", "GROUP A", "Texas", "DRIVER LICENSE", "01234", "KILLED"),
        (1, 2, 1, "FEMALE", "GROUP B", "Ohio", "UNLICENSED", "NA", "KILLED"),
        (2, 2, 1, "FEMALE", "UNKNOWN", "Utah", "DRIVER LICENSE", None, "MINOR INJURY"),
        (3, 1, 1, "MALE"),
    ),
    "charges": table(
        "crash_id unit_nbr prsn_nbr charge",
        (1, 1, 1, "DRUNK"),
        (1, 1, 1, "DRUNK"),
        (2, 2, 1, "SPEEDING"),
        (2, 2, 2, "NO BELT"),
    ),
    "damages": table(
        "crash_id damaged_property", (1, "gate, Gate"), (2, "NONE"), (3, "GATE")
    ),
    "endorsements": table(
        "crash_id unit_nbr drvr_lic_endors_id", (1, 2, "TANKER"), (1, 2, "NA")
    ),
    "restrictions": table(
        "crash_id unit_nbr drvr_lic_restric_id", (1, 2, "NONE"), (2, 1, "GLASSES")
    ),
    "unit_amendments": table(
        "amendment_id change_type crash_id unit_nbr filed_ts death_cnt",
        (4, "UPSERT", 2, 2, JAN_9, 0),
        (1, "UPSERT", 2, 2, JAN_2, 5),
        (1, "UPSERT", 2, 2, JAN_2, 5),
        (2, "DELETE", 2, 2, JAN_3),
        (3, "DELETE", 5, 1, JAN_3),
    ),
    "csv_files": table(
        "file_id source_name csv_text",
        (
            1,
            "Units",
            'Id,"No, if any",Style\r\n4,1,MOTORCYCLE,C\r\n  \n5,1,MOTORCYCLE\n6e0,NA',
        ),
    ),
}

# Maps each query name to a filter predicate followed by the expected rows.
EXPECTED_RESULTS = {
    "crash_summary": (
        "true",
        (1, JAN_1, 2, 1, 2, 2, 1, True, False, True),
        (2, JAN_9, 2, 2, 3, 1, 2, False, True, False),
        (3, None, 0, 0, 0, 1, 0, False, False, True),
    ),
    "factor_outcomes": (
        "true",
        ("ALCOHOL", 1, 1, 0, 2, 0.0),
        ("SPEED", 1, 1, 2, 3, 3.0),
    ),
    "unit_history": (
        "true",
        (1, 2, 2, 1, JAN_2, JAN_3, 5, None),
        (4, 2, 2, 2, JAN_9, None, 0, None),
    ),
    "duplicate_profile": (
        "table_name = 'units'",
        ("units", "row", 7, 6, 1),
        ("units", "unit", 7, 5, 2),
        ("units", "unit_damage_areas", 7, 6, 1),
    ),
    "missing_value_profile": (
        "column_name IN ('drvr_zip', 'prsn_ethnicity_id', 'death_cnt')",
        ("persons", "drvr_zip", 4, 2, 1, 0, 2),
        ("persons", "prsn_ethnicity_id", 4, 1, 0, 1, 3),
        ("units", "death_cnt", 7, 1, 0, 0, 3),
    ),
    "label_frequencies": (
        "column_name = 'veh_make_id'",
        ("units", "veh_make_id", "A", 3, 2, 3 / 7, 1),
        ("units", "veh_make_id", "B", 2, 2, 2 / 7, 2),
        ("units", "veh_make_id", "NA", 1, 1, 1 / 7, 3),
        ("units", "veh_make_id", None, 1, 0, 1 / 7, 4),
    ),
    "orphan_keys": (
        "true",
        ("persons", "units", 3, 1, None, 1),
        ("charges", "persons", 2, 2, 2, 1),
        ("damages", "units", 3, None, None, 1),
    ),
    "join_fanout_profile": (
        "true",
        ("damages", "units", 2, 6, 4, 0),
        ("persons", "units", 3, 5, 3, 0),
        ("charges", "units", 2, 8, 6, 1),
        ("charges", "persons", 2, 3, 2, 0),
    ),
    "unit_key_conflicts": (
        "true",
        (
            1,
            1,
            3,
            2,
            "filed_ts tot_injry_cnt veh_color_id veh_dmag_area_1_id veh_make_id".split(),
        ),
    ),
    "casualty_reconciliation": ("true", (1, 1, 0, 2, 1, 0)),
    "licence_conditions": (
        "true",
        (1, 1, [], []),
        (1, 2, ["TANKER"], []),
        (2, 1, [], ["GLASSES"]),
        (2, 2, [], []),
    ),
    "motorcycle_endorsement_gap": ("true", ("not_endorsed", 1, 1, 0, 1.0)),
    "repeat_vehicles": ("true", (VIN, 2, JAN_9, 2, 1, 8)),
    "speeding_makes_per_state": ("true", ("OK", "B", 2, 1, 0.5, 1)),
    "damaged_property_terms": ("true", ("GATE", 2, 2, 1), ("NONE", 1, 1, 0)),
    "crash_report_ties": (
        "true",
        (1, None, None, 2),
        (2, None, None, 1),
        (3, "Ohio", None, 1),
        (3, "Utah", None, 1),
        (5, "CAR", "GROUP A", 1),
        (5, "MOTORCYCLE", "GROUP B", 1),
        (5, "VAN", "UNKNOWN", 1),
        (6, "01234", None, 1),
        (8, "B", None, 1),
    ),
    "vehicle_master": (
        "crash_id = 1 AND unit_nbr = 1",
        (1, 1, "CAR", "A", "BLUE", "TX", 0, 2, "ALCOHOL", None, "DOOR", *[None] * 4)
        + (VIN, None, JAN_1, JAN_3, ["DOOR", "FRONT"]),
    ),
    "fault_ratios": (
        "dimension IN ('make', 'gender')",
        ("make", "A", 1, 1, 1.0),
        ("make", "B", 1, 1, 1.0),
        ("gender", "MALE", 1, 0, None),
        ("gender", "FEMALE", 1, 1, 1.0),
        ("gender", None, 0, 1, 0.0),
    ),
    "csv_file_schemas": (
        "true",
        (1, 1, "Id", 0, 0, "double", "double"),
        (1, 2, "No, if any", 0, 1, "string", "int"),
        (1, 3, "Style", 1, 0, "string", "string"),
    ),
    # One ingested motorcycle is kept and one is deleted. The van's amendment nulls its attributes.
    "crash_report_refresh": (
        "status != 'same'",
        ("vehicles_by_body_style", None, "changed", None, 2, None, 3),
        ("top_speeding_makes", "B", "left", None, 1, None, None),
    ),
}


@pytest.fixture(scope="module")
def comparison(request, spark, tmp_path_factory):
    input_dir = store(tmp_path_factory.mktemp("worked"), **TABLES)

    def check_query(name: str) -> None:
        predicate, *expected = EXPECTED_RESULTS[name]
        assert_rows(
            catalog.get_all_queries()[name](spark, input_dir).filter(predicate),
            expected,
        )

    with side_by_side(request, check_query) as get_result:
        yield get_result


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_results(comparison, name):
    comparison(name=name)


def test_zip_codes_are_sorted_by_crash_count_then_code(spark, tmp_path):
    counts = {"30000": 2, "10000": 1, "50000": 4, "20000": 2, "40000": 3, "00001": 1}
    persons = [
        {"crash_id": n, "drvr_zip": code}
        for code in counts
        for n in range(counts[code])
    ]
    input_dir = store(tmp_path, persons=persons)
    result_df = catalog.get_all_queries()["zips_sorted_by_crashes"](spark, input_dir)
    assert [
        row.zip for row in result_df.collect()
    ] == "50000 40000 20000 30000 00001 10000".split()


def test_question_8_keeps_ties_at_state_colour_and_make_limits(spark, tmp_path):
    # RED ties with BLUE and TX with 98, at four each. This excludes make C (green or from OK), so
    # A and B tie at two vehicles, ahead of D.
    vehicles = ["A RED TX", "A BLUE 98", "B RED 98", "B BLUE TX", "D RED TX"]
    vehicles += [
        "C GREEN TX",
        "C GREEN 98",
        "C GREEN 98",
        "C RED OK",
        "C BLUE OK",
        "C BLUE OK",
    ]
    vehicles += ["NA RED TX"] * 3
    units = [(n, 1, *vehicle.split()) for n, vehicle in enumerate(vehicles)]
    units.append(units[0])
    keys = [(n, 1, 1) for n in range(len(vehicles))]
    licensed_drivers = [(*key, "DRIVER LICENSE") for key in keys]
    input_dir = store(
        tmp_path,
        units=table(
            "crash_id unit_nbr veh_make_id veh_color_id veh_lic_state_id", *units
        ),
        charges=table(
            "crash_id unit_nbr prsn_nbr charge", *((*key, "SPEEDING") for key in keys)
        ),
        persons=table("crash_id unit_nbr prsn_nbr drvr_lic_type_id", *licensed_drivers),
    )
    query = catalog.get_all_queries()["top_speeding_makes_ties"]
    assert_rows(
        query(spark, input_dir, states=1, colours=1, makes=1), [("A", 2), ("B", 2)]
    )
