"""Test offence classification against clerk-assigned labels on charge texts unseen in training."""

from __future__ import annotations

from random import Random
from string import ascii_uppercase

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    data_dir,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    store,
)
from wreckoner.plans.text import offences, queries

# Synthetic charge texts; the typos are intentional.
EXPECTED_OFFENCE_TYPES = {
    "NO INSURANCE AND SPEEDING": ["insurance", "speeding"],
    "Left the scene, too fast": ["leaving_scene", "speeding"],
    "SPEEDNIG / NO LICENSE CARIED; DROVE WHILE DRUNK": [
        "alcohol",
        "licence",
        "speeding",
    ],
    "WITNESS SAID " * 2_000 + "DROVE WHILE DRUNK": ["alcohol"],
    "BROKEN SPEEDOMETER": ["equipment"],
    "JUGGLING": [],
    "N/A": [],
    " - ": [],
}
STOCK_PHRASES = {
    "SPEEDING": "speeding",
    "TOO FAST FOR THE WEATHER": "speeding",
    "OVER POSTED LIMIT": "speeding",
    "EXCESS SPD": "speeding",
    "BROKEN SPEEDOMETER": "equipment",
    "BREATH ALCOHOL OVER LIMIT": "alcohol",
    "DROVE WHILE DRUNK": "alcohol",
    "DROVE WHILE BANNED": "licence",
    "DID NOT GIVE WAY": "right_of_way",
    "NO CEDIÓ EL PASO": "right_of_way",
    'IGNORED "STOP" SIGN': "right_of_way",
    "COVER LAPSED": "insurance",
    "BELT NOT WORN": "equipment",
}
SUFFIXES = ["", " AT 12 MILL RD", " AT 7 CHURCH LANE", " (RULE 3.14)"]


def generate_misspelt_phrases() -> dict[str, str]:
    rng, misspelt = Random(7), {}
    for phrase, label in STOCK_PHRASES.items():
        for index in range(len(phrase)):
            typo = rng.choice(["", rng.choice(ascii_uppercase), "X" + phrase[index]])
            misspelt[
                phrase[:index] + typo + phrase[index + 1 :] + rng.choice(SUFFIXES)
            ] = label
    return misspelt


def get_coded_types_by_charge(scale: str) -> dict[str, list[str]]:
    rows = (
        pq.read_table(f"{data_dir(scale)}/charge_labels.parquet")
        .drop_null()
        .to_pylist()
    )
    return {row["charge"]: row["coded_types"] for row in rows}


@pytest.fixture(scope="module")
def unseen() -> dict[str, list[str]]:
    seen = get_coded_types_by_charge("sf0.01")
    return {
        text: types
        for text, types in get_coded_types_by_charge("sf0.1").items()
        if text not in seen
    }


@pytest.fixture(scope="module")
def typed(spark, unseen) -> dict[str, list[str]]:
    texts = [
        *unseen,
        *EXPECTED_OFFENCE_TYPES,
        *STOCK_PHRASES,
        *generate_misspelt_phrases(),
        None,
    ]
    charges = make_dataframe(spark, "charges", *({"charge": text} for text in texts))
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/charge_labels.parquet")
    predictions = offences.charge_offence_types(charges, labels)
    return dict(collect_sorted_rows(predictions.select("charge", "offence_types")))


@pytest.mark.parametrize("offence", offences.GLOSSARY)
def test_precision_and_recall_on_unseen_charges(typed, unseen, offence):
    predicted = {text for text in unseen if offence in typed[text]}
    labelled = {text for text in unseen if offence in unseen[text]}
    threshold = 0.95 if offence == "speeding" else 0.88
    assert len(predicted & labelled) / len(predicted) >= threshold
    assert len(predicted & labelled) / len(labelled) >= threshold


def test_classification_is_robust_to_typos(typed):
    assert all(typed[phrase] == [label] for phrase, label in STOCK_PHRASES.items())
    errors = [
        text
        for text, label in generate_misspelt_phrases().items()
        if typed[text] != [label]
    ]
    assert len(errors) <= 0.03 * len(generate_misspelt_phrases())


def test_detects_all_offences_regardless_of_position_in_text(typed):
    assert {
        text: typed[text] for text in EXPECTED_OFFENCE_TYPES
    } == EXPECTED_OFFENCE_TYPES


def test_returns_one_row_per_distinct_charge(
    spark, as_if_large, awkward_dir, empty_dir
):
    sql = """SELECT charge, count(*), charge LIKE '%SPEED%' FROM charges
             WHERE charge IS NOT NULL GROUP BY charge"""
    for folder in (awkward_dir, empty_dir):
        result = queries.charge_offence_types(spark, folder).filter(
            "offence_types IS NOT NULL"
        )
        actual = result.select("charge", "row_count", "mentions_speed")
        assert_rows(actual, collect_sorted_rows(run_sql(folder, sql)))


def test_classifier_finds_more_speeding_charges_than_keyword_search(spark):
    charges = queries.charge_offence_types(spark, data_dir("sf0.01")).collect()
    classified_count = sum(
        row.row_count for row in charges if "speeding" in row.offence_types
    )
    assert classified_count > 1.1 * sum(
        row.row_count for row in charges if row.mentions_speed
    )


def test_speeding_counts_use_classified_offence_types(spark, as_if_large, tmp_path):
    cases = [
        (1, "A", "DRIVER LICENSE", ["SPEEDING", "SPEEDING", "EXCESS SPD"]),
        (2, "A", "DRIVER LICENSE", ["too fast"] * 30),
        (3, "A", "DRIVER LICENSE", ["BROKEN SPEEDOMETER", None]),
        (4, "A", "UNLICENSED", ["SPEEDING"]),
        (5, None, "COMMERCIAL DRIVER LIC.", ["NO INSURANCE AND SPEEDING"]),
        (6, "B", "DRIVER LICENSE", ["COVER LAPSED"]),
        (None, "B", "DRIVER LICENSE", ["SPEEDING"]),
    ]
    tables = {"units": [], "persons": [], "charges": []}
    for crash_id, make, licence, charge_texts in cases:
        key = {"crash_id": crash_id, "unit_nbr": 1}
        tables["units"] += [{**key, "veh_make_id": make}] * 2
        tables["persons"] += [{**key, "prsn_nbr": 1, "drvr_lic_type_id": licence}] * 2
        tables["charges"] += [
            {**key, "prsn_nbr": 1, "charge": text} for text in charge_texts
        ]
    result = queries.speeding_makes_by_meaning(spark, store(tmp_path, **tables))
    assert_rows(result, [("A", 2, 1, 1), (None, 1, 0, 0)])
