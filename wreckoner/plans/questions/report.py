"""Combine the eight analyses into one table: ``analysis``, ``item``, ``detail`` and ``measure``.

A report is a single Spark plan, so the analyses run in parallel and each reads only the columns
it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wreckoner.errors import InputError
from wreckoner.operators.combining import union_all
from wreckoner.operators.skew import with_hot_key_metadata
from wreckoner.plans.questions import exploratory, standard
from wreckoner.schema import PERSON_KEY, UNIT_KEY
from wreckoner.session import run_in_parallel
from wreckoner.sources.tables import require_columns

Parameters = Mapping[str | int, Mapping[str, Any]]

REQUIRED_COLUMNS = {
    "units": [
        *UNIT_KEY,
        "veh_body_styl_id",
        "veh_make_id",
        "veh_color_id",
        "veh_lic_state_id",
        "death_cnt",
        "tot_injry_cnt",
        "contrib_factr_1_id",
        "contrib_factr_2_id",
        "veh_dmag_scl_1_id",
        "veh_dmag_scl_2_id",
        "fin_resp_type_id",
    ],
    "persons": [
        *PERSON_KEY,
        "prsn_gndr_id",
        "prsn_ethnicity_id",
        "drvr_lic_state_id",
        "drvr_lic_type_id",
        "drvr_zip",
    ],
    "charges": [*PERSON_KEY, "charge", "citation_nbr"],
    "damages": ["crash_id", "damaged_property"],
    "endorsements": [],
    "restrictions": [],
}
_JOIN_KEYS = {
    "units": [UNIT_KEY],
    "persons": [UNIT_KEY],
    "charges": [UNIT_KEY, PERSON_KEY],
}


@dataclass(frozen=True)
class Section:
    """A report section: an analysis, its input tables and its output column mapping."""

    analysis: Callable[..., DataFrame]
    reads: Sequence[str]
    measure: str
    item: str | None = None
    detail: str | None = None


STANDARD_SECTIONS = {
    "crashes_by_gender": Section(
        standard.crashes_by_gender, ["persons"], "crash_count"
    ),
    "vehicles_by_body_style": Section(
        standard.vehicles_by_body_style, ["units"], "vehicle_count"
    ),
    "top_state_by_gender": Section(
        standard.top_state_by_gender, ["persons"], "crash_count", "state"
    ),
    "makes_by_injury_rank": Section(
        standard.makes_by_injury_rank, ["units"], "injury_count", "make"
    ),
    "ethnicity_by_body_style": Section(
        standard.ethnicity_by_body_style,
        ["units", "persons"],
        "person_count",
        "body_style",
        "ethnicity",
    ),
    "top_alcohol_zips": Section(
        standard.top_alcohol_zips, ["units", "persons"], "crash_count", "zip"
    ),
    "insured_no_property_damage": Section(
        standard.insured_no_property_damage, ["units", "damages"], "crash_count"
    ),
    "top_speeding_makes": Section(
        standard.top_speeding_makes,
        ["units", "charges", "persons"],
        "vehicle_count",
        "make",
    ),
}

EXPLORATORY_SECTIONS = {
    1: Section(exploratory.crashes_by_gender, ["persons"], "crash_count"),
    2: Section(exploratory.vehicles_by_body_style, ["units"], "vehicle_count"),
    3: Section(
        exploratory.top_state_by_gender_ties, ["persons"], "crash_count", "state"
    ),
    4: Section(exploratory.makes_by_injury_position, ["units"], "injury_count", "make"),
    5: Section(
        exploratory.ethnicity_by_body_style_all,
        ["units", "persons"],
        "person_count",
        "body_style",
        "ethnicity",
    ),
    6: Section(
        exploratory.top_alcohol_zips_ties, ["units", "persons"], "crash_count", "zip"
    ),
    7: Section(
        exploratory.insured_no_property_damage_pairs,
        ["units", "damages"],
        "pair_count",
        "crash_id",
    ),
    8: Section(
        exploratory.top_speeding_makes_ties,
        ["units", "charges", "persons"],
        "vehicle_count",
        "make",
    ),
}


def validate_parameters(
    sections: Mapping[str | int, Section], parameters: Parameters | None
) -> None:
    """Raise ``InputError`` if ``parameters`` refers to an unknown analysis or argument."""
    for label, arguments in (parameters or {}).items():
        if label not in sections:
            raise InputError(f"the report has no analysis {label}")
        section = sections[label]
        allowed_params = list(signature(section.analysis).parameters)[
            len(section.reads) :
        ]
        if not isinstance(arguments, Mapping) or not arguments.keys() <= set(
            allowed_params
        ):
            raise InputError(
                f"analysis {label} takes {', '.join(allowed_params)}, not {arguments}"
            )


def build_report(
    tables: Mapping[str, DataFrame],
    sections: Mapping[str | int, Section] = STANDARD_SECTIONS,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Build every section from the six tables and union the results.

    ``parameters`` maps a section label to the keyword arguments for its analysis, for example
    ``{"top_alcohol_zips": {"n": 10}}`` or, in the exploratory report, ``{6: {"n": 10}}``.
    """
    parameters = parameters or {}
    validate_parameters(sections, parameters)
    require_columns(tables, REQUIRED_COLUMNS)
    spark = tables["units"].sparkSession

    def annotate_hot_keys(name: str) -> tuple[str, DataFrame]:
        return name, with_hot_key_metadata(tables[name], *_JOIN_KEYS[name])

    tables = {**tables, **dict(run_in_parallel(spark, annotate_hot_keys, _JOIN_KEYS))}

    def build_section(label: str | int) -> DataFrame:
        section = sections[label]
        inputs = [tables[name] for name in section.reads]
        return section.analysis(*inputs, **parameters.get(label, {})).select(
            lit(label).alias("analysis"),
            expr(f"CAST({section.item or 'NULL'} AS string) AS item"),
            expr(f"CAST({section.detail or 'NULL'} AS string) AS detail"),
            expr(f"{section.measure} AS measure"),
        )

    return union_all(run_in_parallel(spark, build_section, sections))
