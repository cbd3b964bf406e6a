"""Schemas and keys of the six crash report tables.

Keys are not enforced: every column is nullable, and rows and keys may be duplicated. There is no
crash table; crashes are identified by ``crash_id``. String columns ending in ``_id`` hold labels,
not foreign keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

CRASH_KEY = ["crash_id"]
UNIT_KEY = ["crash_id", "unit_nbr"]
PERSON_KEY = ["crash_id", "unit_nbr", "prsn_nbr"]


@dataclass(frozen=True)
class Table:
    """A table's storage name, its source name in manifests and deliveries, and its column types."""

    name: str
    source_name: str
    columns: Mapping[str, str]


UNITS = Table(
    "units",
    "Units",
    {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "veh_body_styl_id": "string",
        "veh_make_id": "string",
        "veh_color_id": "string",
        "veh_lic_state_id": "string",
        "death_cnt": "int",
        "tot_injry_cnt": "int",
        "contrib_factr_1_id": "string",
        "contrib_factr_2_id": "string",
        "veh_dmag_area_1_id": "string",
        "veh_dmag_scl_1_id": "string",
        "veh_dmag_area_2_id": "string",
        "veh_dmag_scl_2_id": "string",
        "fin_resp_type_id": "string",
        "vin": "string",
        "veh_mod_year": "int",
        "crash_ts": "timestamp_ntz",
        "filed_ts": "timestamp_ntz",
    },
)

PERSONS = Table(
    "persons",
    "Primary_Person",
    {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_nbr": "int",
        "prsn_gndr_id": "string",
        "prsn_ethnicity_id": "string",
        "drvr_lic_state_id": "string",
        "drvr_lic_type_id": "string",
        "drvr_zip": "string",
        "prsn_age": "int",
        "prsn_injry_sev_id": "string",
    },
)

CHARGES = Table(
    "charges",
    "Charges",
    {
        "crash_id": "bigint",
        "unit_nbr": "int",
        "prsn_nbr": "int",
        "charge": "string",
        "citation_nbr": "string",
    },
)

DAMAGES = Table(
    "damages", "Damages", {"crash_id": "bigint", "damaged_property": "string"}
)

ENDORSEMENTS = Table(
    "endorsements",
    "Endorse",
    {"crash_id": "bigint", "unit_nbr": "int", "drvr_lic_endors_id": "string"},
)

RESTRICTIONS = Table(
    "restrictions",
    "Restrict",
    {"crash_id": "bigint", "unit_nbr": "int", "drvr_lic_restric_id": "string"},
)

TABLES = (UNITS, PERSONS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)

# Schemas of the two feeds stored alongside the report tables.
AMENDMENT_COLUMNS = {"amendment_id": "bigint", "change_type": "string", **UNITS.columns}
DELIVERY_COLUMNS = {"file_id": "bigint", "source_name": "string", "csv_text": "string"}
