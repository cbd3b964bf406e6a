"""A small synthetic test dataset covering the data quality problems found in real reports.

The data is skewed: one crash id, one vehicle key and one VIN each account for a third of the rows.
It includes null and duplicate keys, labels that differ only in case or whitespace, negative and
huge counts, timestamps at DST transitions or with fractional seconds, and malformed CSV lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from random import Random

from wreckoner.schema import TABLES, Table

HOT_CRASH_ID = 9_999_999_999
HOT_VEHICLE_KEY = (7, 1)
HOT_VIN = "HOT00000000000001"

_MISSING_VALUES = [None, None, "NA", "NA", "", "N/A", "None", "nan", "UNKNOWN"]
_BODY_STYLES = [
    *["CAR, 4-DOOR", "CAR, 2-DOOR", "MOTORCYCLE"] * 3,
    *[
        "CARGO VAN",
        "PATROL MOTORCYCLE",
        "PICKUP",
        "NOT REPORTED",
        "OTHER  (EXPLAIN IN NARRATIVE)",
    ],
]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
_MAKES = [
    *(f"MAKE {letter}" for letter in "ABCDEFGHIJKLMNOP"),
    "ŠKOLA",
    "\uff21UTO",
    "🚗",
]
_STATES = [
    *["XH"] * 20,
    *(first + second for first in "QZJ" for second in "ABCDEFGHIJ"),
    *["98", "07", "-1", " +5 ", "98.5", "2147483648", "-"],
]
_FACTORS = [
    "ALCOHOL IMPAIRMENT",
    "SMELL OF ALCOHOL",
    "SPEED ABOVE LIMIT",
    "DROWSY",
    "NONE",
    "NONE",
]
_DAMAGE_SCALES = [
    *(
        f"DAMAGED {level}"
        for level in ("1 SLIGHT", 2, 3, 4, 5, 6, "7 WRECKED", 10, 123)
    ),
    *["NO DAMAGE", "INVALID VALUE"],
]
_INSURANCE_TYPES = [
    "LIABILITY INSURANCE",
    "INSURANCE CARD SHOWN",
    "NO INSURANCE",
    "BOND",
]
_LICENCES = [
    "DRIVER LICENSE",
    "DRIVER LICENSE",
    "COMMERCIAL DRIVER LIC.",
    "EXPIRED DRIVER LICENSE",
]
_RESTRICTIONS = ["DAYLIGHT ONLY", "BREATH LOCK", "ÉTÉ", "NONE"]
_ZIPS = [
    *(f"0{code}" for code in range(1230, 1242)),
    "01234-5678",
    "01234-56",
    "1234",
    "١٢٣٤٥",
]
_CHARGES = [
    *["SPEEDING", "SPEEDING", "UNSAFE SPEED", "DID NOT GIVE WAY", "DROVE WHILE DRUNK"]
    * 3,
    *[
        "SPEDING",
        "SPEDIN",
        "SPEDIG",
        "SPEEDINGG",
        " SPEEDING  45 IN A 30 ZONE",
        "EXCESS SPD",
    ],
    *[
        "SPEEDING 101 IN A 55 ZONE",
        "SPEEDING # IN A # ZONE",
        'IGNORED "STOP" SIGN, TWICE',
    ],
    *[
        "NO CEDIÓ EL PASO",
        "NO CEDIO\u0301 EL PASO",
        "no cedió el paso",
        "straße",
        "C:\\ROAD\\",
    ],
    *["A", "B", "AB", "BA", " ", "🚗 SPEED", "🚙 SPEED", "THEY DID NOT GIVE WAY"],
    *("LONG STORY " * 300 + suffix for suffix in ("SPEED", "SPEEDS", "TOO FAST")),
]
_DAMAGE_NOTES = [
    *["NONE", "NONE", "NONE SEEN", "FENCE", "fence, Fence & GATE"],
    *["CAFÉ façade", "壁 2 POLES", "TREE " * 900 + "HEDGE"],
]
_DESCRIPTIVE_COLUMNS = {
    "units": ["veh_make_id", "veh_color_id", "veh_lic_state_id"],
    "persons": ["drvr_lic_type_id", "drvr_zip"],
}
_BAD_FIELDS = [
    *[
        "NA",
        "2+",
        " 7",
        "7 ",
        "+7",
        "-0",
        "007",
        "1.0",
        "1e3",
        "2147483648",
        "9223372036854775808",
    ],
    *[
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01",
        "٧",
    ],
    *[
        "2023-1-1 1:00:00",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00.5",
        "2023-03-12 02:30:00",
    ],
]


class _EdgeCaseGenerator(Random):
    def label(self, values: Sequence[str]) -> str | None:
        value = self.choice(values)
        variants = [value, value.lower(), value + " ", self.choice(_MISSING_VALUES)]
        return self.choices(variants, [40, 1, 1, 6])[0]

    def or_null(self, value: object, null_rate: float = 0.04) -> object:
        return None if self.random() < null_rate else value

    def unit_key(self) -> dict:
        crash_id, unit_nbr = self.choice(
            [
                (HOT_CRASH_ID, self.randint(1, 60)),
                HOT_VEHICLE_KEY,
                (self.randint(-20, 120), self.randint(1, 2)),
            ]
        )
        return {"crash_id": self.or_null(crash_id), "unit_nbr": self.or_null(unit_nbr)}

    def person_key(self) -> dict:
        return {**self.unit_key(), "prsn_nbr": self.or_null(self.choice([1, 1, 1, 2]))}

    def time(self) -> datetime:
        # Daylight saving time starts on the first date and ends on the second.
        day = self.choice(
            [datetime(2023, 3, 12), datetime(2023, 11, 5), datetime(1970, 1, 1)]
        )
        return day + timedelta(
            days=self.choice([0, 0, 0, 1, 6, 7, 28, 29]),
            minutes=15 * self.randint(-4, 14),
            microseconds=self.choice([0, 0, 0, 1, 999_999, 1_500_000]),
        )

    def unit(self) -> dict:
        crash_ts = self.time()
        vins = [
            HOT_VIN,
            f"VIN{self.randint(0, 400):014d}",
            f"VIN{self.randint(0, 400):014d}",
        ]
        return {
            **self.unit_key(),
            "veh_body_styl_id": self.label(_BODY_STYLES),
            "veh_make_id": self.label(_MAKES),
            "veh_color_id": self.label(["99", *(f"COLOUR {n}" for n in range(12))]),
            "veh_lic_state_id": self.label(_STATES),
            "death_cnt": self.choice([0, 0, 0, 0, 1, 1, 2, None, -1]),
            "tot_injry_cnt": self.choices(
                [0, 1, 2, None, -1, 2**31 - 1], [40, 15, 5, 9, 1, 1]
            )[0],
            "contrib_factr_1_id": self.label(_FACTORS),
            "contrib_factr_2_id": self.or_null(self.label(_FACTORS), 0.5),
            "veh_dmag_area_1_id": self.label(["NOSE", "TAIL"]),
            "veh_dmag_scl_1_id": self.label(_DAMAGE_SCALES),
            "veh_dmag_area_2_id": self.label(["ROOF", "NA"]),
            "veh_dmag_scl_2_id": self.or_null(self.label(_DAMAGE_SCALES), 0.5),
            "fin_resp_type_id": self.label(_INSURANCE_TYPES),
            "vin": self.label(vins),
            "veh_mod_year": self.choice([2004, 2005, 2015, 2016, 9999, None]),
            "crash_ts": self.or_null(crash_ts),
            "filed_ts": self.or_null(
                crash_ts
                + timedelta(
                    days=self.choice([0, 2, 30, 31]), seconds=self.uniform(-9, 9)
                )
            ),
        }

    def person(self) -> dict:
        return {
            **self.person_key(),
            "prsn_gndr_id": self.label(["MALE", "FEMALE"]),
            "prsn_ethnicity_id": self.label(["GROUP A", "GROUP B", "GROUP C"]),
            "drvr_lic_state_id": self.label(["Avalon", "Brigadoon", "NA"]),
            "drvr_lic_type_id": self.label(_LICENCES),
            "drvr_zip": self.label(_ZIPS),
            "prsn_age": self.choice([17, 40, 999, None]),
            "prsn_injry_sev_id": self.label(
                ["UNHURT", "MINOR INJURY", "SERIOUS INJURY", "KILLED"]
            ),
        }

    def charge(self) -> dict:
        citation = self.label([f"C{self.randint(0, 30)}", "PENDING"])
        return {
            **self.person_key(),
            "charge": self.label(_CHARGES),
            "citation_nbr": citation,
        }

    def damage(self) -> dict:
        return {
            "crash_id": self.unit_key()["crash_id"],
            "damaged_property": self.label(_DAMAGE_NOTES),
        }

    def endorsement(self) -> dict:
        return {
            **self.unit_key(),
            "drvr_lic_endors_id": self.label(["MOTORCYCLE", "BUS", "NONE"]),
        }

    def restriction(self) -> dict:
        return {**self.unit_key(), "drvr_lic_restric_id": self.label(_RESTRICTIONS)}

    def amendment(self, amendment_id: int) -> dict:
        change_type = self.choice(["UPSERT", "UPSERT", "UPSERT", "DELETE", "delete"])
        row = self.unit_key() if change_type == "DELETE" else self.unit()
        return {
            **row,
            "amendment_id": amendment_id,
            "change_type": change_type,
            "filed_ts": self.time(),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 10)
        )
        self.shuffle(rows)
        return rows

    def csv_line(self, row: dict) -> str:
        fields = [
            (
                value.strftime("%Y-%m-%d %H:%M:%S")
                if isinstance(value, datetime)
                else value
            )
            for value in row.values()
        ]
        corruption_roll = self.random()
        if corruption_roll < 0.3:
            fields[self.choice([0, 1, -1, -2])] = self.choice(_BAD_FIELDS)
        elif corruption_roll < 0.35:
            fields.pop()
        elif corruption_roll < 0.4:
            fields.append(self.choice([None, "SEE, NOTES"]))
        elif corruption_roll < 0.45:
            return self.choice(["", "   ", "#1,2", ",".join(row).upper()])

        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            should_quote = "," in text or '"' in text or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        return ",".join(map(format_field, fields))

    def csv_file(self, table: Table, rows: list[dict]) -> str:
        line_ending = self.choice(["\n", "\r\n"])
        lines = [",".join(table.columns).upper(), *map(self.csv_line, rows)]
        return line_ending.join(lines) + self.choice([line_ending, ""])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    table_specs: dict[str, tuple[Callable[[], dict], int]] = {
        "units": (generator.unit, 900),
        "persons": (generator.person, 800),
        "charges": (generator.charge, 600),
        "damages": (generator.damage, 240),
        "endorsements": (generator.endorsement, 300),
        "restrictions": (generator.restriction, 300),
    }
    tables = {
        name: generator.with_copies([make_row() for _ in range(num_rows)])
        for name, (make_row, num_rows) in table_specs.items()
    }

    # Limit the hot vehicle key's distinct attribute values, or joins would produce millions of rows.
    for name, columns in _DESCRIPTIVE_COLUMNS.items():
        hot_rows = [
            row
            for row in tables[name]
            if (row["crash_id"], row["unit_nbr"]) == HOT_VEHICLE_KEY
        ]
        for row in hot_rows[6:]:
            template_row = generator.choice(hot_rows[:6])
            row.update({column: template_row[column] for column in columns})

    files = [("Weather", "CRASH_ID,SKY\n1,GREY\n")]
    for table in TABLES:
        make_row, existing_rows = table_specs[table.name][0], tables[table.name]
        for size in (0, 40, 120):
            rows = [make_row() for _ in range(size)] + generator.choices(
                existing_rows, k=size // 4
            )
            files.append((table.source_name, generator.csv_file(table, rows)))
        files.append(files[-2])
    tables["csv_files"] = [
        {"file_id": file_id, "source_name": source, "csv_text": text}
        for file_id, (source, text) in enumerate(files)
    ]

    tables["unit_amendments"] = generator.with_copies(
        [generator.amendment(n) for n in range(300)]
    )
    # Add rows that are duplicates only after null normalization, and values with a trailing newline.
    tables["units"] += [
        {**row, "vin": vin} for row in tables["units"][:60] for vin in ("", "NA")
    ]
    tables["units"] += [{**generator.unit(), "vin": HOT_VIN + "\n"} for _ in range(5)]
    tables["persons"] += [
        {**generator.person(), "drvr_zip": "01234\n"} for _ in range(5)
    ]
    return tables
