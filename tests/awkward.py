"""Generate a small set of extracts with many edge-case values.

All names, addresses and malformed CSV lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from starloom.sources.extracts import (
    EXTRACTED_AT,
    LOOKUP_COLUMNS,
    SCHEMAS,
    get_business_key,
)
from tests.support import write_extracts

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

TIMESTAMPS = [
    datetime(2022, 1, 3),
    datetime(2023, 1, 15, 23, 59, 59),
    datetime(2023, 1, 15, 2),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 1),
    datetime(2024, 4, 30),
]

KEY_COUNTS = {
    "order_details": 400,
    "order_header": 60,
    "returned_item": 150,
    "product": 16,
    "sales_staff": 20,
    "retailer": 12,
    "retailer_contact": 50,
}
CODE_RANGES = {
    get_business_key(table): count for table, count in KEY_COUNTS.items()
} | {
    "manager_code": 20,
    "retailer_site_code": 40,
}

EDGE_CASE_CODES = [0, -1, 2**32 + 1, LONG_MAX]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    " N/A ",
    "none",
    "O'Hara",
    "caf\u00e9",
    "cafe\u0301",
    "AB ",
    "a\nb",
    "\tNA",
]
EDGE_CASE_TEXTS += ["\U0001f3d5" * 80, "x" * 30, "x" * 31, "x" * 41, "x" * 61, "x" * 81]
EDGE_CASE_DATES = [
    "2023-02-30",
    "0000-01-01",
    "1-2-2023",
    "31-04-2024",
    "29-2-2024",
    "1-1-0000",
    " 2023-01-01",
]
EDGE_CASE_DATES += [
    "2023-01-01\n",
    "2023-1-1",
    "1582-10-10",
    "9999-12-31",
    "",
    "to be agreed with the buyer next week",
]

# (typical values, edge-case values) for each kind of column.
VALUES = {
    "date": (
        [
            "2023-01-15",
            "2023-02-01",
            "2023-03-31",
            "2024-01-01",
            "2024-02-29",
            "2024-08-05",
        ],
        EDGE_CASE_DATES,
    ),
    "year": ([2023, 2024], [23, 0, -INT_MAX - 1, INT_MAX]),
    "extension": (
        ["12", "007", "-3"],
        ["", " 1", "+1", "1.0", "1\n", "١", str(INT_MAX), str(INT_MAX + 1)],
    ),
    "e_mail": (
        [f"p{number}@shop.example" for number in range(40)],
        [" P1@SHOP.EXAMPLE ", "None", "", "@"],
    ),
    "fax": (["+01 555 1", "015551", "+02 555 2", "3", "4"], ["", "n/a", "5" * 31]),
    "gender": (["F", "M"], ["", "FM", "\U0001f3d5"]),
    "address1": (
        ["1 Elm Road", "11 Elm Road", " 1 ELM RAOD", "1 Élm Rd"],
        ["", " ", "a", "ab", "x" * 81],
    ),
    "active_indicator": ([0, 1], [-1, 2]),
    "string": (["Ab", "Cd", "Ef"], EDGE_CASE_TEXTS),
    "int": ([1, 2, 5, 12], [0, -4, INT_MAX, -INT_MAX - 1]),
    "double": (
        [0.25, 0.00005, -0.12345, 0.9999999999994, 0.0],
        [
            float("nan"),
            float("inf"),
            -float("inf"),
            -0.0,
            1.0,
            0.9999999999996,
            1e15,
            999999999999999.9,
        ],
    ),
    "decimal(18,2)": (
        [Decimal("9.99"), Decimal("20.00"), Decimal("0.01")],
        [
            Decimal(0),
            Decimal("-5.55"),
            Decimal("999999999999999.99"),
            Decimal(-(10**15)),
            Decimal("9" * 16 + ".99"),
        ],
    ),
}

EDGE_CASE_FIELDS = [
    "",
    "NA",
    "None",
    "none",
    " 7 ",
    '"3"',
    ' " 4 " ',
    '"1,250"',
    '"',
    '"a""b"',
    "1.5",
    "1.",
    "-",
    "+2",
]
EDGE_CASE_FIELDS += [
    "-0",
    "13",
    "-8",
    str(INT_MAX),
    str(INT_MAX + 1),
    str(-LONG_MAX - 1),
    str(LONG_MAX + 1),
    "0" * 25,
]
CSV_FILES = [
    "forecast/a.csv",
    "forecast/b c+%.csv",
    "inventory/a.csv",
    "Forecast/a.csv",
    "notes.csv",
    "/top.csv",
]


def write_edge_case_extracts(folder: Path, seed: int = 7) -> str:
    generator = _RowGenerator(random.Random(seed))
    return write_extracts(
        folder,
        **{
            table: generator.versioned(table, count)
            for table, count in KEY_COUNTS.items()
        },
        sales_target=[
            generator.row("sales_target", id=code)
            for code in [*range(1, 80), *EDGE_CASE_CODES]
        ],
        staff_records=generator.staff_records(),
        retailer_site=generator.sites(),
        lookup_rows=generator.lookups(),
        csv_lines=generator.csv_lines(),
    )


class _RowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.types = {
            table: {
                field.name: field.dataType.simpleString()
                for field in StructType.fromDDL(schema)
            }
            for table, schema in SCHEMAS.items()
        }

    def value(self, table: str, column: str, oddness: float = 0.15):
        data_type = self.types[table][column]
        if data_type == "bigint":
            typical_values = range(1, CODE_RANGES.get(column, 6) + 1)
            edge_cases = EDGE_CASE_CODES
        else:
            kind = next(
                (keyword for keyword in ("date", "year") if keyword in column), column
            )
            typical_values, edge_cases = VALUES.get(kind) or VALUES[data_type]
        if self.chance.random() >= oddness:
            return self.chance.choice(typical_values)
        return None if self.chance.random() < 0.3 else self.chance.choice(edge_cases)

    def row(self, table: str, **overrides) -> dict:
        return {
            column: self.value(table, column)
            for column in self.types[table]
            if column not in overrides
        } | overrides

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.chance.choices(rows, k=len(rows) // 5)
        return self.chance.sample(rows, len(rows))

    def versioned(self, table: str, key_count: int) -> list[dict]:
        rows = []
        for code in [*range(1, key_count), 0, LONG_MAX]:
            row = self.row(table, **{get_business_key(table): code, EXTRACTED_AT: None})
            for timestamp in self.chance.sample(
                TIMESTAMPS, self.chance.choice([1, 1, 2, 5])
            ):
                changed_column = self.chance.choice(list(self.types[table])[1:-1])
                row = row | {
                    EXTRACTED_AT: timestamp,
                    changed_column: self.value(table, changed_column),
                }
                rows.append(row)
        return self.repeated(rows)

    def staff_records(self) -> list[dict]:
        source_tables = ["training", "satisfaction"] * 70 + ["Training", "", "a/b=c"]
        return self.repeated(
            [self.row("staff_records", source_table=name) for name in source_tables]
        )

    def sites(self) -> list[dict]:
        rows = []
        for code in range(1, 120):
            site = self.row(
                "retailer_site", retailer_site_code=code, source_system=None
            )
            for system in self.chance.choice(
                [["sales"], ["crm"], ["sales", "crm"], ["sales", "crm", "CRM"]]
            ):
                changed_column = self.chance.choice(
                    list(self.types["retailer_site"])[2:]
                )
                new_value = self.chance.choice(
                    [None, None, None, self.value("retailer_site", changed_column)]
                )
                rows.append(site | {"source_system": system, changed_column: new_value})
        return self.repeated(rows)

    def lookups(self) -> list[dict]:
        country_names = {
            "country": [None, *"ABCDEF"],
            "country_en": [*"ZABC", None, *"Ef"],
        }
        return [
            {
                column: self.value("lookup_rows", column, oddness=0.05)
                for column in columns
            }
            | {
                column: names[code]
                for column, names in country_names.items()
                if column in columns
            }
            | {"source_table": name, "code": code}
            for name, (_, *columns) in LOOKUP_COLUMNS.items()
            for code in range(7)
            if (name, code) not in {("sales_country", 3), ("crm_country", 0)}
        ]

    def csv_lines(self) -> list[dict]:
        rows = [
            ("forecast/headless.csv", 2, "1,2023,1,5"),
            ("forecast/bare.csv", 1, "A,B"),
        ]
        for name in CSV_FILES:
            lines = [
                'A, "B,b" ,C,D',
                "",
                "   ",
                "A,B,C,D",
                "1,2,3",
                "1,2,3,4,5",
                ",,,",
                "\t",
            ]
            for _ in range(120):
                product = self.chance.randint(1, 16)
                year = self.chance.choice([2023, 2024])
                month = self.chance.randint(1, 4)
                amount = self.chance.randint(0, 50)
                fields = (
                    [year, month, product, amount]
                    if "inventory" in name
                    else [product, year, month, amount]
                )
                if "/a." in name and self.chance.random() < 0.6:
                    fields[self.chance.randrange(4)] = self.chance.choice(
                        EDGE_CASE_FIELDS
                    )
                lines.append(",".join(map(str, fields)))
            lines = (
                lines
                if "/a." in name
                else [line for line in lines if line != "A,B,C,D"] + ["1,2023,1,2.5"]
            )
            rows += [
                (name, line_no, line) for line_no, line in enumerate(lines, start=1)
            ]
        return [dict(zip(("file_name", "line_no", "line_text"), row)) for row in rows]
