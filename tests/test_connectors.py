import sqlite3
from contextlib import closing
from datetime import datetime
from decimal import Decimal

import pytest
from starloom.plans.staging.planning_files import PLAN_LAYOUTS, load_csv_by_header
from starloom.sources import csv_files
from starloom.warehouse.store import rejects_of
from tests.support import collect_sorted, write_extracts

LOAD_TIME = datetime(2025, 3, 2, 1, 2, 3, 456789)
SCHEMA = """
    SK_ITEM_id long, Timestamp timestamp_ntz, ITEM_id long, ITEM_name string, ITEM_description string,
    COST_money decimal(19,4), MARGIN_percentage decimal(12,12), STOCK_number int, ACTIVE_bool boolean"""
MAX_MONEY = Decimal("999999999999999.9999")
ITEMS = [
    (
        1,
        LOAD_TIME,
        2**63 - 1,
        "\U0001f3d5" * 80,
        "x" * 40_000,
        MAX_MONEY,
        Decimal("1e-12"),
        -1,
        True,
    ),
    (
        2,
        LOAD_TIME,
        0,
        " O'Hara; 東京 ",
        "",
        Decimal(0),
        Decimal("-0.5"),
        2**31 - 1,
        False,
    ),
    (3, LOAD_TIME, 0, None, None, None, None, None, None),
]


def create_sqlite_file(path, columns_ddl, rows):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f'CREATE TABLE "my table" {columns_ddl}')
        for row in rows:
            connection.execute(
                f'INSERT INTO "my table" VALUES ({", ".join("?" * len(row))})', row
            )
    return str(path)


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        "forecast/a b+%.csv": [
            "",
            "HEAD",
            *(f"{i},é" for i in range(400)),
            " ",
            "last",
        ],
        "inventory/2024/q1/b.csv": ["nested"],
        "inventory/2025/q1/b.csv": ["namesake"],
        "inventory/b.csv": ["only"],
        "top.csv": ["outside"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    assert collect_sorted(csv_files.read_lines(spark, str(tmp_path))) == expected


def test_csv_columns_are_resolved_by_header(spark, tmp_path, warehouse):
    # Synthetic files with intentionally malformed lines.
    files = {
        "usual": ["PRODUCT_NUMBER,YEAR,MONTH,EXPECTED_VOLUME", "8,2024,3,5"],
        "reordered": [
            "note,MONTH,EXPECTED_VOLUME,INVENTORY_YEAR,YEAR,PRODUCT_NUMBER",
            "x,3,5,2024,y,8",
            "1,2",
        ],
    }
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ] + [("bare", 2, "8")]
    rows = [dict(zip(csv_files.LINE_COLUMNS, line)) for line in lines]
    loaded_df = load_csv_by_header(
        spark, write_extracts(tmp_path / "extracts", csv_lines=rows), warehouse.root
    )
    expected_layouts = [
        ("reordered", "inventory_count", "note,YEAR"),
        ("usual", "inventory_count", None),
    ]
    assert collect_sorted(loaded_df) == [
        (name, 2, 8, 2024, 3, 5, None, *header_issues)
        for name, *header_issues in expected_layouts
    ]
    assert collect_sorted(warehouse.read(PLAN_LAYOUTS)) == expected_layouts
    expected_rejects = [
        ("bare", 2, "8", "no_header"),
        ("reordered", 3, "1,2", "field_count"),
    ]
    assert collect_sorted(warehouse.read(rejects_of("plans"))) == expected_rejects
