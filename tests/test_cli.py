"""End-to-end CLI tests for the pipeline from operational databases and CSV files to a published warehouse."""

import sqlite3

import pytest

from starloom.cli import main
from starloom.definitions import definition
from starloom.plans.model import DEFAULT_LOAD_TIME, TABLES
from starloom.sources.extracts import EXTRACTED_AT, LOOKUP_COLUMNS, STAFF_RECORD_COLUMNS
from starloom.streaming.master_data import CURRENT_CONTACTS
from tests.support import collect_sorted, write_rows

SQLITE_TYPES = {"BIGINT": "INTEGER", "INTEGER": "INTEGER", "DOUBLE": "REAL"}


def build_select_query(table):
    if table.extract == "lookup_rows":
        code_column, *columns = LOOKUP_COLUMNS[table.label]
        return f"SELECT code AS {code_column}, {', '.join(columns)} FROM lookup_rows WHERE source_table = '{table.label}'"
    if table.extract == "staff_records":
        columns = STAFF_RECORD_COLUMNS[table.label]
        return f"SELECT {', '.join(columns)} FROM staff_records WHERE source_table = '{table.label}'"
    if table.extract == "retailer_site":
        return f"SELECT * EXCLUDE (source_system) FROM retailer_site WHERE source_system = '{table.label}'"
    return f"SELECT COLUMNS(lambda name: name <> '{EXTRACTED_AT}') FROM {table.extract}"


def test_compaction_preserves_rows_and_metadata_and_leaves_old_directories_unreferenced(
    spark, warehouse, capsys
):
    with warehouse.draft() as transaction:
        for start in range(3):
            transaction.append("Numbers", spark.range(start, start + 1))
        transaction.note("Numbers", last_key=2)
    main(["compact", warehouse.root, "Numbers"], spark)
    main(["unused", warehouse.root], spark)

    snapshot = warehouse.snapshot()
    assert collect_sorted(snapshot.read("Numbers")) == [(0,), (1,), (2,)]
    assert len(snapshot.read("Numbers").inputFiles()) == 1
    assert snapshot.notes("Numbers") == {"last_key": 2}
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_stream_processes_available_data_and_stops(spark, warehouse, tmp_path):
    write_rows(
        tmp_path / "landing/retailer_contact/first.parquet",
        "retailer_contact",
        [{"retailer_contact_code": 7}],
    )
    main(["stream", "contacts", f"{tmp_path}/landing", warehouse.root], spark)
    assert collect_sorted(
        warehouse.read(CURRENT_CONTACTS).select("retailer_contact_code")
    ) == [(7,)]
