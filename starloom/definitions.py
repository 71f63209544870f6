"""Reference SQL definitions of job results.

A ``.sql`` file next to a job defines its result in DuckDB's dialect, referencing the extract tables by name. The
definitions document the jobs, and the tests compare job output against them. A ``-- uses: a, b`` line makes other
definitions available as CTEs; ``current_<table>`` contains that table's latest row per key.

The definitions detect NaN by its string form, because DuckDB's ``isnan`` can miss one in a Parquet file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from starloom.sources.extracts import EXTRACTED_AT, VERSIONED_TABLES, get_business_key

CURRENT_ROWS_SQL = "SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order} DESC) = 1"


def has_definition(name: str) -> bool:
    """Return whether a job has a SQL definition. Estimates and models can't be defined in SQL."""
    return name in _load_statements()


def definition(name: str) -> str:
    """Return the self-contained SQL for a named definition."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]}\n)"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


@cache
def _load_statements() -> dict[str, str]:
    file_statements = {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }
    current_row_statements = {
        f"current_{table}": CURRENT_ROWS_SQL.format(
            table=table, key=get_business_key(table), order=EXTRACTED_AT
        )
        for table in VERSIONED_TABLES
    }
    return file_statements | current_row_statements
