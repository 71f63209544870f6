"""Catalog and profiling queries. Results are computed from the stored data, not from table specs or the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal
from starloom.functions.numbers import parse_integer, total
from starloom.operators.columns import quoted
from starloom.operators.links import UNRESOLVED
from starloom.operators.stacking import union_all, union_with_label, with_null_row
from starloom.parallel import run_together
from starloom.warehouse.spec import LOAD_TIME_COLUMN, TableSpec
from starloom.warehouse.store import Snapshot, rejects_of

_LINK_STATES = {
    "resolved_links": f"> {UNRESOLVED}",
    "unresolved_links": f"= {UNRESOLVED}",
    "null_links": "IS NULL",
}


def get_key_versions(stored: Snapshot, spec: TableSpec, key: str) -> DataFrame:
    """Return all stored versions of a business key, given as a string.

    The literal is cast rather than the column, so the predicate is pushed down to the files, which are sorted
    by that key.
    """
    df = stored.read(spec.name)
    key_type = dict(df.dtypes)[spec.business_key]
    key_value = (
        F.lit(key)
        if key_type == "string"
        else parse_integer(F.trim(F.lit(key)), key_type)
    )
    return df.filter(F.col(spec.business_key) == key_value)


def load_summary(stored: Snapshot, specs: Sequence[TableSpec]) -> DataFrame:
    """Summarize the load with one row per table, including empty tables.

    Returns ``table_name, payload_columns, loaded_rows, rejected_rows``, the foreign key value counts
    ``resolved_links, unresolved_links, null_links``, and ``first_key, last_key, oldest_load``.
    """
    inputs = run_together(
        stored.spark, (partial(_summary_input, stored, spec) for spec in specs)
    )
    return (
        union_all(inputs)
        .groupBy("table_name", "payload_columns")
        .agg(
            F.count("key").alias("loaded_rows"),
            F.count("is_rejected").alias("rejected_rows"),
            *(total(state).alias(state) for state in _LINK_STATES),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
            F.min(LOAD_TIME_COLUMN).alias("oldest_load"),
        )
    )


def _summary_input(stored: Snapshot, spec: TableSpec) -> DataFrame:
    """Project a table's loaded and rejected rows to a common schema, adding a null row so empty tables appear."""
    df = stored.read(spec.name)
    link_columns = [link.name for link in spec.links]
    payload_columns = set(df.columns) - {
        spec.surrogate_key,
        LOAD_TIME_COLUMN,
        *spec.carried,
        *link_columns,
    }
    link_count_exprs = (
        " + ".join(
            ["0", *(f"if({quoted(link)} {predicate}, 1, 0)" for link in link_columns)]
        )
        + f" AS {state}"
        for state, predicate in _LINK_STATES.items()
    )
    loaded_df = df.selectExpr(
        f"{quoted(spec.surrogate_key)} AS key",
        quoted(LOAD_TIME_COLUMN),
        *link_count_exprs,
    )
    rejected_df = stored.read(rejects_of(spec.name)).selectExpr("true AS is_rejected")
    combined_df = with_null_row(
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    )
    return combined_df.withColumns(
        {"table_name": F.lit(spec.name), "payload_columns": F.lit(len(payload_columns))}
    )


def column_catalog(stored: Snapshot) -> DataFrame:
    """Return one row per stored column with its table, name, position, data type, row count and null count."""
    return union_with_label(
        {name: _profile_columns(stored.read(name)) for name in stored.tables()}
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )
    names, types = (array_literal(values, "string") for values in zip(*df.dtypes))
    position = F.col("place")
    return counts.select(
        "row_count", F.posexplode("filled").alias("place", "value_count")
    ).select(
        names[position].alias("column_name"),
        (position + 1).alias("column_position"),
        types[position].alias("data_type"),
        "row_count",
        (F.col("row_count") - F.col("value_count")).alias("null_count"),
    )
