"""Stage each source separately, without transformation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.stacking import union_with_label
from starloom.parallel import run_together
from starloom.sources.extracts import SCHEMAS, Extracts
from starloom.warehouse.store import Snapshot, Warehouse

# SQL expressions that derive each row's source name in multi-source extract tables.
_SOURCE_NAME_EXPRS = {
    "lookup_rows": "source_table",
    "staff_records": "source_table",
    "retailer_site": "source_system",
    "csv_lines": "substring_index(file_name, '/', 1)",
}

_PARTITION_COLUMN = "source"


def ingest_sources(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write one staging table per source in the extracts, then read them back and return their row counts.

    Each extract table is scanned once and written as Parquet, partitioned by source, without a shuffle. A rerun
    overwrites all of them in one commit.
    """
    extracts = Extracts(spark, folder)

    def stage_table(table: str) -> None:
        name = _staging_table_name(table)
        df = extracts.table(table)
        if table in _SOURCE_NAME_EXPRS:
            draft.replace(
                name,
                df.withColumn(_PARTITION_COLUMN, _partition_name(_source_name(table))),
                partition_by=_PARTITION_COLUMN,
            )
        else:
            draft.replace(name, df)

    with Warehouse(spark, target).draft() as draft:
        run_together(spark, (partial(stage_table, table) for table in SCHEMAS))
    staged_dfs = {
        table: draft.read(_staging_table_name(table)).select(_source_name(table))
        for table in SCHEMAS
    }
    by_source = union_with_label(staged_dfs, "origin_table").groupBy(
        "origin_table", "source_name"
    )
    return by_source.agg(F.count("*").alias("row_count"))


def read_staged(
    snapshot: Snapshot, table: str, source_name: str | None = None
) -> DataFrame:
    """Read a staged extract table. For multi-source tables, ``source_name`` selects a single partition."""
    df = snapshot.read(_staging_table_name(table))
    if source_name is not None:
        df = df.filter(F.col(_PARTITION_COLUMN) == _partition_name(F.lit(source_name)))
    return df.drop(_PARTITION_COLUMN)


def _staging_table_name(table: str) -> str:
    return f"staging/{table}"


def _source_name(table: str) -> Column:
    return (
        F.expr(_SOURCE_NAME_EXPRS[table])
        if table in _SOURCE_NAME_EXPRS
        else F.lit(table)
    ).alias("source_name")


def _partition_name(source_name: Column) -> Column:
    """Build a readable, filesystem-safe partition name, with a hash suffix so similar source names don't collide."""
    return F.concat_ws(
        "-",
        F.regexp_extract(source_name, r"\w{0,60}", 0),
        F.hex(F.xxhash64(source_name)),
    )
