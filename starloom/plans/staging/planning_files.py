"""Jobs that stage and validate the forecast and inventory CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rules import REJECT_REASON
from starloom.operators.stacking import union_all
from starloom.parallel import run_together
from starloom.sources.csv_files import (
    FORECAST,
    INVENTORY,
    NamedColumn,
    infer_column_types,
    parse_by_header,
    parse_lines,
    read_headers,
    rejected_lines,
    valid_rows,
)
from starloom.sources.extracts import Extracts
from starloom.warehouse.store import Warehouse, rejects_of

STAGED_INVENTORY = "staging/inventory"
STAGED_PLANS = "staging/plans"
PLAN_LAYOUTS = "staging/plan_layouts"

PLAN_COLUMNS = (
    NamedColumn("product_number", "bigint", ("PRODUCT_NUMBER",)),
    NamedColumn("plan_year", "int", ("YEAR", "INVENTORY_YEAR")),
    NamedColumn("plan_month", "int", ("MONTH", "INVENTORY_MONTH")),
    NamedColumn("expected_volume", "int", ("EXPECTED_VOLUME",)),
    NamedColumn("inventory_count", "int", ("INVENTORY_COUNT",)),
)


def stage_inventory_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the inventory files as a typed table, and write invalid lines to a reject table."""
    parsed_df = parse_lines(Extracts(spark, folder).table("csv_lines"), INVENTORY)
    outputs = {
        STAGED_INVENTORY: valid_rows(parsed_df),
        rejects_of("inventory"): rejected_lines(parsed_df),
    }
    with Warehouse(spark, target).draft() as draft:
        run_together(
            spark, (partial(draft.replace, name, df) for name, df in outputs.items())
        )
    return draft.read(STAGED_INVENTORY)


def load_csv_by_header(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    columns: Sequence[NamedColumn] = PLAN_COLUMNS,
) -> DataFrame:
    """Stage all CSV files in one table, matching columns by header name rather than position.

    Invalid lines and each file's missing and unknown columns are written to separate tables.
    """
    lines = Extracts(spark, folder).table("csv_lines")
    headers = read_headers(lines, columns)
    drift_cols = ("missing_columns", "unknown_columns")
    parsed_df = parse_by_header(lines, headers, columns)
    valid_df = parsed_df.filter(F.isnull(REJECT_REASON))
    outputs = {
        STAGED_PLANS: valid_df.select(
            "file_name", "line_no", *(column.name for column in columns), *drift_cols
        ),
        PLAN_LAYOUTS: headers.select("file_name", *drift_cols),
        rejects_of("plans"): rejected_lines(parsed_df),
    }
    with Warehouse(spark, target).draft() as draft:
        run_together(
            spark, (partial(draft.replace, name, df) for name, df in outputs.items())
        )
    return draft.read(STAGED_PLANS)


def csv_rejected_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish every rejected line with its location and reject reason, so the file's owner can fix it."""
    lines = Extracts(spark, folder).table("csv_lines")
    rejected_df = union_all(
        rejected_lines(parse_lines(lines, layout)) for layout in (FORECAST, INVENTORY)
    )
    report = rejected_df.withColumnRenamed(REJECT_REASON, "reason")
    return Warehouse(spark, target).publish(rejects_of("csv_lines"), report)


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift."""
    return infer_column_types(Extracts(spark, folder).table("csv_lines"))
