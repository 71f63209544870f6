"""Source data profiling: column statistics, key uniqueness and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.profiling import (
    ForeignKey,
    orphans,
    profile_columns,
    version_histogram,
)
from starloom.operators.stacking import union_with_label
from starloom.sources.extracts import EXTRACTED_AT, VERSIONED_TABLES, Extracts

PROFILED_TABLES = (
    "order_details",
    "order_header",
    "returned_item",
    "sales_target",
    "product",
    "retailer_contact",
)

FOREIGN_KEYS = (
    ForeignKey("order_details", "order_number", "order_header"),
    ForeignKey("order_details", "product_number", "product"),
    ForeignKey("order_header", "sales_staff_code", "sales_staff"),
    ForeignKey("order_header", "retailer_contact_code", "retailer_contact"),
    ForeignKey("returned_item", "order_detail_code", "order_details"),
    ForeignKey("sales_target", "sales_staff_code", "sales_staff"),
    ForeignKey("sales_target", "product_number", "product"),
    ForeignKey("sales_target", "retailer_code", "retailer"),
)


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the main sources, as a basis for choosing warehouse types."""
    extracts = Extracts(spark, folder)
    return union_with_label(
        {name: profile_columns(extracts.table(name)) for name in PROFILED_TABLES}
    )


def repeated_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize repeated business keys, distinguishing changed versions from duplicate deliveries."""
    extracts = Extracts(spark, folder)
    return version_histogram(
        {name: extracts.table(name) for name in VERSIONED_TABLES}, EXTRACTED_AT
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List fact foreign keys that have no parent row in any extract, with the number of rows referencing each."""
    extracts = Extracts(spark, folder)
    table_names = {
        name
        for foreign_key in FOREIGN_KEYS
        for name in (foreign_key.table, foreign_key.target)
    }
    return orphans({name: extracts.table(name) for name in table_names}, FOREIGN_KEYS)
