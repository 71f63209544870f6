"""Approximate reports that accept a small, bounded error to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sketches import (
    approx_decimal_quantiles,
    approx_distinct_counts,
    approx_frequent_values,
)
from starloom.operators.stacking import union_with_label
from starloom.plans.sales import (
    MONEY,
    current_lines,
    dated_lines,
    line_value,
    with_product_type,
)
from starloom.sources.extracts import Extracts

# Source columns for the warehouse's five foreign keys.
LINKED_COLUMNS = {
    "order_details": ("product_number",),
    "order_header": ("sales_staff_code", "retailer_contact_code"),
    "sales_target": ("sales_staff_code", "product_number"),
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buying contacts per product type and year. A null year marks the count across all years."""
    extracts = Extracts(spark, folder)
    lines = with_product_type(dated_lines(extracts), extracts).filter(
        F.col("product_type_code").isNotNull()
    )
    lines_with_year = lines.withColumn("order_year", F.year("order_day"))
    counts = approx_distinct_counts(
        lines_with_year, "retailer_contact_code", "product_type_code", "order_year"
    )
    return counts.withColumnsRenamed(
        {"row_count": "line_count", "distinct_values": "buyers"}
    )


def approx_line_value_quantiles(
    spark: SparkSession, folder: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order line value per product type."""
    extracts = Extracts(spark, folder)
    lines = with_product_type(current_lines(extracts), extracts).withColumn(
        "value", line_value().cast(MONEY)
    )
    quantiles = approx_decimal_quantiles(
        lines, "product_type_code", "value", QUANTILES, rank_error
    )
    return quantiles.withColumnRenamed("row_count", "line_count")


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Find the product, seller and contact keys that are frequent enough to cause join skew."""
    extracts = Extracts(spark, folder)
    return union_with_label(
        {
            table: approx_frequent_values(
                extracts.table(table), columns, min_share, tolerance
            )
            for table, columns in LINKED_COLUMNS.items()
        }
    )
