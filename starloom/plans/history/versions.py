"""Jobs for latest-version deduplication, change history and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.asof import join_as_of_day
from starloom.operators.joins import balanced_join
from starloom.operators.missing import nullify_nans
from starloom.operators.versions import (
    build_change_log,
    get_latest_version,
    build_validity_intervals,
)
from starloom.plans.sales import current_lines, current_orders
from starloom.sources.extracts import EXTRACTED_AT, Extracts


def latest_order_line_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order line, with its version count.

    The first and last extraction timestamps determine the count unless they differ and the line has more than two
    rows. Only those few lines need a distinct count of timestamps, which reads just two columns.
    """
    key = "order_detail_code"
    lines_df = Extracts(spark, folder).table("order_details")
    latest_df = get_latest_version(
        lines_df,
        key,
        EXTRACTED_AT,
        F.min(EXTRACTED_AT).alias("first"),
        F.count("*").alias("rows"),
    )
    has_changed = F.col("first") < F.col(EXTRACTED_AT)
    needs_distinct_count = has_changed & (F.col("rows") > 2)
    resolved_df = latest_df.filter(~needs_distinct_count).select(
        *lines_df.columns, (has_changed.cast("bigint") + 1).alias("versions")
    )
    timestamps_df = balanced_join(
        latest_df.filter(needs_distinct_count),
        lines_df.select(key, F.col(EXTRACTED_AT).alias("time")),
        key,
    )
    return resolved_df.unionByName(
        timestamps_df.groupBy(*lines_df.columns).agg(
            F.count_distinct("time").alias("versions")
        )
    )


def product_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's history as contiguous validity intervals, dropping unchanged versions."""
    history_df = build_validity_intervals(
        Extracts(spark, folder).table("product"), "product_number", EXTRACTED_AT
    )
    return history_df.select(
        "product_number",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "product_name",
        "product_type_code",
        "production_cost",
    )


def contact_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column-level changes to each contact between consecutive extracts."""
    return build_change_log(
        Extracts(spark, folder).table("retailer_contact"),
        "retailer_contact_code",
        EXTRACTED_AT,
    )


def lines_as_of_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the product version known as of its order date, rather than the latest version."""
    extracts = Extracts(spark, folder)
    lines_df = balanced_join(
        current_lines(extracts), current_orders(extracts), "order_number", "left"
    )
    versions_df = nullify_nans(extracts.table("product")).select(
        "product_number",
        F.col(EXTRACTED_AT).alias("version_extracted_at"),
        "product_type_code",
        "production_cost",
    )
    dated_lines_df = lines_df.select("order_detail_code", "product_number", "order_day")
    return join_as_of_day(
        dated_lines_df,
        versions_df,
        "product_number",
        "order_day",
        "version_extracted_at",
    )
