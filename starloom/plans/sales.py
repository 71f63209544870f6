"""Measures and views of current sales shared by reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date
from starloom.functions.numbers import total
from starloom.operators.joins import balanced_join
from starloom.operators.versions import get_latest_version
from starloom.sources.extracts import EXTRACTED_AT, Extracts

MONEY = "decimal(38,2)"


def line_value() -> Column:
    """Return an order line's revenue, or null if its quantity or price is null."""
    return F.col("quantity") * F.col("unit_sale_price")


def line_profit() -> Column:
    """Return an order line's gross profit, or null if its quantity, price or cost is null."""
    return F.col("quantity") * (F.col("unit_sale_price") - F.col("unit_cost"))


def total_money(amounts: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, treating nulls as 0."""
    return total(amounts).cast(MONEY)


def current_lines(extracts: Extracts) -> DataFrame:
    """Return the latest version of each order line."""
    return extracts.current("order_details").drop(EXTRACTED_AT)


def current_orders(extracts: Extracts) -> DataFrame:
    """Return the latest version of each order, with a parsed ``order_day`` that is null for invalid dates."""
    # Parse the date first: without string columns, Spark deduplicates with a hash aggregate instead of a sort.
    versions = extracts.table("order_header").withColumn(
        "order_day", iso_date(F.col("order_date"))
    )
    return get_latest_version(versions, "order_number", EXTRACTED_AT).drop(EXTRACTED_AT)


def dated_orders(extracts: Extracts) -> DataFrame:
    """Return the current orders that have a valid date."""
    return current_orders(extracts).filter(F.col("order_day").isNotNull())


def dated_lines(extracts: Extracts) -> DataFrame:
    """Join current order lines to their orders, keeping only orders with a valid date."""
    return balanced_join(
        current_lines(extracts), dated_orders(extracts), "order_number"
    )


def with_revenue(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``revenue`` to each order, dropping orders that have no lines.

    Lines are pre-aggregated, which shrinks very large orders before the shuffle and leaves both sides
    partitioned by order, so the join needs no extra shuffle.
    """
    revenue = (
        current_lines(extracts)
        .groupBy("order_number")
        .agg(total_money(line_value()).alias("revenue"))
    )
    return orders.join(revenue, "order_number")


def with_retailer(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``retailer_code``, keeping only orders whose site maps to exactly one non-null retailer."""
    site_retailers = (
        extracts.table("retailer_site")
        .groupBy("retailer_site_code")
        .agg(
            F.min("retailer_code").alias("retailer_code"),
            F.max("retailer_code").alias("rival_code"),
        )
        .filter(F.col("retailer_code") == F.col("rival_code"))
    )
    return balanced_join(
        orders, site_retailers.drop("rival_code"), "retailer_site_code"
    )


def with_product_type(df: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the current ``product_type_code`` of each row's product; null if the product is null or unmatched."""
    product_types = extracts.current("product").select(
        "product_number", "product_type_code"
    )
    return balanced_join(df, product_types, "product_number", "left")


def monthly_units(extracts: Extracts) -> DataFrame:
    """Sum ``units`` sold per ``product_number`` and ``month`` (the order date truncated to the month)."""
    lines = dated_lines(extracts).filter(F.col("product_number").isNotNull())
    month = F.trunc("order_day", "month").alias("month")
    return lines.groupBy("product_number", month).agg(total("quantity").alias("units"))


def returns_per_line(extracts: Extracts, *extra_keys: str) -> DataFrame:
    """Aggregate current returns into ``return_count`` and ``returned_units`` per order line and ``extra_keys``."""
    returns = extracts.current("returned_item").filter(
        F.col("order_detail_code").isNotNull()
    )
    return returns.groupBy("order_detail_code", *extra_keys).agg(
        F.count("*").alias("return_count"),
        total("return_quantity").alias("returned_units"),
    )
