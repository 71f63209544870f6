"""Reports on product sales, market basket analysis and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import safe_ratio, total
from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.joins import balanced_join
from starloom.operators.rollups import rollup_totals
from starloom.operators.skew import fits_window
from starloom.plans.sales import (
    current_lines,
    dated_lines,
    line_profit,
    line_value,
    returns_per_line,
    total_money,
    with_product_type,
)
from starloom.sources.extracts import Extracts


def product_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up line count, order count, units and revenue by product, type and product line, with a grand total."""
    extracts = Extracts(spark, folder)
    types = extracts.lookup("product_type").select(
        "product_type_code", "product_line_code"
    )
    lines = balanced_join(
        with_product_type(current_lines(extracts), extracts),
        types,
        "product_type_code",
        "left",
    )
    # Raw rows are cheaper to count than deduplicated rows, and give an upper bound.
    orders_fit_window = fits_window(extracts.table("order_details"), "order_number")

    levels = ["product_line_code", "product_type_code", "product_number"]
    measures = {"units": F.col("quantity"), "revenue": line_value()}
    return rollup_totals(
        lines, levels, measures, "order_number", fits_window=orders_fit_window
    ).select(
        F.get(F.lit(["total", "line", "type", "product"]), "depth").alias("grain"),
        *levels,
        F.col("row_count").alias("line_count"),
        F.col("distinct_count").alias("order_count"),
        *measures,
    )


def top_products_per_type(
    spark: SparkSession, folder: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by gross profit per type and year, breaking ties by lowest product number."""
    extracts = Extracts(spark, folder)
    profits = (
        dated_lines(extracts)
        .dropna(subset=["quantity", "unit_cost", "unit_sale_price"])
        .groupBy("product_number", F.year("order_day").alias("order_year"))
        .agg(
            F.sum("quantity").alias("units"),
            total_money(line_profit()).alias("gross_profit"),
        )
    )
    window = Window.partitionBy("product_type_code", "order_year").orderBy(
        F.desc("gross_profit"), "product_number"
    )
    return (
        with_product_type(profits, extracts)
        .filter(F.col("product_type_code").isNotNull())
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .select(
            "product_type_code",
            "order_year",
            "place",
            "product_number",
            "units",
            "gross_profit",
        )
    )


def return_rates_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each product type's sold units that were returned, by return reason.

    Order lines are scanned once. To avoid double counting, a line's sold quantity counts only under its first reason.
    """
    extracts = Extracts(spark, folder)
    reason_rank = F.row_number().over(
        Window.partitionBy("order_detail_code").orderBy("return_reason_code")
    )
    returns = returns_per_line(extracts, "return_reason_code").withColumn(
        "reason_no", reason_rank
    )
    lines = with_product_type(
        current_lines(extracts).join(returns, "order_detail_code", "left"), extracts
    )
    is_first_reason = F.coalesce("reason_no", F.lit(1)) == 1
    per_reason = lines.groupBy("product_type_code", "return_reason_code").agg(
        total("return_count").alias("return_count"),
        total("returned_units").alias("returned_units"),
        total(F.when(is_first_reason, F.col("quantity"))).alias("sold_units"),
    )
    return (
        per_reason.withColumn(
            "sold_units",
            F.sum("sold_units").over(Window.partitionBy("product_type_code")),
        )
        .filter(F.col("return_count") > 0)
        .withColumn(
            "return_rate", safe_ratio(F.col("returned_units"), F.col("sold_units"))
        )
    )


def over_returned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the order lines whose returned units exceed the quantity sold."""
    extracts = Extracts(spark, folder)
    lines = current_lines(extracts).select(
        "order_detail_code", "order_number", "product_number", "quantity"
    )
    returned_lines = lines.join(returns_per_line(extracts), "order_detail_code")
    return returned_lines.filter(F.col("returned_units") > F.col("quantity"))


def products_bought_together(
    spark: SparkSession, folder: str, min_orders: int = 5
) -> DataFrame:
    """List the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = current_lines(Extracts(spark, folder)).selectExpr(
        "order_number AS basket", "product_number AS item"
    )
    pairs = find_frequent_pairs(basket_items, min_orders)
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
