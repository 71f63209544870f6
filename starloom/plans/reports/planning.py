"""Reports that compare targets, forecasts and inventory with actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, month_start
from starloom.functions.numbers import safe_ratio
from starloom.plans.sales import dated_orders, monthly_units, total_money, with_revenue
from starloom.sources.csv_files import FORECAST, INVENTORY, parse_lines, valid_rows
from starloom.sources.extracts import Extracts


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each seller's annual revenue with their total target for that year."""
    extracts = Extracts(spark, folder)
    group_keys = ["sales_staff_code", "sales_year"]
    orders = with_revenue(dated_orders(extracts), extracts).withColumn(
        "sales_year", F.year("order_day")
    )
    targets = extracts.table("sales_target").select(*group_keys, "target_amount")
    return (
        targets.unionByName(
            orders.select(*group_keys, "revenue"), allowMissingColumns=True
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            total_money("target_amount").alias("target"),
            total_money("revenue").alias("revenue"),
        )
        .withColumn("attainment", safe_ratio(F.col("revenue"), F.col("target")))
    )


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's absolute error between monthly forecasts and the units sold in those months."""
    extracts = Extracts(spark, folder)
    forecasts = valid_rows(parse_lines(extracts.table("csv_lines"), FORECAST))
    expected = _max_per_product_month(forecasts, "year", "month", "expected_volume")
    per_month = expected.join(
        monthly_units(extracts), ["product_number", "month"], "left"
    ).fillna({"units": 0})
    per_product = per_month.groupBy("product_number").agg(
        F.count("*").alias("month_count"),
        F.sum("expected_volume").alias("forecast_units"),
        F.sum("units").alias("sold_units"),
        F.sum(F.abs(F.col("units") - F.col("expected_volume"))).alias("absolute_error"),
    )
    return per_product.withColumn(
        "error_share", safe_ratio(F.col("absolute_error"), F.col("sold_units"))
    )


def stock_cover(spark: SparkSession, folder: str, recent_months: int = 3) -> DataFrame:
    """Compute months of stock cover per product and month, based on trailing average sales."""
    extracts = Extracts(spark, folder)
    inventory = valid_rows(parse_lines(extracts.table("csv_lines"), INVENTORY))
    stock = _max_per_product_month(
        inventory, "inventory_year", "inventory_month", "inventory_count"
    )
    # Both inputs have one row per product and month, so the number of months bounds each window partition.
    product_window = Window.partitionBy("product_number").orderBy(month_index("month"))
    recent_units = F.sum("units").over(
        product_window.rangeBetween(1 - recent_months, 0)
    )
    months_of_cover = safe_ratio(
        F.col("inventory_count").cast("bigint") * recent_months, F.col("recent_units")
    )
    return (
        stock.unionByName(monthly_units(extracts), allowMissingColumns=True)
        .withColumn("recent_units", F.coalesce(recent_units, F.lit(0)))
        .filter(F.col("inventory_count").isNotNull())
        .select(
            "product_number",
            F.col("month").alias("stock_month"),
            "inventory_count",
            "recent_units",
        )
        .withColumn("months_of_cover", months_of_cover)
    )


def _max_per_product_month(
    df: DataFrame, year_col: str, month_col: str, value_col: str
) -> DataFrame:
    """Return the maximum of ``value_col`` per product and month, dropping rows with nulls or invalid months."""
    monthly = df.select(
        "product_number",
        month_start(F.col(year_col), F.col(month_col)).alias("month"),
        value_col,
    )
    return (
        monthly.dropna()
        .groupBy("product_number", "month")
        .agg(F.max(value_col).alias(value_col))
    )
