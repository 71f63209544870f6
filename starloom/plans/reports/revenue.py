"""Reports on revenue over time and across customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.functions.numbers import safe_ratio
from starloom.operators.numbering import rank_with_running_total
from starloom.plans.sales import (
    current_orders,
    dated_orders,
    total_money,
    with_retailer,
    with_revenue,
)
from starloom.sources.extracts import Extracts


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per order method, with year-to-date and same-month prior-year revenue."""
    extracts = Extracts(spark, folder)
    monthly_revenue = (
        with_revenue(dated_orders(extracts), extracts)
        .groupBy(
            "order_method_code", F.trunc("order_day", "month").alias("order_month")
        )
        .agg(total_money("revenue").alias("revenue"))
    )
    method_window = Window.partitionBy("order_method_code").orderBy(
        month_index("order_month")
    )
    ytd_window = Window.partitionBy("order_method_code", F.year("order_month")).orderBy(
        "order_month"
    )
    return (
        monthly_revenue.withColumn(
            "year_before", F.sum("revenue").over(method_window.rangeBetween(-12, -12))
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
        .select(*monthly_revenue.columns, "year_to_date", "year_before")
    )


def retailer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank retailers by revenue, with a cumulative share to show revenue concentration."""
    extracts = Extracts(spark, folder)
    retailers = (
        with_retailer(with_revenue(current_orders(extracts), extracts), extracts)
        .groupBy("retailer_code")
        .agg(F.count("*").alias("order_count"), total_money("revenue").alias("revenue"))
    )
    return rank_with_running_total(
        retailers, [F.desc("revenue"), "retailer_code"], "revenue"
    ).select(
        "retailer_code",
        "place",
        "order_count",
        "revenue",
        F.col("running_total").alias("running_revenue"),
        safe_ratio(F.col("running_total"), F.col("grand_total")).alias("running_share"),
    )
