"""Denormalized sales mart for reporting tools that don't support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join, salted_join
from starloom.operators.spread import plan_partitions
from starloom.plans.sales import (
    MONEY,
    current_lines,
    current_orders,
    line_profit,
    line_value,
    returns_per_line,
)
from starloom.sources.extracts import Extracts
from starloom.warehouse.store import Warehouse

SALES_MART = "marts/Sales"


def wide_sales_mart(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish every order line with its order, product, seller, contact and returns; unmatched attributes are null.

    Orders and products are denormalized first, so the lines go through only three joins, the first
    of which reuses their partitioning.
    """
    extracts = Extracts(spark, folder)
    lines = current_lines(extracts).join(
        returns_per_line(extracts), "order_detail_code", "left"
    )
    mart = _join_lookups_skew_aware(
        lines,
        extracts.table("order_details"),
        _denormalize_orders(extracts),
        _denormalize_products(extracts),
    )
    mart = mart.select(
        "order_detail_code",
        "order_number",
        "order_day",
        "order_method_en",
        "product_number",
        "product_name",
        "product_type_en",
        "product_line_en",
        "staff_last_name",
        "branch_city",
        "contact_last_name",
        "quantity",
        F.coalesce(line_value(), F.lit(0)).cast(MONEY).alias("revenue"),
        line_profit().cast(MONEY).alias("gross_profit"),
        F.coalesce("returned_units", F.lit(0)).alias("returned_units"),
    )
    return Warehouse(spark, target).publish(SALES_MART, mart)


def _denormalize_orders(extracts: Extracts) -> DataFrame:
    staff = extracts.current("sales_staff")
    sellers = _join_lookups(
        staff.selectExpr(
            "sales_staff_code", "last_name AS staff_last_name", "sales_branch_code"
        ),
        extracts.lookup("sales_branch").selectExpr(
            "sales_branch_code", "city AS branch_city"
        ),
    )
    contacts = extracts.current("retailer_contact")
    return _join_lookups_skew_aware(
        _join_lookups(
            current_orders(extracts).drop("sales_branch_code"),
            extracts.lookup("order_method"),
        ),
        extracts.table("order_header"),
        sellers,
        contacts.selectExpr("retailer_contact_code", "last_name AS contact_last_name"),
    )


def _denormalize_products(extracts: Extracts) -> DataFrame:
    products = extracts.current("product").select(
        "product_number", "product_name", "product_type_code"
    )
    return _join_lookups(
        products, extracts.lookup("product_type"), extracts.lookup("product_line")
    )


def _join_lookups(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join each lookup on its first column."""
    for lookup in lookups:
        df = balanced_join(df, lookup, lookup.columns[0], "left")
    return df


def _join_lookups_skew_aware(
    df: DataFrame, source_df: DataFrame, *lookups: DataFrame
) -> DataFrame:
    """Like ``_join_lookups``, but salt the hot keys found in ``source_df``, the raw extract ``df`` derives from."""
    for lookup in lookups:
        df = salted_join(
            df,
            lookup,
            plan_partitions(source_df, lookup.columns[0]),
            source_df.columns[0],
            "left",
        )
    return df
