"""Reports that query the warehouse's star schema by joining on surrogate keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date
from starloom.functions.numbers import total
from starloom.operators.joins import balanced_join
from starloom.operators.versions import get_latest_version
from starloom.plans.model import (
    DEFAULT_LOAD_TIME,
    ORDER_DETAILS,
    ORDERS,
    PRODUCT,
    SALES_STAFF,
    SELLER_LINK,
    SalesSources,
)
from starloom.plans.sales import total_money
from starloom.sources.extracts import Extracts
from starloom.warehouse.loader import Loader
from starloom.warehouse.spec import TableSpec
from starloom.warehouse.store import Snapshot, Warehouse


def star_revenue_by_line_and_territory(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Aggregate revenue by year, product line and seller territory from the warehouse at ``target``.

    Without a target, the four tables that the report needs are first loaded into a scratch warehouse.
    """
    warehouse = Warehouse(spark, target)
    if target is None:
        specs = [
            PRODUCT,
            SALES_STAFF,
            replace(ORDERS, links=(SELLER_LINK,)),
            ORDER_DETAILS,
        ]
        with warehouse.draft() as draft:
            Loader(SalesSources(Extracts(spark, folder)), DEFAULT_LOAD_TIME).create(
                draft, specs
            )
    snapshot = warehouse.snapshot()

    lines = _with_dimension(
        snapshot, _newest(snapshot, ORDER_DETAILS), PRODUCT, "PRODUCT_LINE_name"
    )
    orders = _with_dimension(
        snapshot, _newest(snapshot, ORDERS), SALES_STAFF, "TERRITORY_name"
    ).select(
        "ORDER_TABLE_id",
        F.year(iso_date(F.col("ORDER_DATE_date"))).alias("order_year"),
        "TERRITORY_name",
    )
    return (
        balanced_join(lines, orders, "ORDER_TABLE_id")
        .withColumnsRenamed(
            {"PRODUCT_LINE_name": "product_line", "TERRITORY_name": "territory"}
        )
        .groupBy("order_year", "product_line", "territory")
        .agg(
            F.count("*").alias("line_count"),
            total("QUANTITY_number").alias("units"),
            total_money(
                F.col("QUANTITY_number") * F.col("UNIT_SALE_PRICE_money")
            ).alias("revenue"),
        )
    )


def _newest(snapshot: Snapshot, fact: TableSpec) -> DataFrame:
    return get_latest_version(
        snapshot.read(fact.name), fact.business_key, fact.surrogate_key
    )


def _with_dimension(
    snapshot: Snapshot, fact_df: DataFrame, dimension: TableSpec, column: str
) -> DataFrame:
    dimension_df = snapshot.read(dimension.name).select(dimension.surrogate_key, column)
    return fact_df.join(dimension_df, dimension.surrogate_key, "left")
