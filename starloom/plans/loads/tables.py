"""Jobs that load one warehouse table and return it as stored.

Each job fails if its table already exists in ``target``. Dimensions that the table references are loaded with it
unless they already exist in ``target``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import model
from starloom.sources.extracts import Extracts
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.loader import Loader
from starloom.warehouse.spec import LOAD_TIME_COLUMN, TableSpec
from starloom.warehouse.store import Warehouse

TARGET_AMOUNT_COLUMNS = resources.files(__package__) / "target_amount_columns.json"


def load_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    target: str | None = None,
    dictionary: ColumnDictionary | None = None,
    load_time: datetime = model.DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Create the table defined by ``spec`` from the extracts in ``folder``."""
    loader = Loader(model.SalesSources(Extracts(spark, folder)), load_time, dictionary)
    dimensions = sorted(
        {link.table for link in spec.links if link.enabled and link.table}
    )
    with Warehouse(spark, target).draft() as txn:
        loader.create(
            txn, [*(model.TABLES[name] for name in dimensions if name not in txn), spec]
        )
    return txn.read(spec.name)


def dim_product(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Product: every product version with its product type and product line."""
    return load_table(spark, folder, model.PRODUCT, target)


def dim_sales_staff(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Sales_Staff: every seller version with its branch, country and territory."""
    return load_table(spark, folder, model.SALES_STAFF, target)


def dim_retailer_contact(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Retailer_Contact: every contact version with its reconciled site, country and territory."""
    return load_table(spark, folder, model.RETAILER_CONTACT, target)


def dim_retailer(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Retailer: every retailer version with its headquarters, type, segment, country and territory."""
    return load_table(spark, folder, model.RETAILER, target)


def dim_course(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Course, the dimension of staff training courses."""
    return load_table(spark, folder, model.COURSE, target)


def dim_satisfaction_type(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Satisfaction_Type, the rating scale for staff job satisfaction."""
    return load_table(spark, folder, model.SATISFACTION_TYPE, target)


def dim_return_reason(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Return_Reason, the dimension of reasons for product returns."""
    return load_table(spark, folder, model.RETURN_REASON, target)


def fact_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Orders with their order method, linked to the latest seller and contact versions."""
    return load_table(spark, folder, model.ORDERS, target)


def fact_order_details(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Order_Details, the order lines, linked to the latest product version."""
    return load_table(spark, folder, model.ORDER_DETAILS, target)


def fact_returns(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Returns, the fact table of returned items."""
    return load_table(spark, folder, model.RETURNS, target)


def fact_sales_target(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Sales_Target, linked to the latest seller and product versions."""
    return load_table(spark, folder, model.SALES_TARGET, target)


def fact_sales_forecast(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Sales_Forecast from the planners' CSV files."""
    return load_table(spark, folder, model.SALES_FORECAST, target)


def fact_training(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Training: course attendance by staff member and year. It has no business key."""
    return load_table(spark, folder, model.TRAINING, target)


def fact_satisfaction(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Satisfaction: ratings by staff member and year. It has no business key."""
    return load_table(spark, folder, model.SATISFACTION, target)


def sales_target_with_amounts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Sales_Target with an extended column dictionary that keeps the year, period and amount."""
    dictionary = ColumnDictionary.from_file().extended_by(TARGET_AMOUNT_COLUMNS)
    spec = replace(
        model.SALES_TARGET,
        width=7,
        excluded=("RETAILER_name",),
        placed_after={},
        links=(),
    )
    return load_table(spark, folder, spec, target, dictionary)


def link_staff_managers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Sales_Staff with its optional self-referencing link, and return each seller's manager keys."""
    staff = load_table(spark, folder, model.SALES_STAFF.with_all_links(), target)
    return staff.select(
        "SK_SALES_STAFF_id", "SALES_STAFF_id", "MANAGER_id", "SK_MANAGER_id"
    )


def link_contacts_to_retailers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Retailer_Contact with its optional link to Retailer, and return each contact's retailer keys."""
    contacts = load_table(
        spark, folder, model.RETAILER_CONTACT.with_all_links(), target
    )
    return contacts.select(
        "SK_RETAILER_CONTACT_id", "RETAILER_CONTACT_id", "RETAILER_id", "SK_RETAILER_id"
    )


def link_forecast_to_products(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load Sales_Forecast linked to Product, renaming its surrogate key to avoid colliding with the link column."""
    spec = replace(
        model.SALES_FORECAST, key_name="SK_Sales_Forecast", links=(model.PRODUCT_LINK,)
    )
    return load_table(spark, folder, spec, target).drop(LOAD_TIME_COLUMN)
