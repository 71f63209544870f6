"""The sales star schema: seven dimensions, seven fact tables and the five foreign key links between them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import rename_columns
from starloom.operators.reconcile import Reconciliation, reconcile
from starloom.sources.csv_files import FORECAST, parse_lines
from starloom.sources.extracts import (
    EXTRACTED_AT,
    LOOKUP_COLUMNS,
    STAFF_RECORD_COLUMNS,
    Extracts,
)
from starloom.warehouse.spec import Link, Lookup, TableSpec

# Load time for jobs that aren't given one. It is fixed so that runs are reproducible.
DEFAULT_LOAD_TIME = datetime(2025, 3, 2)

# Default boundary between the initial and incremental extracts for jobs that load in two steps.
DEFAULT_CUTOFF = datetime(2024, 1, 1)

SYSTEMS = ("sales", "crm")


def reconcile_sites(sites: DataFrame) -> Reconciliation:
    """Reconcile the sales and CRM records in ``retailer_site`` by site code."""
    sales, crm = (
        sites.filter(F.col("source_system") == system).drop("source_system")
        for system in SYSTEMS
    )
    return reconcile(sales, crm, "retailer_site_code", SYSTEMS)


def reconcile_countries(extracts: Extracts) -> Reconciliation:
    """Reconcile sales and CRM countries. The only shared attribute is the name, under different column names."""
    sales = rename_columns(extracts.lookup("sales_country"), {"country": "country_en"})
    return reconcile(sales, extracts.lookup("crm_country"), "country_code", SYSTEMS)


@dataclass(frozen=True)
class SalesSources:
    """Resolves the source names used in the table specs below against a folder of extracts."""

    extracts: Extracts

    def __call__(self, name: str) -> DataFrame | Reconciliation:
        if name == "retailer_site":
            return reconcile_sites(self.extracts.table(name))
        if name == "country":
            return reconcile_countries(self.extracts)
        if name == "forecast":
            return parse_lines(self.extracts.table("csv_lines"), FORECAST)
        if name in STAFF_RECORD_COLUMNS:
            records = self.extracts.table("staff_records").filter(
                F.col("source_table") == name
            )
            return records.select(*STAFF_RECORD_COLUMNS[name])
        return (
            self.extracts.lookup(name)
            if name in LOOKUP_COLUMNS
            else self.extracts.table(name)
        )


_COUNTRY = Lookup("country", on="country_code")
_TERRITORY = Lookup("sales_territory", on="sales_territory_code")

PRODUCT = TableSpec(
    "Product",
    source="product",
    width=12,
    business_key="PRODUCT_id",
    versioned_by=EXTRACTED_AT,
    lookups=(
        Lookup("product_type", on="product_type_code"),
        Lookup("product_line", on="product_line_code"),
    ),
)

SALES_STAFF = TableSpec(
    "Sales_Staff",
    source="sales_staff",
    width=23,
    business_key="SALES_STAFF_id",
    versioned_by=EXTRACTED_AT,
    lookups=(Lookup("sales_branch", on="sales_branch_code"), _COUNTRY, _TERRITORY),
    links=(Link("MANAGER_id", target_column="SALES_STAFF_id", enabled=False),),
)

RETAILER_CONTACT = TableSpec(
    "Retailer_Contact",
    source="retailer_contact",
    width=23,
    business_key="RETAILER_CONTACT_id",
    versioned_by=EXTRACTED_AT,
    lookups=(Lookup("retailer_site", on="retailer_site_code"), _COUNTRY, _TERRITORY),
    placed_after={
        "ADDRESS2_address": "ACTIVE_INDICATOR_bool",
        "POSTAL_ZONE_code": "ADDRESS2_address",
    },
    links=(Link("RETAILER_id", "Retailer", enabled=False),),
)

RETAILER = TableSpec(
    "Retailer",
    source="retailer",
    width=22,
    business_key="RETAILER_id",
    versioned_by=EXTRACTED_AT,
    lookups=(
        Lookup("retailer_headquarters", on="retailer_codemr"),
        Lookup("retailer_type", on="retailer_type_code"),
        Lookup(
            "retailer_segment",
            on="segment_code",
            rename={"language": "segment_language"},
        ),
        Lookup("country", on="country_code", rename={"language": "country_language"}),
        _TERRITORY,
    ),
    placed_after={"COUNTRY_LANGUAGE_code": "SALES_TERRITORY_id"},
)

COURSE = TableSpec("Course", source="course", width=2, business_key="COURSE_id")

SATISFACTION_TYPE = TableSpec(
    "Satisfaction_Type",
    source="satisfaction_type",
    width=2,
    business_key="SATISFACTION_TYPE_id",
)

RETURN_REASON = TableSpec(
    "Return_Reason", source="return_reason", width=2, business_key="RETURN_REASON_id"
)

PRODUCT_LINK = Link("PRODUCT_id", PRODUCT.name)
SELLER_LINK = Link("SALES_STAFF_id", SALES_STAFF.name)
CONTACT_LINK = Link("RETAILER_CONTACT_id", RETAILER_CONTACT.name)

ORDERS = TableSpec(
    "Orders",
    source="order_header",
    width=7,
    business_key="ORDER_TABLE_id",
    versioned_by=EXTRACTED_AT,
    lookups=(Lookup("order_method", on="order_method_code"),),
    # The site is derived from the contact, and the branch from the seller.
    excluded=("RETAILER_SITE_id", "SALES_BRANCH_id"),
    links=(CONTACT_LINK, SELLER_LINK),
)

ORDER_DETAILS = TableSpec(
    "Order_Details",
    source="order_details",
    width=7,
    business_key="ORDER_DETAIL_id",
    versioned_by=EXTRACTED_AT,
    links=(PRODUCT_LINK,),
)

RETURNS = TableSpec(
    "Returns",
    source="returned_item",
    width=5,
    business_key="RETURNS_id",
    versioned_by=EXTRACTED_AT,
)

SALES_TARGET = TableSpec(
    "Sales_Target",
    source="sales_target",
    width=5,
    business_key="TARGET_id",
    placed_after={"RETAILER_name": "RETAILER_id"},
    links=(SELLER_LINK, PRODUCT_LINK),
)

# The business key is the product, so ``SK_PRODUCT_id`` is this table's own surrogate key, not a foreign key.
SALES_FORECAST = TableSpec(
    "Sales_Forecast", source="forecast", width=4, business_key="PRODUCT_id"
)

TRAINING = TableSpec("Training", source="training", width=3)

SATISFACTION = TableSpec("Satisfaction", source="satisfaction", width=3)

DIMENSIONS = (
    PRODUCT,
    SALES_STAFF,
    RETAILER,
    RETAILER_CONTACT,
    COURSE,
    SATISFACTION_TYPE,
    RETURN_REASON,
)
FACTS = (
    ORDERS,
    ORDER_DETAILS,
    RETURNS,
    SALES_TARGET,
    SALES_FORECAST,
    TRAINING,
    SATISFACTION,
)

# In dependency order: every table comes after the tables it can reference.
TABLES = {spec.name: spec for spec in (*DIMENSIONS, *FACTS)}

# Tables whose sources deliver a new version of a row whenever it changes.
VERSIONED = tuple(spec for spec in TABLES.values() if spec.versioned_by)
