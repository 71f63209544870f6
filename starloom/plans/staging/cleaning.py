"""Cleaned and derived columns that are not part of the default load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import source_date
from starloom.functions.text import MISSING_MARKERS, full_name
from starloom.operators.missing import nullify_missing_markers
from starloom.operators.numbering import number_rows
from starloom.operators.stacking import union_with_label
from starloom.sources.extracts import EXTRACTED_AT, Extracts, get_business_key

_PEOPLE = {"staff": "sales_staff", "contact": "retailer_contact"}

_DATE_COLUMNS = {
    "order_header": "order_date",
    "returned_item": "return_date",
    "product": "introduction_date",
    "sales_staff": "date_hired",
}


def normalize_missing_markers(
    spark: SparkSession, folder: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers such as N/A with null in all contact rows, and count replacements per row."""
    return nullify_missing_markers(
        Extracts(spark, folder).table("retailer_contact"), markers, count_as="cleared"
    )


def person_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current full name of every seller and contact."""
    extracts = Extracts(spark, folder)
    name_col = full_name("first_name", "last_name").alias("full_name")
    names_by_kind = {
        kind: extracts.current(table).select(
            F.col(get_business_key(table)).alias("person_code"), name_col
        )
        for kind, table in _PEOPLE.items()
    }
    return union_with_label(names_by_kind, "person_kind")


def typed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current row's raw date string and its parsed date, which is null if parsing fails."""
    extracts = Extracts(spark, folder)
    raw_dates = {
        table: extracts.current(table)
        .select(get_business_key(table), column)
        .toDF("business_key", "date_text")
        for table, column in _DATE_COLUMNS.items()
    }
    return union_with_label(raw_dates).withColumn(
        "date_value", source_date(F.col("date_text"))
    )


def order_row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Assign zero-based row numbers, by extraction time, to the order rows that have a known order method."""
    extracts = Extracts(spark, folder)
    orders = extracts.table("order_header").join(
        extracts.lookup("order_method"), "order_method_code"
    )
    order_versions = orders.select("order_number", EXTRACTED_AT, "order_method_en")
    return number_rows(
        order_versions, [EXTRACTED_AT, "order_number"], "SURROGATE_KEY", start=0
    )
