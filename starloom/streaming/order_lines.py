"""Load order lines continuously and monitor their data quality."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import month_label
from starloom.functions.numbers import total
from starloom.operators.stacking import union_all
from starloom.plans.model import ORDER_DETAILS
from starloom.sources.extracts import EXTRACTED_AT
from starloom.streaming.batches import (
    apply_each_batch,
    get_batch_bounds,
    deduplicate_batch,
)
from starloom.warehouse.linking import partitions_for_months
from starloom.warehouse.loader import Loader
from starloom.warehouse.store import Transaction, Warehouse, rejects_of

# Order_Details plus the extraction timestamp, which is used to detect duplicate deliveries.
LIVE_LINES = replace(
    ORDER_DETAILS,
    name="live/Order_Details",
    carried=(EXTRACTED_AT,),
    filed_by=EXTRACTED_AT,
)
WEEKLY_DELIVERIES = "live/Weekly_Deliveries"


def load_order_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each order line version once, after validating it, assigning a surrogate key and linking it to Product."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_df = _get_new_rows(txn, batch)
        Loader(lambda source: new_df, datetime.now(UTC)).append(txn, [LIVE_LINES])

    return apply_each_batch(lines, warehouse, LIVE_LINES.name, process_batch)


def _get_new_rows(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop rows that were already loaded or rejected.

    Only the batch's month partitions are scanned, filtered to its range of keys and extraction timestamps.
    For a nightly batch this leaves very few rows to compare, regardless of table size.
    """
    if LIVE_LINES.name not in txn:
        return batch.distinct()
    dedup_keys = ["order_detail_code", EXTRACTED_AT]
    months, range_filter = get_batch_bounds(
        batch, month_label(EXTRACTED_AT), *dedup_keys
    )
    existing_dfs = (
        txn.read(name, partitions_for_months(months))
        for name in (LIVE_LINES.name, rejects_of(LIVE_LINES.name))
    )
    seen_df = union_all(
        df.select(LIVE_LINES.business_key, EXTRACTED_AT).toDF(*dedup_keys)
        for df in existing_dfs
    )
    return deduplicate_batch(batch, seen_df.filter(range_filter), dedup_keys)


def monitor_deliveries(
    lines: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count delivered rows and data quality issues per extraction week (Monday to Sunday).

    Each batch is pre-aggregated by product before the product lookup, then added to the stored weekly totals. A
    streaming aggregation would have to join first, with adaptive query execution disabled, so a best-selling
    product would skew the join by sending all its rows to one task.
    """
    known_products = products.select(
        "product_number", F.lit(True).alias("is_known")
    ).distinct()
    has_product = F.col("product_number").isNotNull()
    row_count = F.col("row_count")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        product_counts = batch.groupBy(
            F.trunc(EXTRACTED_AT, "week").alias("week_start"), "product_number"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias(
                "bad_quantity"
            ),
        )
        counts = product_counts.join(known_products, "product_number", "left").select(
            "week_start",
            "row_count",
            F.when(~has_product, row_count).alias("no_product"),
            F.when(has_product & F.col("is_known").isNull(), row_count).alias(
                "unknown_product"
            ),
            "bad_quantity",
        )
        if WEEKLY_DELIVERIES in txn:
            counts = counts.unionByName(txn.read(WEEKLY_DELIVERIES))
        sums = (total(name).alias(name) for name in counts.drop("week_start").columns)
        txn.replace(WEEKLY_DELIVERIES, counts.groupBy("week_start").agg(*sums))

    return apply_each_batch(lines, warehouse, WEEKLY_DELIVERIES, process_batch)
