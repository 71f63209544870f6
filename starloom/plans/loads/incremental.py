"""Incremental loads that append to or upsert into warehouse tables instead of overwriting them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.links import UNRESOLVED
from starloom.operators.versions import classify_merge_outcomes
from starloom.plans.model import (
    DEFAULT_CUTOFF,
    DEFAULT_LOAD_TIME,
    ORDER_DETAILS,
    PRODUCT,
    SalesSources,
)
from starloom.scratch import materialize
from starloom.sources.extracts import EXTRACTED_AT, VERSIONED_TABLES, Extracts
from starloom.warehouse.conform import Sources
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.linking import repair_links, tables_linked_to
from starloom.warehouse.loader import Loader
from starloom.warehouse.spec import TableSpec
from starloom.warehouse.store import Transaction, Warehouse

CURRENT_ORDERS = "Current_Orders"


def load_batch(
    extracts: Extracts,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    batch_id: str,
    load_time: datetime,
    dictionary: ColumnDictionary | None = None,
) -> None:
    """Append one batch of extracts and repair unresolved links to its rows, in a single commit.

    The batch must include complete lookup tables and sites, since its rows are joined to them. The load is
    idempotent: a batch that has already been loaded is skipped.
    """
    with _append_transaction(warehouse, specs) as txn:
        Loader(SalesSources(extracts), load_time, dictionary).append(
            txn, specs, batch_id
        )


def load_snapshot(
    extracts: Extracts,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    load_time: datetime,
    dictionary: ColumnDictionary | None = None,
) -> None:
    """Load a full snapshot like ``load_batch``, appending each key's current row only if it is new or has changed."""
    current = {
        name: extracts.current(name)
        for name in VERSIONED_TABLES
        if any(spec.source == name for spec in specs)
    }
    with _append_transaction(warehouse, specs) as txn:
        Loader(
            _sources_with_overrides(current, extracts), load_time, dictionary
        ).append(txn, specs, changed_only=True)


def load_year_by_year(
    extracts: Extracts, warehouse: Warehouse, specs: Sequence[TableSpec]
) -> None:
    """Backfill history with one batch per extraction year, using the end of that year as the load time.

    Each table stores a high-water mark per year, so a rerun appends only newer extracts.
    """
    # Without any extracts, one empty batch still creates the tables.
    latest_by_year = extracts.latest_by_year(*(spec.source for spec in specs)) or {
        DEFAULT_LOAD_TIME.year: {}
    }
    for year, latest_by_source in latest_by_year.items():
        snapshot, watermark_key, new_rows_by_source = (
            warehouse.snapshot(),
            f"extracted_in_{year}_until",
            {},
        )
        for spec in specs:
            df = extracts.of_year(year).table(spec.source)
            watermark = snapshot.notes(spec.name).get(watermark_key) or ""
            if (
                spec.name not in snapshot
                or latest_by_source.get(spec.source, "") > watermark
            ):
                is_after_watermark = F.col(EXTRACTED_AT) > F.lit(watermark).cast(
                    "timestamp_ntz"
                )
                new_rows_by_source[spec.source] = (
                    df.filter(is_after_watermark) if watermark else df
                )
        pending_specs = [spec for spec in specs if spec.source in new_rows_by_source]
        with _append_transaction(warehouse, pending_specs) as txn:
            Loader(
                _sources_with_overrides(new_rows_by_source, extracts),
                datetime(year + 1, 1, 1),
            ).append(txn, pending_specs)
            for spec in pending_specs:
                txn.note(
                    spec.name, **{watermark_key: latest_by_source.get(spec.source)}
                )


@contextmanager
def _append_transaction(
    warehouse: Warehouse, specs: Sequence[TableSpec]
) -> Iterator[Transaction]:
    """Open a transaction for appending to these tables, and repair unresolved links to them before committing."""
    with warehouse.draft() as txn:
        referencing_tables = tables_linked_to(txn, [spec.name for spec in specs])
        yield txn
        repair_links(txn, *referencing_tables)


def _sources_with_overrides(
    overrides: Mapping[str, DataFrame], extracts: Extracts
) -> Sources:
    return lambda name: (
        overrides[name] if name in overrides else SalesSources(extracts)(name)
    )


def append_product_versions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build Product by yearly appends. Surrogate keys keep incrementing; a re-extracted product gets a new version."""
    warehouse = Warehouse(spark, target)
    load_year_by_year(Extracts(spark, folder), warehouse, [PRODUCT])
    return warehouse.read(PRODUCT.name).select(
        "SK_PRODUCT_id",
        "Timestamp",
        "PRODUCT_id",
        "PRODUCT_name",
        "PRODUCT_TYPE_id",
        "PRODUCT_PRODUCTION_COST_money",
        "PRODUCT_MARGIN_percentage",
    )


def incremental_line_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build Product and Order_Details by yearly appends. A line keeps the product version it was first linked to."""
    warehouse = Warehouse(spark, target)
    load_year_by_year(Extracts(spark, folder), warehouse, [PRODUCT, ORDER_DETAILS])
    return warehouse.read(ORDER_DETAILS.name).select(
        "SK_ORDER_DETAIL_id",
        "Timestamp",
        "ORDER_DETAIL_id",
        "PRODUCT_id",
        "QUANTITY_number",
        "SK_PRODUCT_id",
    )


def relink_late_products(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Relink order lines whose product arrived after ``cutoff``, and return each link before and after the repair."""
    warehouse = Warehouse(spark, target)
    with warehouse.draft() as initial_txn:
        Loader(SalesSources(Extracts(spark, folder, before=cutoff)), cutoff).create(
            initial_txn, [PRODUCT]
        )
        Loader(SalesSources(Extracts(spark, folder)), DEFAULT_LOAD_TIME).append(
            initial_txn, [ORDER_DETAILS]
        )
    with warehouse.draft() as repair_txn:
        Loader(
            SalesSources(Extracts(spark, folder, since=cutoff)), DEFAULT_LOAD_TIME
        ).append(repair_txn, [PRODUCT])
        repair_links(repair_txn, ORDER_DETAILS)

    # Only unresolved links can change, so only those are read from the initial load.
    key = ORDER_DETAILS.surrogate_key
    link = F.col("SK_PRODUCT_id")
    unresolved = (
        initial_txn.read(ORDER_DETAILS.name)
        .filter(link == UNRESOLVED)
        .select(key, link.alias("old_link"))
    )
    lines = repair_txn.read(ORDER_DETAILS.name).join(unresolved, key, "left")
    return lines.select(
        key,
        "ORDER_DETAIL_id",
        "PRODUCT_id",
        F.coalesce("old_link", link).alias("key_before"),
        link,
    )


def upsert_current_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store orders as of ``cutoff``, upsert the later extracts, and return each order with its merge outcome."""
    warehouse = Warehouse(spark, target)
    existing = warehouse.publish(
        CURRENT_ORDERS, Extracts(spark, folder, before=cutoff).current("order_header")
    )
    updates = materialize(Extracts(spark, folder, since=cutoff).current("order_header"))
    with warehouse.draft() as txn:
        txn.merge(CURRENT_ORDERS, updates, ["order_number"])

    outcomes = classify_merge_outcomes(
        existing, updates, "order_number", ignore=[EXTRACTED_AT]
    )
    return (
        txn.read(CURRENT_ORDERS)
        .join(outcomes, "order_number", "left")
        .fillna({"outcome": "untouched"})
    )
