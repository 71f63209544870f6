"""Streaming upserts that maintain one row per retailer contact and per retailer site."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.joins import balanced_join
from starloom.operators.versions import get_latest_version
from starloom.parallel import run_together
from starloom.plans.model import reconcile_sites
from starloom.scratch import materialize
from starloom.sources.extracts import EXTRACTED_AT
from starloom.streaming.batches import (
    apply_each_batch,
    key_range_partition,
    read_matching_rows,
)
from starloom.warehouse.store import Transaction, Warehouse, rejects_of

CURRENT_CONTACTS = "live/Current_Contacts"
RECONCILED_SITES = "live/Reconciled_Sites"


def upsert_current_contacts(
    contacts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each contact's latest version. Late-arriving older versions are ignored."""
    key = "retailer_contact_code"

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updates_df = get_latest_version(batch, key, EXTRACTED_AT)
        if CURRENT_CONTACTS in txn:
            existing_df = (
                read_matching_rows(txn, CURRENT_CONTACTS, batch, key)
                .select(key, EXTRACTED_AT)
                .toDF("code", "as_of")
            )
            updates_df = updates_df.join(
                existing_df,
                (updates_df[key] == existing_df.code)
                & (updates_df[EXTRACTED_AT] <= existing_df.as_of),
                "anti",
            )
        txn.upsert(CURRENT_CONTACTS, updates_df, key_range_partition(key))

    return apply_each_batch(contacts, warehouse, CURRENT_CONTACTS, process_batch)


def upsert_reconciled_sites(sites: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge site records from each source system as they arrive, flagging conflicts instead of failing.

    Both source records are stored alongside the merged values, so the second can be compared whenever it arrives.
    Sites have no timestamp, so conflicting records from the same system cannot be ordered: any stored record is
    kept, and the others are written to the rejects table.
    """
    key = "retailer_site_code"
    source_keys = [key, "source_system"]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        existing_df = reconcile_sites(batch.limit(0)).flagged()
        if RECONCILED_SITES in txn:
            existing_df = materialize(
                read_matching_rows(txn, RECONCILED_SITES, batch, key)
            )
        ambiguous_df = materialize(
            reconcile_sites(batch)
            .including(existing_df)
            .ambiguous_copies()
            .toDF(*source_keys)
        )
        merged_df = (
            reconcile_sites(balanced_join(batch, ambiguous_df, source_keys, "anti"))
            .including(existing_df)
            .flagged()
        )
        writes = [
            partial(txn.upsert, RECONCILED_SITES, merged_df, key_range_partition(key))
        ]
        writes.append(
            partial(
                txn.append,
                rejects_of(RECONCILED_SITES),
                balanced_join(batch, ambiguous_df, source_keys, "semi"),
            )
        )
        run_together(txn.spark, writes)

    return apply_each_batch(sites, warehouse, RECONCILED_SITES, process_batch)
