"""Purge expired versions from otherwise append-only tables while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_ntz_literal
from starloom.operators.joins import balanced_join
from starloom.operators.stacking import union_all
from starloom.scratch import materialize, scratch_scope
from starloom.warehouse.linking import LinkMetadata, tables_linked_to
from starloom.warehouse.spec import LOAD_TIME_COLUMN, TableSpec
from starloom.warehouse.store import Transaction, Snapshot


def get_retention_status(
    snapshot: Snapshot, spec: TableSpec, cutoff: datetime
) -> DataFrame:
    """Return ``surrogate_key, business_key, Timestamp, kept_as`` and the reference count ``links`` for each row.

    A row is expired if a later version was loaded by ``cutoff``. ``kept_as`` is the retention reason: ``newest``,
    ``recent`` (not expired), ``linked``, or null if none applies. ``links`` is null if no table references this one.
    """
    key = F.col("surrogate_key")
    load_time = F.col(LOAD_TIME_COLUMN)
    df = snapshot.read(spec.name).select(
        spec.surrogate_key, spec.business_key, load_time
    )
    df = df.toDF("surrogate_key", "business_key", LOAD_TIME_COLUMN)
    cutoff_key = F.max(F.when(load_time <= timestamp_ntz_literal(cutoff), key)).alias(
        "at_cutoff"
    )
    key_stats = df.groupBy("business_key").agg(
        F.max(key).alias("newest"), cutoff_key, F.count("*").alias("versions")
    )
    df = balanced_join(df, key_stats.filter("versions > 1"), "business_key", "left")

    fk_dfs = [
        snapshot.read(metadata.table).select(F.col(link.name).alias("surrogate_key"))
        for metadata in tables_linked_to(snapshot, [spec.name])
        for link in metadata.links_to(spec.name)
    ]
    ref_count = F.lit(None).cast("bigint")
    if fk_dfs:
        df = df.join(union_all(fk_dfs).groupBy(key).count(), "surrogate_key", "left")
        ref_count = F.zeroifnull("count")
    retention_reason = (
        F.when(key == F.coalesce("newest", key), "newest")
        .when(key >= F.coalesce("at_cutoff", key), "recent")
        .when(ref_count > 0, "linked")
    )
    return df.select(
        key,
        "business_key",
        load_time,
        retention_reason.alias("kept_as"),
        ref_count.alias("links"),
    )


def purge_versions(
    txn: Transaction, specs: Sequence[TableSpec], cutoff: datetime
) -> None:
    """Delete rows with no retention reason in ``get_retention_status``. List facts before their dimensions.

    Only files containing those rows are rewritten. Remaining rows are unchanged, so surrogate keys may have gaps.
    """
    with scratch_scope(txn.spark):
        for spec in specs:
            expired = get_retention_status(txn, spec, cutoff).filter(
                F.isnull("kept_as")
            )
            expired_keys = materialize(
                expired.select(F.col("surrogate_key").alias(spec.surrogate_key))
            )
            join_expired = partial(
                balanced_join, right=expired_keys, on=spec.surrogate_key
            )
            partition = LinkMetadata.recorded(txn, spec.name).part()
            txn.rewrite(
                spec.name,
                partial(join_expired, how="semi"),
                partial(join_expired, how="anti"),
                partition,
            )
