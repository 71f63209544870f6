"""Warehouse maintenance: load changed rows, replay rejected rows, and purge superseded versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.spread import is_large, plan_partitions
from starloom.operators.stacking import union_with_label
from starloom.parallel import run_together
from starloom.plans import model
from starloom.plans.loads.incremental import load_snapshot, load_year_by_year
from starloom.scratch import materialize
from starloom.sources.extracts import EXTRACTED_AT, Extracts
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.loader import Loader
from starloom.warehouse.replay import replay_rejects
from starloom.warehouse.retention import purge_versions, get_retention_status
from starloom.warehouse.spec import LOAD_TIME_COLUMN, TableSpec
from starloom.warehouse.store import Warehouse

REPLAYED_ROWS = "audit/Replayed_Rows"

_LINK_COLUMNS = {
    "product_link": model.PRODUCT_LINK,
    "staff_link": model.SELLER_LINK,
    "contact_link": model.CONTACT_LINK,
}


def load_changed_snapshots(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    earlier_snapshots: Sequence[datetime] = (
        datetime(2024, 1, 1),
        datetime(2025, 1, 1),
    ),
) -> DataFrame:
    """Load source snapshots as of each earlier timestamp, then the current snapshot, storing only the changes.

    Returns every stored row with its links and the number of columns that differ from its previous version.
    """
    warehouse = Warehouse(spark, target)
    snapshot_times = (*earlier_snapshots, None)
    with Extracts(spark, folder).snapshots(snapshot_times) as snapshots:
        for snapshot_time, extracts in zip(snapshot_times, snapshots):
            load_snapshot(
                extracts,
                warehouse,
                model.VERSIONED,
                snapshot_time or model.DEFAULT_LOAD_TIME,
            )
    stored = warehouse.snapshot()
    histories = run_together(
        spark,
        (
            partial(_version_history, stored.read(spec.name), spec)
            for spec in model.VERSIONED
        ),
    )
    return union_with_label(
        {spec.name: history for spec, history in zip(model.VERSIONED, histories)}
    )


def _version_history(rows: DataFrame, spec: TableSpec) -> DataFrame:
    link_columns = (
        (F.col(link.name) if link in spec.links else F.lit(None).cast("bigint")).alias(
            name
        )
        for name, link in _LINK_COLUMNS.items()
    )
    return rows.join(
        _get_version_changes(rows, spec), spec.surrogate_key, "left"
    ).select(
        F.col(spec.surrogate_key).alias("surrogate_key"),
        F.col(spec.business_key).alias("business_key"),
        LOAD_TIME_COLUMN,
        "changed_columns",
        *link_columns,
    )


def _get_version_changes(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the surrogate key and ``changed_columns`` for every version after a business key's first.

    For large tables, payload columns are shuffled only for keys with multiple versions.
    """
    if not is_large(rows):
        return _diff_consecutive_versions(rows, spec)
    key = spec.business_key
    version_counts = plan_partitions(rows, key).reduce(
        rows, lambda partition: partition.groupBy(key).count()
    )
    multi_version_keys = materialize(
        version_counts.filter(F.col("count") > 1).select(key)
    )
    return materialize(
        _diff_consecutive_versions(rows.join(multi_version_keys, key, "semi"), spec)
    )


def _diff_consecutive_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    payload = rows.drop(
        spec.surrogate_key, LOAD_TIME_COLUMN, *(link.name for link in spec.links)
    ).columns
    # A key has at most one row per snapshot, so window partitions stay small.
    window = Window.partitionBy(spec.business_key).orderBy(spec.surrogate_key)
    changed_count = F.expr(
        " + ".join(f"int(NOT {name} <=> previous.{name})" for name in payload)
    )
    revisions = rows.withColumn(
        "previous", F.lag(F.struct(*payload)).over(window)
    ).filter(F.isnotnull("previous"))
    return revisions.select(spec.surrogate_key, changed_count.alias("changed_columns"))


def replay_rejected_rows(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = datetime(2025, 3, 3),
) -> DataFrame:
    """Repair and append rejected rows for tables with business keys, first loading any missing from ``target``.

    Returns the audit log of all rows replayed so far, which is stored alongside the tables.
    """
    specs = [*model.VERSIONED, model.SALES_TARGET]
    sources = model.SalesSources(Extracts(spark, folder))
    warehouse = Warehouse(spark, target)
    with warehouse.draft() as txn:
        Loader(sources, model.DEFAULT_LOAD_TIME).create(
            txn, [spec for spec in specs if spec.name not in txn]
        )
    with warehouse.draft() as txn:
        audit_log = replay_rejects(
            txn, specs, sources, load_time, ColumnDictionary.from_file()
        )
        txn.append(REPLAYED_ROWS, audit_log.withColumnRenamed("version", EXTRACTED_AT))
    return txn.read(REPLAYED_ROWS)


def purge_superseded_versions(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Backfill products and order lines, purge versions superseded by ``cutoff``, and report why the rest are kept."""
    warehouse = Warehouse(spark, target)
    specs = [model.PRODUCT, model.ORDER_DETAILS]
    load_year_by_year(Extracts(spark, folder), warehouse, specs)
    with warehouse.draft() as txn:
        purge_versions(txn, specs[::-1], cutoff)
    retention_status = union_with_label(
        {spec.name: get_retention_status(txn, spec, cutoff) for spec in specs}
    )
    return retention_status.withColumnRenamed("links", "linked_lines")
