"""Change detection between a full source snapshot and the stored warehouse table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.errors import StarloomError
from starloom.operators.joins import balanced_join
from starloom.operators.rules import REJECT_REASON, filter_without_pushdown
from starloom.operators.spread import is_large, plan_partitions
from starloom.operators.versions import get_latest_version
from starloom.scratch import materialize
from starloom.warehouse.conform import Conformed
from starloom.warehouse.store import Snapshot, rejects_of

# Spark stores decimals up to this precision in 8 bytes, and wider ones in 24.
_LONG_DIGITS = 18


def without_unchanged(stored: Snapshot, table: Conformed) -> Conformed:
    """Drop rows whose converted payload matches their key's latest stored version, and previously rejected rows.

    The comparison is null-safe and strings must match exactly. Business keys must be unique in the source snapshot.
    """
    spec = table.spec
    if not spec.business_key:
        raise StarloomError(
            f"{spec.name} has no business key by which to compare snapshots"
        )
    if spec.name not in stored:
        return table
    changes = _changed_or_rejected(stored, table)
    # Several downstream steps read the changes, and each would otherwise recompute the comparison.
    changes = materialize(changes) if is_large(stored.read(spec.name)) else changes
    accepted, rejected = (
        filter_without_pushdown(changes, check(REJECT_REASON))
        for check in (F.isnull, F.isnotnull)
    )
    if rejects_of(spec.name) in stored:
        existing_rejects = (
            stored.read(rejects_of(spec.name)).select(*table.payload).distinct()
        )
        rejected = balanced_join(
            rejected, existing_rejects, table.payload, "anti", nulls_match=True
        )
    return replace(table, rows=accepted.unionByName(rejected))


def _changed_or_rejected(stored: Snapshot, table: Conformed) -> DataFrame:
    """Return new, changed or rejected rows. The join reuses the snapshot's partitioning by key from deduplication."""
    spec = table.spec
    stored_df = stored.read(table.spec.name)
    stored_types = {
        name: stored_df.schema[name].dataType
        for name in table.payload
        if name != spec.business_key
    }
    new_schema = table.rows.select(*table.stored_columns()).schema
    old_cols, new_cols = [], []
    for name, dtype in stored_types.items():
        is_wide = (
            isinstance(dtype, DecimalType)
            and dtype.precision > _LONG_DIGITS >= dtype.scale
        )
        for cols, value in (
            (old_cols, F.col(name)),
            (new_cols, table.stored_value(name)),
        ):
            cols += (
                _compact_decimal(value, dtype)
                if is_wide and dtype == new_schema[name].dataType
                else [value]
            )
    aliases = [f"_stored_{i}" for i in range(len(old_cols))]
    versions = stored_df.select(spec.business_key, spec.surrogate_key, *old_cols).toDF(
        "_stored_key", "_version", *aliases
    )
    if plan_partitions(versions, "_stored_key").is_hot is not None:
        versions = get_latest_version(versions, "_stored_key", "_version")

    incoming = table.rows.withColumn("_key", table.stored_value(spec.business_key))
    joined = incoming.join(versions, F.col("_key") == F.col("_stored_key"), "left")
    joined = joined.withColumn(
        "_newest", F.max("_version").over(Window.partitionBy("_key"))
    )
    payload = F.struct(*(col.alias(alias) for col, alias in zip(new_cols, aliases)))
    is_unchanged = F.isnotnull("_version") & payload.eqNullSafe(F.struct(*aliases))
    should_keep = F.col("_version").eqNullSafe(F.col("_newest")) & (
        F.isnotnull(REJECT_REASON) | ~is_unchanged
    )
    return filter_without_pushdown(joined, should_keep).drop(
        "_key", "_newest", *versions.columns
    )


def _compact_decimal(value: Column, dtype: DecimalType) -> list[Column]:
    """Losslessly encode a wide decimal to reduce shuffle size: as a narrow decimal if it fits, else as a string."""
    narrow = value.try_cast(DecimalType(_LONG_DIGITS, dtype.scale).simpleString())
    return [narrow, F.when(narrow.isNull(), value.cast("string"))]
