"""Operators for tables that hold multiple versions of each key.

``order`` names the non-null column that orders a key's versions. Rows with the same key and order
value are assumed to be duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.operators.missing import nullify_nans
from starloom.operators.numbering import number_rows
from starloom.operators.skew import WINDOW_LIMIT, fits_window
from starloom.operators.spread import plan_partitions
from starloom.operators.stacking import union_all


def get_latest_version(
    rows: DataFrame, key: str, order: str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest version of each key, plus any ``extra_aggs`` computed over all of its rows.

    Using an aggregation reduces hot keys before the shuffle and allows column pruning. In a large table, the
    other keys are repartitioned first to bound the number of keys per task.
    """
    return get_latest_from_parts(
        plan_partitions(rows, key).parts(rows), key, order, *extra_aggs
    )


def get_latest_from_parts(
    parts: Sequence[DataFrame], key: str, order: str, *extra_aggs: Column
) -> DataFrame:
    """Like ``get_latest_version``, for input already partitioned into DataFrames with disjoint keys."""
    latest_cols = [
        F.max_by(name, order).alias(name) for name in parts[0].columns if name != key
    ]
    return union_all(part.groupBy(key).agg(*latest_cols, *extra_aggs) for part in parts)


def build_validity_intervals(
    rows: DataFrame, key: str, order: str, window_limit: int = WINDOW_LIMIT
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no, valid_from, valid_to, is_current``, dropping unchanged versions.

    ``valid_to`` is exclusive, and null for the current version. NaN is treated as null.
    """
    value_cols = [name for name in rows.columns if name not in (key, order)]
    history = _VersionHistory(rows, key, order, window_limit)
    versions_df = history.with_neighbour(nullify_nans(rows).distinct(), value_cols, -1)
    changed_df = versions_df.filter(
        ~F.struct(*value_cols).eqNullSafe(F.col("_neighbour"))
    ).drop("_neighbour")
    return history.with_version_no(
        history.with_neighbour(changed_df, [order], 1)
    ).select(
        key,
        "version_no",
        F.col(order).alias("valid_from"),
        F.col("_neighbour")[order].alias("valid_to"),
        F.col("_neighbour").isNull().alias("is_current"),
        *value_cols,
    )


def build_change_log(
    rows: DataFrame, key: str, order: str, window_limit: int = WINDOW_LIMIT
) -> DataFrame:
    """Return one row per column value that changed from the previous version.

    The output has the key and ``changed_at, column_name, old_value, new_value``, with values cast to string.
    """
    value_cols = [name for name in rows.columns if name not in (key, order)]
    history = _VersionHistory(rows, key, order, window_limit)
    versions_df = history.with_neighbour(rows.distinct(), value_cols, -1).filter(
        F.col("_neighbour").isNotNull()
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_neighbour")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in value_cols
    ]
    unpivoted_df = versions_df.select(
        key, F.col(order).alias("changed_at"), F.inline(F.array(*comparisons))
    )
    return unpivoted_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def upsert_by_key(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``batch_df`` into ``target_df``, matching keys with null-safe equality."""
    join_condition = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"batch.{name}")) for name in key
    ]
    return (
        target_df.alias("stored")
        .join(batch_df.alias("batch"), join_condition, "anti")
        .unionByName(batch_df)
    )


def classify_merge_outcomes(
    target_df: DataFrame, batch_df: DataFrame, key: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Return each batch key's ``outcome`` if merged into ``target_df``: inserted, updated or unchanged."""
    record = F.struct(*(name for name in batch_df.columns if name not in ignore))
    joined_df = batch_df.select(key, record.alias("new")).join(
        target_df.select(key, record.alias("old")), key, "left"
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(key, outcome.alias("outcome"))


class _VersionHistory:
    """Lead/lag and version numbering, using a window if every key fits in one task and row-number joins otherwise."""

    def __init__(
        self, rows: DataFrame, key: str, order: str, window_limit: int
    ) -> None:
        self._key, self._order = key, order
        self._window = (
            Window.partitionBy(key).orderBy(order)
            if fits_window(rows, key, window_limit)
            else None
        )

    def with_neighbour(
        self, versions_df: DataFrame, columns: Sequence[str], offset: int
    ) -> DataFrame:
        """Add a ``_neighbour`` struct of ``columns`` from the version ``offset`` rows ahead, or null if none exists."""
        if self._window is not None:
            return versions_df.withColumn(
                "_neighbour", F.lead(F.struct(*columns), offset).over(self._window)
            )
        numbered_df = number_rows(versions_df, [self._key, self._order], "_place")
        shifted_df = numbered_df.select(
            self._key,
            (F.col("_place") - offset).alias("_place"),
            F.struct(*columns).alias("_neighbour"),
        )
        return numbered_df.join(shifted_df, [self._key, "_place"], "left").drop(
            "_place"
        )

    def with_version_no(self, versions_df: DataFrame) -> DataFrame:
        """Add ``version_no``, numbering each key's versions from 1."""
        if self._window is not None:
            return versions_df.withColumn(
                "version_no", F.row_number().over(self._window)
            )
        numbered_df = number_rows(versions_df, [self._key, self._order], "_place")
        key_offsets_df = numbered_df.groupBy(self._key).agg(
            F.min("_place").alias("_first")
        )
        version_no = (F.col("_place") - F.col("_first") + 1).cast("int")
        joined_df = balanced_join(numbered_df, key_offsets_df, self._key)
        return joined_df.withColumn("version_no", version_no).drop("_place", "_first")
