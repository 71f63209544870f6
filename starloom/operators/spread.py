"""Repartition a large table by key so that partition size stays bounded as the table grows.

Spark sizes tasks by compressed bytes, which can put millions of narrow rows in one hash table, and partially
aggregates each input split, which doesn't help when keys are nearly unique. This module sizes tasks by row count
instead. The counts are estimates that only affect partitioning: every row is processed, and results don't change.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.operators.stacking import union_all

# Target number of rows per task. A key with more rows than this is a hot key.
ROWS_PER_TASK = 500_000

# Inputs up to this total file size are too small to justify a sampling job.
SMALL_BYTES = 2 << 20

_SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class PartitionPlan:
    """Partitioning ``keys``, the number of ``tasks`` (None if one is enough) and an optional hot-key predicate."""

    keys: Sequence[str]
    tasks: int | None = None
    is_hot: Column | None = None

    def parts(self, rows: DataFrame) -> list[DataFrame]:
        """Return the rows repartitioned by key, then any hot-key rows, left unshuffled for map-side aggregation."""
        if not self.tasks:
            return [rows]
        if self.is_hot is None:
            return [rows.repartition(self.tasks, *self.keys)]
        return [
            rows.filter(~self.is_hot).repartition(self.tasks, *self.keys),
            rows.filter(self.is_hot),
        ]

    def reduce(
        self, rows: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``agg_func(rows)`` using this plan. The aggregation must not combine rows of different keys."""
        return union_all(map(agg_func, self.parts(rows)))


def plan_partitions(rows: DataFrame, key: str) -> PartitionPlan:
    """Estimate the task count and detect hot keys for a file-backed DataFrame. Reads only the key column."""
    spark = rows.sparkSession
    if not is_large(rows):
        return PartitionPlan([key])
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    key_counts_df = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    row_count, hot_keys = key_counts_df.agg(
        F.sum("_rows"), F.collect_list(F.when(is_hot_key_count("_rows"), F.struct(key)))
    ).first()
    return PartitionPlan(
        [key],
        get_task_count(spark, row_count or 0),
        null_safe_isin(key, [value for (value,) in hot_keys]) if hot_keys else None,
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the total size of the input files exceeds ``SMALL_BYTES``."""
    file_sizes = (
        files.get_uri_size_bytes(rows.sparkSession, uri) for uri in rows.inputFiles()
    )
    return any(total_bytes > SMALL_BYTES for total_bytes in accumulate(file_sizes))


def get_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the number of tasks needed for ``row_count`` rows, or None if one is enough.

    The count is at least ``spark.sql.shuffle.partitions``, so that a downstream join reuses the partitioning.
    """
    min_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return (
        max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        if min_tasks > 1
        else None
    )


def is_hot_key_count(row_count: str) -> Column:
    """Return whether the ``row_count`` column exceeds the hot-key threshold."""
    return F.col(row_count) > ROWS_PER_TASK


def null_safe_isin(name: str, values: Sequence) -> Column:
    """Return whether the column's value is in ``values``, which may include None. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.isnull(name), None in values).otherwise(
        F.col(name).isin(non_null_values)
    )
