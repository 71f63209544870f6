"""Gapless global row numbers and running totals, without moving all rows to a single partition.

The rows are range-partitioned, sorted and materialized once. Only one summary per partition is collected, and
a row's number is its position in its partition plus the row count of all preceding partitions. Because the
partitions are materialized, a retried task sees the same rows in the same positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal
from starloom.functions.numbers import total
from starloom.scratch import materialize

_ORIGIN = "_origin"
_RANGE = "_range"
_SERIAL = "_serial"
_SKIPPED = "_skipped"


@dataclass(frozen=True)
class NumberingResult:
    """The numbered rows and the skipped rows, with their counts."""

    numbered: DataFrame
    numbered_count: int
    skipped: DataFrame
    skipped_count: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column that counts from ``start`` in the given order. Ties get consecutive numbers."""
    partitioned = _range_partition_and_sort(df, order_by)
    return partitioned.select(
        _global_row_number(_summarize_partitions(partitioned), start).alias(output_col),
        *df.columns,
    )


def number_rows_except(
    df: DataFrame,
    skip_condition: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> NumberingResult:
    """Like ``number_rows`` in ascending order, but split off the rows matching ``skip_condition`` in the same pass."""
    is_included = ~F.col(_SKIPPED)
    # Skipped rows sort first. Spark sorts fastest on a high-cardinality leading key, so instead of
    # sorting by the flag first, use null as the first sort key for those rows.
    first_key, *other_keys = (
        F.col(key) if isinstance(key, str) else key for key in order_by
    )
    flagged = df.withColumn(_SKIPPED, skip_condition.eqNullSafe(True))
    partitioned = _range_partition_and_sort(
        flagged, [F.when(is_included, first_key), is_included, *other_keys]
    )
    summaries = _summarize_partitions(
        partitioned, F.count_if(_SKIPPED).alias("skipped")
    )
    skipped_count = sum(summary.skipped for summary in summaries)
    return NumberingResult(
        numbered=partitioned.filter(is_included).select(
            _global_row_number(summaries, start - skipped_count).alias(output_col),
            *df.columns,
        ),
        numbered_count=sum(summary.size for summary in summaries) - skipped_count,
        skipped=partitioned.filter(~is_included).drop(_RANGE, _SERIAL, _SKIPPED),
        skipped_count=skipped_count,
    )


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``place`` (a 1-based row number) and the ``running_total`` and ``grand_total`` of ``value_col``."""
    partitioned = _range_partition_and_sort(df, order_by)
    summaries = _summarize_partitions(partitioned, total(value_col).alias("subtotal"))
    sum_type = df.agg(F.sum(value_col)).dtypes[0][1]
    with localcontext(prec=60):
        *prefix_sums, grand_total = accumulate(
            (summary.subtotal for summary in summaries), initial=0
        )
    offset = _lookup_by_partition(
        {
            summary[_RANGE]: str(amount)
            for summary, amount in zip(summaries, prefix_sums)
        },
        "string",
    )
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_SERIAL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_running_total = F.sum(F.coalesce(value_col, F.lit(0))).over(running_window)
    return partitioned.select(
        *df.columns,
        _global_row_number(summaries, 1).alias("place"),
        (offset.cast(sum_type) + local_running_total)
        .cast(sum_type)
        .alias("running_total"),
        F.lit(str(grand_total)).cast(sum_type).alias("grand_total"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Break ties by input partition ID so that a skewed sort key is spread over several partitions. Unlike a
    # random salt, it is deterministic across task retries.
    partitioned = df.withColumn(_ORIGIN, F.spark_partition_id()).repartitionByRange(
        *order_by, _ORIGIN
    )
    ordered = partitioned.drop(_ORIGIN).sortWithinPartitions(*order_by)
    position_cols = {
        _RANGE: F.spark_partition_id(),
        _SERIAL: F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_cols))


def _summarize_partitions(partitioned: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row per partition, in order, with its row count, first serial number and ``extra_aggs``."""
    base_aggs = F.count("*").alias("size"), F.min(_SERIAL).alias("first_serial")
    return sorted(partitioned.groupBy(_RANGE).agg(*base_aggs, *extra_aggs).collect())


def _global_row_number(summaries: Sequence[Row], start: int) -> Column:
    partition_starts = accumulate(
        (summary.size for summary in summaries), initial=start
    )
    offsets = {
        summary[_RANGE]: first - summary.first_serial
        for summary, first in zip(summaries, partition_starts)
    }
    return F.col(_SERIAL) + _lookup_by_partition(offsets, "bigint")


def _lookup_by_partition(values: Mapping[int, object], data_type: str) -> Column:
    """Return a column that looks up each row's range partition ID in ``values``."""
    dense_values = [
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    ]
    return F.get(array_literal(dense_values, data_type), _RANGE)
