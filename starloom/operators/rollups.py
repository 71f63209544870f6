"""Rollup totals for every level of a hierarchy, including an exact distinct count, which is non-additive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import total
from starloom.operators.stacking import with_null_row


def rollup_totals(
    df: DataFrame,
    levels: Sequence[str],
    measures: Mapping[str, Column],
    distinct_col: str,
    *,
    fits_window: bool,
) -> DataFrame:
    """Roll up ``df`` by ``levels``, always including a grand total row.

    Returns the level columns (null where rolled up), ``depth``, ``row_count``, the ``distinct_count``
    of ``distinct_col``, and the sum of each measure.

    Set ``fits_window`` only if no value of ``distinct_col`` has too many rows for one task. The rows are then
    shuffled once instead of once per level.
    """
    sum_cols = {"row_count": F.lit(1), **measures}
    base_df = with_null_row(
        df.select(
            *levels,
            distinct_col,
            *(expr.alias(name) for name, expr in sum_cols.items()),
        )
    )
    depth = len(levels) - F.bit_count(F.grouping_id())
    if fits_window:
        base_df = _count_first_occurrences(
            base_df, levels, distinct_col, list(sum_cols)
        )
        distinct_count = F.array(
            *(F.sum(f"_first_{prefix_len}") for prefix_len in range(len(levels) + 1))
        )[depth]
    else:
        distinct_count = F.count_distinct(distinct_col)
    totals_df = base_df.rollup(*levels).agg(
        depth.alias("depth"),
        distinct_count.alias("distinct_count"),
        *(total(name).alias(name) for name in sum_cols),
    )
    return totals_df.filter((F.col("row_count") > 0) | (F.col("depth") == 0))


def _count_first_occurrences(
    df: DataFrame, levels: Sequence[str], distinct_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate to the leaf level, with ``_first_<n>`` counting first occurrences of a value in its depth-n group.

    Each value has exactly one first occurrence in every group that contains it, so these counts are additive.
    """
    window = Window.partitionBy(distinct_col).orderBy(*levels)
    first_flags = {}
    for prefix_len in range(len(levels) + 1):
        group_key = F.struct(distinct_col, *levels[:prefix_len])
        first_flags[f"_first_{prefix_len}"] = F.isnotnull(
            distinct_col
        ) & ~group_key.eqNullSafe(F.lag(group_key).over(window))
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.count_if(name).alias(name) for name in first_flags),
    ]
    return df.withColumns(first_flags).groupBy(*levels).agg(*agg_exprs)
