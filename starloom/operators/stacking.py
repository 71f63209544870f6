"""Helpers to union DataFrames and stack aggregation results as rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Like ``union_all``, but prepend a column identifying each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that an empty input still produces a group. Column aggregates ignore it."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def stack_aggregates(df: DataFrame, agg_rows: Iterable[Sequence[Column]]) -> DataFrame:
    """Return one row per list of global aggregates, in a single pass. All lists must use the same aliases."""
    return df.agg(
        F.array(*(F.struct(*agg_exprs) for agg_exprs in agg_rows)).alias("lines")
    ).select(F.inline("lines"))
