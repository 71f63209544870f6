"""Helpers for naming and adding operator columns alongside the caller's columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until no column name in ``df`` ends with it, ignoring case."""
    while any(name.lower().endswith(candidate.lower()) for name in df.columns):
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_to_column: Mapping[str, str]
) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct once regardless of downstream filters.

    Predicate pushdown through a plain projection would re-evaluate the expression in a second Python worker per task.
    Wrapping it in ``explode`` prevents this, because filters on a generator's output are not pushed down.
    """
    temp_col = unique_column_name(df, "computed")
    fields = {name: F.col(temp_col)[field] for field, name in field_to_column.items()}
    return (
        df.withColumn(temp_col, F.explode(F.array(struct_expr)))
        .withColumns(fields)
        .drop(temp_col)
    )
