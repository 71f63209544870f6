"""Normalize missing-value placeholders in source data to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import nan_to_null
from starloom.functions.text import MISSING_MARKERS, is_missing_marker
from starloom.operators.columns import quoted


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns({name: nan_to_null(F.col(quoted(name))) for name in float_cols})
        if float_cols
        else df
    )


def nullify_missing_markers(
    df: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Replace missing-value markers with null in every string column. Other values are not trimmed.

    If ``count_as`` is set, add a column of that name with the number of values replaced in each row.
    """
    string_cols = {
        name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    is_missing = {
        name: is_missing_marker(column, markers) for name, column in string_cols.items()
    }
    updates = {
        name: F.when(~is_missing[name], column) for name, column in string_cols.items()
    }
    if count_as:
        updates[count_as] = sum(
            (F.when(condition, 1).otherwise(0) for condition in is_missing.values()),
            F.lit(0),
        )
    return df.withColumns(updates)
