"""Rename, select, cast and validate columns.

Column names are matched case-sensitively here. Spark's ``drop`` and ``withColumnsRenamed`` are
case-insensitive, and many warehouse column names differ from their source names only by case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from starloom.errors import StarloomError


class MissingColumnError(StarloomError):
    """Raised when a required column is missing from a step's input."""


class DuplicateColumnError(StarloomError):
    """Raised when an operation would produce duplicate column names."""


class ColumnCountError(StarloomError):
    """Raised when a table's column count differs from the declared count."""


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, names: Iterable[str], label: str = "the input"
) -> DataFrame:
    """Validate that ``df`` contains all the named columns and return it unchanged."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(f"{label} lacks {', '.join(missing)}")
    return df


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise if there are duplicate names, comparing case-insensitively as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise DuplicateColumnError(
            f"more than one column would be named {', '.join(duplicates)}"
        )


def require_column_count(
    df: DataFrame, expected_count: int, label: str = "the table"
) -> DataFrame:
    """Validate that ``df`` has exactly ``expected_count`` columns and return it. Does not trigger a Spark job."""
    if len(df.columns) != expected_count:
        raise ColumnCountError(
            f"{label} needs {expected_count} columns but has {len(df.columns)}: {df.columns}"
        )
    return df


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Apply all renames simultaneously. Unmapped columns keep their names, and unused entries are ignored."""
    names = [new_names.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df if names == df.columns else df.toDF(*names)


def keep_columns(df: DataFrame, allowed: Collection[str]) -> DataFrame:
    """Select only the allowed columns, preserving their order in ``df``."""
    selected = [name for name in df.columns if name in allowed]
    return df if selected == df.columns else df.selectExpr(*map(quoted, selected))


def exclude_columns(
    df: DataFrame, names: Collection[str], *, strict: bool = False
) -> DataFrame:
    """Drop the named columns. Missing columns are ignored unless ``strict`` is set."""
    if strict:
        require_columns(df, names)
    return keep_columns(df, set(df.columns) - set(names))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types, filling missing columns with null.

    An invalid cast or a fractional value in an integer column fails the job to prevent silent data loss.
    """

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        value = F.col(quoted(field.name))
        if df.schema[field.name].dataType == field.dataType:
            return value
        cast_value = value.try_cast(field.dataType)
        is_valid = cast_value.isNotNull()
        if isinstance(field.dataType, IntegralType):
            is_valid &= cast_value == value.try_cast("double")
        error_message = F.concat(
            F.lit(f"{field.name} can't hold "), value.cast("string")
        )
        return F.when(value.isNull() | is_valid, cast_value).otherwise(
            F.raise_error(error_message)
        )

    return df.select(*(cast_field(field).alias(field.name) for field in schema))
