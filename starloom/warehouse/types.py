"""Warehouse column types and their conversion and validation rules."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from starloom.functions.dates import source_date
from starloom.functions.numbers import parse_integer


class ColumnType(Protocol):
    """The type declared by a column name suffix. Nulls convert to null and always pass validation."""

    def convert(self, value: Column, source_type: DataType) -> Column:
        """Convert a source value to the warehouse type."""

    def violations(self, value: Column, source_type: DataType) -> dict[str, Column]:
        """Map each violation type to the condition that detects it."""


@dataclass(frozen=True)
class Text:
    """A string of at most ``limit`` characters, or unbounded if no limit is set."""

    limit: int | None = None

    def convert(self, value: Column, source_type: DataType) -> Column:
        return value if isinstance(source_type, StringType) else value.cast("string")

    def violations(self, value: Column, source_type: DataType) -> dict[str, Column]:
        return (
            {"too_long": F.length(self.convert(value, source_type)) > self.limit}
            if self.limit
            else {}
        )


@dataclass(frozen=True)
class WholeNumber:
    """An ``int`` or ``bigint``. Fractional values are rejected rather than truncated."""

    data_type: str

    def convert(self, value: Column, source_type: DataType) -> Column:
        if source_type.simpleString() == self.data_type:
            return value
        if isinstance(source_type, NumericType):
            return F.when(
                value.try_cast(self.data_type) == value, value.try_cast(self.data_type)
            )
        return parse_integer(value.cast("string"), self.data_type)

    def violations(self, value: Column, source_type: DataType) -> dict[str, Column]:
        if source_type.simpleString() == self.data_type:
            return {}
        violation = (
            "out_of_range" if isinstance(source_type, IntegralType) else "not_integer"
        )
        return {violation: _is_cast_failure(value, self.convert(value, source_type))}


@dataclass(frozen=True)
class FixedPoint:
    """A decimal. Values are rounded to ``scale`` (half away from zero) and must then fit ``precision``."""

    precision: int
    scale: int

    def convert(self, value: Column, source_type: DataType) -> Column:
        return value.try_cast(DecimalType(self.precision, self.scale).simpleString())

    def violations(self, value: Column, source_type: DataType) -> dict[str, Column]:
        cast_failed = _is_cast_failure(value, self.convert(value, source_type))
        if isinstance(source_type, NumericType):
            return {"out_of_range": cast_failed}
        is_number = value.try_cast("double").isNotNull()
        return {
            "out_of_range": cast_failed & is_number,
            "not_number": cast_failed & ~is_number,
        }


@dataclass(frozen=True)
class Flag:
    """A boolean parsed from 0, 1, true or false."""

    def convert(self, value: Column, source_type: DataType) -> Column:
        if isinstance(source_type, NumericType):
            return F.when(value.isin(0, 1), value == 1)
        normalized = F.lower(value.cast("string"))
        return F.when(normalized.isin("1", "true"), True).when(
            normalized.isin("0", "false"), False
        )

    def violations(self, value: Column, source_type: DataType) -> dict[str, Column]:
        return {
            "not_boolean": _is_cast_failure(value, self.convert(value, source_type))
        }


@dataclass(frozen=True)
class CalendarDate:
    """A parsed date, as an alternative to the default of storing dates as raw source strings."""

    def convert(self, value: Column, source_type: DataType) -> Column:
        return source_date(value.cast("string"))

    def violations(self, value: Column, source_type: DataType) -> dict[str, Column]:
        return {"not_date": _is_cast_failure(value, self.convert(value, source_type))}


def _is_cast_failure(value: Column, converted: Column) -> Column:
    return value.isNotNull() & converted.isNull()


# Maps each warehouse column name suffix to its type and size limit.
SUFFIX_TYPES: dict[str, ColumnType] = {
    "address": Text(80),
    "bool": Flag(),
    "char": Text(1),
    "code": Text(40),
    "date": Text(30),
    "description": Text(),
    "id": WholeNumber("bigint"),
    "image": Text(60),
    "money": FixedPoint(19, 4),
    "name": Text(80),
    "number": WholeNumber("int"),
    "percentage": FixedPoint(12, 12),
    "phone": Text(30),
}
