"""Column expressions for numbers and numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_integer_text(text: Column) -> Column:
    """Check that the string is only ASCII digits with an optional minus sign. Spark's cast is far more permissive."""
    return text.rlike(r"\A-?[0-9]+\z")


def is_decimal_text(text: Column) -> Column:
    """Check that the entire string is an integer, optionally followed by a decimal point and more digits."""
    return text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string as an integer. Return null if it is malformed or overflows ``data_type``."""
    return F.when(is_integer_text(text), text.try_cast(data_type))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(number), number)


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive.

    Both operands are cast first, because dividing two high-precision decimals keeps only six decimal places.
    """
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
