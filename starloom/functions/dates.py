"""Column expressions for dates, which arrive from the source systems as strings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null unless the entire string is a valid date."""
    return F.when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("date"))


def source_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``d-M-yyyy`` date. Return null unless the entire string is a valid date."""
    year_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN), year_first.try_cast("date")
    ).otherwise(iso_date(text))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null unless the year is 1 to 9999 and the month 1 to 12."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def month_index(date_col: Column | str) -> Column:
    """Return a month index that is continuous across years, with every January a multiple of 12."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(date_col: Column | str) -> Column:
    """Format the year and month as a string such as 202401, for use in directory names."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("string")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would shift the timestamp by the system time zone's offset."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )
