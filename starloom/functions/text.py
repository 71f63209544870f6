"""Column expressions for strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that the source systems and spreadsheets use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN", "None")

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def is_missing_marker(
    text: Column | str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Check whether the trimmed string exactly matches a missing-value marker."""
    return F.trim(text).isin(*markers)


def folded(text: Column | str) -> Column:
    """Trim and lowercase the string. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def name_skeleton(name: Column | str) -> Column:
    """Build a fuzzy match key from a name's first letter and remaining consonants, collapsing consecutive repeats.

    Spellings that differ in case, spacing, punctuation, vowels or common accents share a key. Names with no letters
    yield null.
    """
    letters = F.regexp_replace(
        F.translate(F.lower(name), _ACCENTED, _UNACCENTED), r"\P{L}+", ""
    )
    consonants = F.regexp_replace(letters, r"(?<=.)[aeiouy]", "")
    return F.nullif(F.regexp_replace(consonants, r"(.)(?=\1)", ""), F.lit(""))


def digits_only(text: Column | str) -> Column:
    """Strip everything except ASCII digits. Return null if there are none."""
    return F.nullif(F.regexp_replace(text, "[^0-9]+", ""), F.lit(""))
