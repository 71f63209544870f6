"""Column expressions for parsing raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the field after it. An unclosed quote extends to the end of the line. The quantifiers
# are possessive, so matching takes linear time and constant stack space regardless of line length.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on commas outside double quotes.

    Unlike ``from_csv``, this keeps every field, so lines with too few or too many fields can be detected.
    """
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a field, trimming spaces both inside and outside the enclosing quotes."""
    trimmed = F.trim(field)
    is_quoted = (
        trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) > 1)
    )
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, F.trim(unquoted)).otherwise(trimmed)
