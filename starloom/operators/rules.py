"""Row-level validation rules. Unlike a database, Parquet doesn't enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the reason a row can't be loaded. Null for valid rows.
REJECT_REASON = "reject_reason"


class ValidationRule(NamedTuple):
    """A rule that reports ``violation`` for ``column`` on rows where ``broken`` is true."""

    column: str
    violation: str
    broken: Column


def with_reject_reason(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add a ``reject_reason`` column listing every failed rule. An existing reason takes precedence."""
    messages = F.concat_ws(
        "; ",
        *(F.when(rule.broken, f"{rule.column}: {rule.violation}") for rule in rules),
    )
    reason = F.nullif(messages, F.lit(""))
    if REJECT_REASON in df.columns:
        reason = F.coalesce(REJECT_REASON, reason)
    return df.withColumn(REJECT_REASON, reason)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions that span many columns, such as one on ``reject_reason``.

    Pushing such a filter below a rename makes Catalyst infer a constraint for every combination of old and new
    names, doubling with each column. The ``explode`` generator acts as a pushdown barrier.
    """
    return (
        df.withColumn("_kept", F.explode(F.array(condition)))
        .filter("_kept")
        .drop("_kept")
    )


def explode_violations(df: DataFrame) -> DataFrame:
    """Explode ``reject_reason`` into rows of ``column_name`` (null if no column is named) and ``violation``."""
    violations_df = df.select(F.explode(F.split(REJECT_REASON, "; ")).alias("finding"))
    parts = F.reverse(F.split("finding", ": "))
    return violations_df.select(
        F.get(parts, 1).alias("column_name"), F.get(parts, 0).alias("violation")
    )


def violations(
    df: DataFrame, rules: Sequence[ValidationRule], *id_cols: Column | str
) -> DataFrame:
    """Return one row per input row and failed rule, with ``id_cols``, ``column_name`` and ``violation``."""
    violation_exprs = [
        F.when(rule.broken, F.array(F.lit(rule.column), F.lit(rule.violation)))
        for rule in rules
    ]
    violation_exprs.append(F.lit(None).cast("array<string>"))
    invalid_df = df.filter(F.coalesce(*violation_exprs).isNotNull())
    exploded_df = invalid_df.withColumn(
        "_finding", F.explode(F.array_compact(F.array(*violation_exprs)))
    )
    violation = F.col("_finding")
    return exploded_df.select(
        *id_cols, violation[0].alias("column_name"), violation[1].alias("violation")
    )
