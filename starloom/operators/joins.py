"""Equi-joins that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side that it determines is small enough, and
otherwise shuffles both sides and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import total
from starloom.operators.columns import (
    keep_columns,
    quoted,
    rename_columns,
    require_columns,
    require_distinct_names,
)
from starloom.operators.spread import PartitionPlan, is_large
from starloom.operators.stacking import stack_aggregates


class LookupStep(NamedTuple):
    """One lookup in a snowflake schema. ``table`` is unique on the join key ``on``."""

    name: str
    table: DataFrame
    on: str


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named columns so that adaptive query execution (AQE) can always split skewed partitions.

    ``how`` is inner, left, semi or anti. The result has the left columns, then the non-key right columns.
    """
    return _join(
        left,
        right,
        [on] if isinstance(on, str) else on,
        how,
        nulls_match,
        _force_shuffle_key,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    plan: PartitionPlan,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``balanced_join``, using the keys and task count of ``plan`` and salting hot keys across all tasks.

    AQE only splits a partition once it is very large. Here the left rows of a hot key are salted by a hash of
    ``row_id``, and its right rows are replicated per salt value. A small right side is left for Spark to broadcast.
    """
    keys = list(plan.keys)
    if not plan.tasks or not is_large(right):
        return balanced_join(left, right, keys, how)
    if plan.is_hot is not None:
        num_salts = F.when(plan.is_hot, plan.tasks).otherwise(1)
        left = left.withColumn(
            "_share", F.pmod(F.xxhash64(row_id), num_salts).cast("int")
        )
        right = right.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys.append("_share")
    return _join(
        left.repartition(plan.tasks, *keys), right, keys, how, False, quoted
    ).drop("_share")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    key_expr: Callable[[str], str],
) -> DataFrame:
    require_columns(left, keys, "the left side")
    require_columns(right, keys, "the right side")
    if not nulls_match:
        # Spark normally pushes these filters down itself, but can't infer them from every join key expression.
        keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
        left = left.where(keys_not_null) if how in ("inner", "semi") else left
        right = right.where(keys_not_null)
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{key_expr(key)} {equality_op} {key_expr(alias)}"
        for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())
    require_distinct_names(joined.columns)
    return joined


def _force_shuffle_key(name: str) -> str:
    """Wrap a join key in a no-op expression that matches no upstream or downstream partitioning.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. A side that was just grouped by the key, such as a dimension reduced to its latest
    versions, would skip that shuffle and process the hot key in a single task.
    """
    return f"greatest({quoted(name)}, {quoted(name)})"


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    nulls_match: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join two DataFrames, adding suffixes to overlapping non-key columns.

    The join is null-safe by default, as in a pandas merge. Duplicate keys multiply rows. The keys are compared
    directly, so with ``nulls_match=False`` a filter on a key is pushed down to both sides. If a side was just
    grouped by the key, prefer ``balanced_join``.
    """
    overlapping = (set(left.columns) & set(right.columns)) - set(on)
    left = rename_columns(left, {name: name + suffixes[0] for name in overlapping})
    right = rename_columns(right, {name: name + suffixes[1] for name in overlapping})
    return _join(left, right, on, "inner", nulls_match, quoted)


def flatten(df: DataFrame, steps: Sequence[LookupStep]) -> DataFrame:
    """Denormalize ``df`` by joining each lookup in order. Rows with a null or unmatched join key are dropped."""
    for step in steps:
        df = balanced_join(df, step.table, step.on)
    return df


def count_flatten_losses(df: DataFrame, steps: Sequence[LookupStep]) -> DataFrame:
    """Count the rows dropped by each step of ``flatten``, in one pass over the distinct join key combinations.

    Returns ``step_no, lookup_name, rows_in, lost_null_code, lost_no_match, rows_out``.
    """
    join_keys = {step.on for step in steps}
    key_counts = df.groupBy(*keep_columns(df, join_keys).columns).count()
    reaches_step = F.lit(True)
    step_aggregates = []
    for step_no, step in enumerate(steps, start=1):
        match_col = f"_found_{step_no}"
        lookup = keep_columns(step.table, join_keys).withColumn(match_col, F.lit(True))
        key_counts = balanced_join(key_counts, lookup, step.on, "left")
        has_key = F.col(step.on).isNotNull()
        has_match = F.col(match_col).isNotNull()
        conditions = {
            "rows_in": reaches_step,
            "lost_null_code": reaches_step & ~has_key,
            "lost_no_match": reaches_step & has_key & ~has_match,
            "rows_out": reaches_step & has_match,
        }
        counts = [
            total(F.when(condition, F.col("count"))).alias(name)
            for name, condition in conditions.items()
        ]
        step_aggregates.append(
            [
                F.lit(step_no).alias("step_no"),
                F.lit(step.name).alias("lookup_name"),
                *counts,
            ]
        )
        reaches_step = conditions["rows_out"]
    return stack_aggregates(key_counts, step_aggregates)
