"""Reconcile an entity's records from two source systems, reporting conflicts instead of resolving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.errors import StarloomError
from starloom.operators.columns import quoted, require_columns
from starloom.operators.missing import nullify_nans
from starloom.operators.stacking import stack_aggregates


class ConflictError(StarloomError):
    """Raised when two systems have different values for the same key and column."""


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    sides: tuple[str, str] = ("left", "right"),
) -> Reconciliation:
    """Match the records of both DataFrames on ``key``.

    Values are compared exactly, NaN is treated as null and exact duplicates are removed. A key with multiple
    distinct rows on one side fails the job, since the row to compare is ambiguous.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        require_columns(df, [key], f"the {side} side")
        fields_sql = ", ".join(quoted(name) for name in df.columns if name != key)
        return nullify_nans(df).selectExpr(
            quoted(key), f"struct({fields_sql}) AS {quoted(side)}"
        )

    _require_comparable(left, right)
    combined_df = pack_values(left, sides[0]).unionByName(
        pack_values(right, sides[1]), allowMissingColumns=True
    )
    return Reconciliation(combined_df)


def _require_comparable(left: DataFrame, right: DataFrame) -> None:
    """Reject shared columns with incompatible types, so that implicit casting never makes 1 equal '1'."""
    for name in (name for name in left.columns if name in right.columns):
        left_type = left.schema[name].dataType
        right_type = right.schema[name].dataType
        if left_type != right_type and not (
            isinstance(left_type, NumericType) and isinstance(right_type, NumericType)
        ):
            raise TypeError(
                f"{name} is {left_type.simpleString()} on one side and {right_type.simpleString()} on the other"
            )


class Reconciliation:
    """Records from two source systems, paired by key.

    ``combined_df`` has the key and one struct per side, which is null if the row has no data for that side.
    A single aggregation reduces it to one row per key, so duplicates are removed before the shuffle.

    Attributes:
        key: The name of the key column.
        sides: The names of the two systems.
        columns: The left side's non-key columns, followed by the right-only columns sorted by name.
        shared_columns: The subset of ``columns`` present on both sides.
    """

    def __init__(self, combined_df: DataFrame) -> None:
        self._parts = combined_df
        self.key, *self.sides = combined_df.columns
        columns_by_side = {
            side: combined_df.schema[side].dataType.fieldNames() for side in self.sides
        }
        left_cols, right_cols = columns_by_side.values()
        self.columns = left_cols + sorted(set(right_cols) - set(left_cols))
        self.shared_columns = [name for name in left_cols if name in right_cols]
        self._values = {
            name: [
                f"{quoted(side)}.{quoted(name)}"
                for side in self.sides
                if name in columns_by_side[side]
            ]
            for name in self.columns
        }
        self._pairs = combined_df.groupBy(self.key).agg(
            *map(self._only_copy, self.sides)
        )

    def including(self, flagged_df: DataFrame) -> Reconciliation:
        """Return a new reconciliation that also includes the records from an earlier ``flagged`` result."""
        return Reconciliation(
            self._parts.unionByName(flagged_df.select(self.key, *self.sides))
        )

    def ambiguous_copies(self) -> DataFrame:
        """Return each key and ``side`` with multiple distinct rows, which would make every other result fail."""
        ambiguous_sides = (
            F.when(F.min(side) != F.max(side), side) for side in self.sides
        )
        sides_df = self._parts.groupBy(self.key).agg(
            F.array_compact(F.array(*ambiguous_sides)).alias("sides")
        )
        return sides_df.select(self.key, F.explode("sides").alias("side"))

    def merged(self, *, strict: bool = False) -> DataFrame:
        """Return one row per conflict-free key, coalescing the values of both sides.

        Conflicting keys are reported by ``conflicts``. If ``strict``, any conflict raises ``ConflictError``.
        """
        if strict:
            self.require_agreement()
        merged_exprs = (
            f"{self._either(name)} AS {quoted(name)}" for name in self.columns
        )
        return self._pairs.filter(f"{self._conflict_count()} = 0").selectExpr(
            quoted(self.key), *merged_exprs
        )

    def flagged(self) -> DataFrame:
        """Return one row per key with its ``status``, ``conflict_count``, merged columns and both source records.

        Conflicting columns are set to null.
        """
        left, right = self.sides
        conflict_count = F.expr(self._conflict_count())
        status = (
            F.when(F.isnull(right), f"{left}_only")
            .when(F.isnull(left), f"{right}_only")
            .when(conflict_count > 0, "conflict")
            .otherwise("merged")
        )
        status_cols = status.alias("status"), conflict_count.alias("conflict_count")
        merged_exprs = (
            f"if({self._disagree(name)}, NULL, {self._either(name)}) AS {quoted(name)}"
            for name in self.columns
        )
        return self._pairs.select(
            self.key, *status_cols, *map(F.expr, merged_exprs), *self.sides
        )

    def conflicts(self) -> DataFrame:
        """Return one row per conflicting key and ``column_name``, with each side's value cast to string."""
        values_sql = ", ".join(
            f"CAST(array({', '.join(self._values[name])}) AS array<string>)"
            for name in self.columns
        )
        conflict_flags_sql = ", ".join(map(self._disagree, self.columns))
        return (
            self._pairs.filter(f"{self._conflict_count()} > 0")
            .selectExpr("*", f"posexplode(array({values_sql})) AS (_place, _texts)")
            .filter(f"array({conflict_flags_sql})[_place]")
            .select(
                self.key,
                F.get(F.lit(self.columns), "_place").alias("column_name"),
                *(
                    F.get("_texts", index).alias(f"{side}_value")
                    for index, side in enumerate(self.sides)
                ),
            )
        )

    def require_agreement(self) -> None:
        """Raise ``ConflictError`` for the first conflicting column, if there is one."""
        conflict_counts = dict(
            self.conflicts().groupBy("column_name").count().collect()
        )
        for name in self.shared_columns:
            if name in conflict_counts:
                systems = " and ".join(self.sides)
                raise ConflictError(
                    f"{systems} disagree on {name} for {conflict_counts[name]} value(s) of {self.key}"
                )

    def coverage(self) -> DataFrame:
        """For each shared column, count the keys whose values match, conflict, or are null on one or both sides."""
        agg_rows = []
        for name in self.shared_columns:
            left, right = self._values[name]
            conditions = {
                "agree": f"{left} = {right}",
                "conflict": f"{left} <> {right}",
                f"{self.sides[0]}_only": f"{left} IS NOT NULL AND {right} IS NULL",
                f"{self.sides[1]}_only": f"{left} IS NULL AND {right} IS NOT NULL",
                "neither": f"{left} IS NULL AND {right} IS NULL",
            }
            counts = (
                F.expr(f"count_if({condition}) AS {quoted(label)}")
                for label, condition in conditions.items()
            )
            agg_rows.append([F.lit(name).alias("column_name"), *counts])
        return stack_aggregates(self._pairs, agg_rows)

    def _only_copy(self, side: str) -> Column:
        min_record, max_record = F.min(side), F.max(side)
        error_message = F.format_string(
            f"the {side} side has differing rows for {self.key} %s", self.key
        )
        return (
            F.when(min_record.eqNullSafe(max_record), max_record)
            .otherwise(F.raise_error(error_message))
            .alias(side)
        )

    def _either(self, name: str) -> str:
        return f"coalesce({', '.join(self._values[name])})"

    def _disagree(self, name: str) -> str:
        return (
            f"({' <> '.join(self._values[name])}) IS TRUE"
            if name in self.shared_columns
            else "false"
        )

    def _conflict_count(self) -> str:
        return " + ".join(f"int({self._disagree(name)})" for name in self.columns)
