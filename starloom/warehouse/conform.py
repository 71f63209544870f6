"""Bring source rows into the shape that a warehouse table declares. Nothing here runs a job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import (
    exclude_columns,
    keep_columns,
    quoted,
    rename_columns,
    require_columns,
    require_column_count,
)
from starloom.operators.joins import LookupStep, flatten
from starloom.operators.missing import nullify_nans
from starloom.operators.reconcile import Reconciliation
from starloom.operators.rules import REJECT_REASON, ValidationRule, with_reject_reason
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.spec import TableSpec

# Gives the rows of a named source, or both copies of one that two systems hold.
Sources = Callable[[str], DataFrame | Reconciliation]


@dataclass(frozen=True)
class Conformed:
    """A table's rows under their warehouse names, each with its ``reject_reason``.

    The values are still as delivered, so that a rejected row shows what was wrong with it.
    """

    spec: TableSpec
    dictionary: ColumnDictionary
    rows: DataFrame
    payload: list[str]

    def stored_value(self, name: str) -> Column:
        """A payload column, converted to the type of its suffix."""
        return self.dictionary.type_of(name).convert(
            F.col(quoted(name)), self.rows.schema[name].dataType
        )

    def stored_columns(self) -> list[Column | str]:
        """The converted payload, followed by the carried columns."""
        return [
            *(self.stored_value(name).alias(name) for name in self.payload),
            *self.spec.carried,
        ]

    def key_order(self) -> list[Column]:
        """The order in which the rows get their surrogate keys. Only copies tie, so a rerun gives the same."""
        if self.spec.versioned_by:
            content = F.expr(f"xxhash64({', '.join(map(quoted, self.payload))})")
            return [
                self.stored_value(self.payload[0]),
                F.col(self.spec.versioned_by),
                content,
            ]
        return [self.stored_value(name) for name in self.payload]

    def accepted(self) -> DataFrame:
        """The rows that a load would store, without surrogate keys."""
        return self.rows.filter(F.col(REJECT_REASON).isNull()).select(
            *self.stored_columns()
        )


def conform(
    spec: TableSpec, sources: Sources, dictionary: ColumnDictionary
) -> Conformed:
    """Flatten, rename and check a table's rows. Raise at once if its columns aren't as declared."""
    wanted = {*dictionary.names, *(lookup.on for lookup in spec.lookups)}
    steps = [
        step._replace(table=keep_columns(step.table, wanted))
        for step in lookup_steps(spec, sources)
    ]
    rows = nullify_nans(
        rename_columns(
            flatten(source_rows(sources, spec.source), steps), dictionary.names
        )
    )
    rows = exclude_columns(rows, spec.excluded)

    keys = [spec.business_key] if spec.business_key else []
    mapped = require_column_count(
        keep_columns(rows, set(dictionary.names.values())), spec.width, spec.name
    )
    require_columns(mapped, [*keys, *(link.column for link in spec.links)], spec.name)
    payload = keys + [name for name in mapped.columns if name not in keys]
    for name, predecessor in spec.placed_after.items():
        payload.remove(name)
        payload.insert(payload.index(predecessor) + 1, name)

    rules = [ValidationRule(key, "missing_key", F.col(key).isNull()) for key in keys]
    rules += dictionary.rules_for(rows, {name: name for name in payload})
    return Conformed(spec, dictionary, with_reject_reason(rows, rules), payload)


def source_rows(sources: Sources, name: str) -> DataFrame:
    """A source's rows. For one that two systems hold, these are the merged rows that aren't in conflict."""
    source = sources(name)
    return source.merged() if isinstance(source, Reconciliation) else source


def lookup_steps(spec: TableSpec, sources: Sources) -> list[LookupStep]:
    """The table's declared lookups, each with its rows."""
    return [
        LookupStep(
            lookup.source,
            rename_columns(source_rows(sources, lookup.source), lookup.rename),
            lookup.on,
        )
        for lookup in spec.lookups
    ]
