"""Resolve links (surrogate foreign keys) and partition tables so that later repairs rewrite few rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_label
from starloom.operators.links import (
    UNRESOLVED,
    get_latest_surrogate_keys,
    find_resolvable_rows,
    resolve_link,
)
from starloom.operators.stacking import union_all
from starloom.parallel import run_together
from starloom.warehouse.spec import Link, TableSpec
from starloom.warehouse.store import Transaction, Snapshot

_WAITING, _SETTLED = "waiting", "settled"


@dataclass(frozen=True)
class LinkMetadata:
    """A table's enabled links and monthly partitioning column, saved in the table metadata on each load."""

    table: str
    links: tuple[Link, ...]
    filed_by: str | None

    @classmethod
    def declared(cls, spec: TableSpec) -> LinkMetadata:
        """Build the link metadata from a table spec."""
        return cls(
            spec.name, tuple(link for link in spec.links if link.enabled), spec.filed_by
        )

    @classmethod
    def recorded(cls, snapshot: Snapshot, table: str) -> LinkMetadata:
        """Read the link metadata saved by the table's last load."""
        metadata = snapshot.notes(table)
        return cls(
            table,
            tuple(Link(**link) for link in metadata.get("links", ())),
            metadata.get("filed_by"),
        )

    def record(self, txn: Transaction) -> None:
        """Save the links and partitioning column in the table metadata."""
        txn.note(
            self.table,
            links=[asdict(link) for link in self.links],
            filed_by=self.filed_by,
        )

    def links_to(self, dimension: str) -> list[Link]:
        """Return the links that reference ``dimension``."""
        return [link for link in self.links if (link.table or self.table) == dimension]

    def part(self) -> Column | None:
        """Return the partition expression, based on whether a row has unresolved links and on its period, if any."""
        if not self.links and not self.filed_by:
            return None
        pending = F.lit(_WAITING)
        resolved = F.lit(_SETTLED)
        if self.filed_by:
            pending = self.part_of_rare_rows()
            resolved = month_label(self.filed_by)
        return F.when(
            F.lit(UNRESOLVED).isin([F.col(link.name) for link in self.links]), pending
        ).otherwise(resolved)

    def part_of_rare_rows(self) -> Column | None:
        """Return the yearly partition for unresolved and rejected rows, which are too few for monthly files."""
        return (
            F.concat_ws("-", F.year(self.filed_by), F.lit(_WAITING))
            if self.filed_by
            else None
        )

    def resolve(
        self, df: DataFrame, versions_of: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Set each unresolved link to the surrogate key of the latest matching dimension version."""
        for link, keys in self._targets(versions_of).items():
            df = resolve_link(df, link.column, link.name, keys)
        return df

    def repair(self, txn: Transaction) -> None:
        """Backfill unresolved links to late-arriving dimension rows, leaving all other values unchanged."""

        def find_repairable_rows(df: DataFrame) -> DataFrame:
            targets = self._targets(txn.read).items()
            return union_all(
                find_resolvable_rows(df, link.column, link.name, keys)
                for link, keys in targets
            )

        if self.links:
            txn.rewrite(
                self.table,
                find_repairable_rows,
                partial(self.resolve, versions_of=txn.read),
                self.part(),
            )

    def _targets(
        self, versions_of: Callable[[str], DataFrame]
    ) -> Mapping[Link, DataFrame]:
        dimensions = {
            link: versions_of(link.table or self.table) for link in self.links
        }
        return {
            link: get_latest_surrogate_keys(
                dimension, link.target_column or link.column, dimension.columns[0]
            )
            for link, dimension in dimensions.items()
        }


def partitions_for_months(months: Collection[str]) -> set[str]:
    """Return the partitions of a month-partitioned table and its rejects that may contain rows for ``months``."""
    return {*months, *(f"{month[:-2]}-{_WAITING}" for month in months)}


def tables_linked_to(
    snapshot: Snapshot, dimensions: Collection[str]
) -> list[LinkMetadata]:
    """Return link metadata for every stored table that references any of ``dimensions``, whichever job loaded it."""
    all_metadata = (LinkMetadata.recorded(snapshot, table) for table in snapshot)
    return [
        metadata for metadata in all_metadata if any(map(metadata.links_to, dimensions))
    ]


def repair_links(txn: Transaction, *tables: TableSpec | LinkMetadata) -> None:
    """Backfill the given tables' unresolved links to late-arriving dimension rows."""
    all_metadata = (
        LinkMetadata.declared(table) if isinstance(table, TableSpec) else table
        for table in tables
    )
    run_together(
        txn.spark, (partial(metadata.repair, txn) for metadata in all_metadata)
    )
