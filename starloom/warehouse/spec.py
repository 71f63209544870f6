"""Declarative specs for warehouse tables.

A stored table's columns are its surrogate key, the load time, the payload (business key first), and one
surrogate foreign key per link. The business key is required but not unique: each ingested record is a version.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

LOAD_TIME_COLUMN = "Timestamp"


@dataclass(frozen=True)
class Lookup:
    """An inner join that enriches a table with columns from ``source``, using ``on`` as the join key.

    ``rename`` disambiguates columns that share a name but differ in meaning across sources.
    """

    source: str
    on: str
    rename: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Link:
    """A surrogate foreign key from ``column`` to the latest version of the referenced row.

    ``table`` defaults to the declaring table (a self-reference), and ``target_column`` to ``column``. If
    ``enabled`` is false, the link column is created but left unresolved.
    """

    column: str
    table: str | None = None
    target_column: str | None = None
    enabled: bool = True

    @property
    def name(self) -> str:
        """The name of the surrogate foreign key column."""
        return f"SK_{self.column}"


@dataclass(frozen=True)
class TableSpec:
    """Defines how a warehouse table is built.

    Attributes:
        name: The target table name.
        source: The name of the source that provides the table's rows.
        width: The expected number of payload columns; the load fails on a mismatch.
        business_key: The warehouse column name of the source's key, if it has one.
        versioned_by: The source column that orders a key's versions. Surrogate keys are assigned in order of
            business key and then this column or, if unset, in order of all payload columns.
        lookups: The lookup joins to apply, in order.
        excluded: Warehouse columns to omit even though the dictionary maps them.
        placed_after: Column order overrides, mapping a payload column to the column it should follow.
        links: The surrogate foreign keys.
        carried: Passthrough source columns, stored unchanged after the payload.
        filed_by: A passthrough time column used to partition the table by month, enabling partition pruning.
        key_name: Overrides the default surrogate key column name.
    """

    name: str
    source: str
    width: int
    business_key: str | None = None
    versioned_by: str | None = None
    lookups: tuple[Lookup, ...] = ()
    excluded: tuple[str, ...] = ()
    placed_after: Mapping[str, str] = field(default_factory=dict)
    links: tuple[Link, ...] = ()
    carried: tuple[str, ...] = ()
    filed_by: str | None = None
    key_name: str | None = None

    def __post_init__(self) -> None:
        if any(link.name.lower() == self.surrogate_key.lower() for link in self.links):
            raise ValueError(
                f"{self.surrogate_key} can't be both a link and the key of {self.name}"
            )

    @property
    def surrogate_key(self) -> str:
        """The name of the table's surrogate key column."""
        return self.key_name or f"SK_{self.business_key or self.name}"

    def with_all_links(self) -> TableSpec:
        """Return a copy of this spec with all links enabled."""
        return replace(
            self, links=tuple(replace(link, enabled=True) for link in self.links)
        )
