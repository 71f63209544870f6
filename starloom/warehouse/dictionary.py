"""The column dictionary, which defines the source columns to load and their warehouse names and types."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.operators.columns import quoted
from starloom.operators.rules import ValidationRule
from starloom.warehouse.types import SUFFIX_TYPES, ColumnType

DEFAULT_DICTIONARY_FILE = resources.files(__package__) / "column_dictionary.json"


class MissingSuffixError(StarloomError):
    """Raised when a warehouse column name has no type suffix."""


class UnknownSuffixError(StarloomError):
    """Raised when a warehouse column name has an unrecognized type suffix."""


@dataclass(frozen=True)
class ColumnDictionary:
    """Maps source columns to warehouse names, and name suffixes to types. Unmapped columns aren't loaded."""

    names: Mapping[str, str]
    types: Mapping[str, ColumnType] = field(default_factory=SUFFIX_TYPES.copy)

    def __post_init__(self) -> None:
        for name in self.names.values():
            self.type_of(name)

    @classmethod
    def from_file(cls, file: str | Traversable | None = None) -> ColumnDictionary:
        """Load a source-to-warehouse column mapping from a JSON file. Defaults to the packaged dictionary."""
        return cls(_read_column_mapping(file or DEFAULT_DICTIONARY_FILE))

    def extended_by(self, file: str | Traversable) -> ColumnDictionary:
        """Return a copy with the mappings in ``file`` merged in, overriding existing entries."""
        return replace(self, names={**self.names, **_read_column_mapping(file)})

    def with_types(self, **types: ColumnType) -> ColumnDictionary:
        """Return a copy with the given suffix types overridden, e.g. ``with_types(date=CalendarDate())``."""
        return replace(self, types={**self.types, **types})

    def type_of(self, warehouse_name: str) -> ColumnType:
        """Return the column type declared by the suffix after the name's last underscore."""
        _, underscore, suffix = warehouse_name.rpartition("_")
        if not underscore:
            raise MissingSuffixError(f"{warehouse_name} has no type suffix")
        if suffix not in self.types:
            raise UnknownSuffixError(
                f"{warehouse_name} ends in none of {', '.join(self.types)}"
            )
        return self.types[suffix]

    def rules_for(
        self, df: DataFrame, warehouse_names: Mapping[str, str]
    ) -> list[ValidationRule]:
        """Build the validation rules for storing columns of ``df`` under the given warehouse names."""
        rules = []
        for column in df.schema:
            if column.name in warehouse_names:
                column_type = self.type_of(warehouse_names[column.name])
                conditions = column_type.violations(
                    F.col(quoted(column.name)), column.dataType
                )
                rules += [
                    ValidationRule(column.name, violation, expr)
                    for violation, expr in conditions.items()
                ]
        return rules


def _read_column_mapping(file: str | Traversable) -> dict[str, str]:
    entries = json.loads(
        (Path(file) if isinstance(file, str) else file).read_text(encoding="utf-8")
    )
    entries.pop("$comment", None)
    return entries
