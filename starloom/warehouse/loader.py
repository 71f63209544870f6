"""Load warehouse tables: validate rows, assign surrogate keys, resolve foreign keys and write the results."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.functions.dates import timestamp_ntz_literal
from starloom.operators.links import unresolved_link
from starloom.operators.numbering import number_rows_except
from starloom.operators.reconcile import Reconciliation
from starloom.operators.rules import REJECT_REASON, filter_without_pushdown
from starloom.parallel import run_together
from starloom.scratch import scratch_scope
from starloom.warehouse.changes import without_unchanged
from starloom.warehouse.conform import Conformed, Sources, conform
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.linking import LinkMetadata
from starloom.warehouse.spec import LOAD_TIME_COLUMN, TableSpec
from starloom.warehouse.store import (
    Transaction,
    Warehouse,
    conflicts_table_name,
    cluster_by_partition,
    rejects_of,
)


class RejectedRowsError(StarloomError):
    """Raised when rows fail validation during a strict load."""


@dataclass(frozen=True)
class _KeyedTable:
    """A table's new rows in the target schema, with links not yet resolved, and its rejected rows."""

    spec: TableSpec
    rows: DataFrame
    last_key: int
    rejected: DataFrame
    rejected_count: int


class Loader:
    """Loads tables from ``sources``, stamping every row with the same ``load_time``.

    Invalid rows and reconciliation conflicts are written to quarantine tables. If ``strict``, either
    fails the load before any table is written.
    """

    def __init__(
        self,
        sources: Sources,
        load_time: datetime,
        dictionary: ColumnDictionary | None = None,
        *,
        strict: bool = False,
    ) -> None:
        self._sources = cache(sources)
        self._load_time = load_time
        self._dictionary = dictionary or ColumnDictionary.from_file()
        self._strict = strict

    def create(self, draft: Transaction, specs: Sequence[TableSpec]) -> None:
        """Load new tables. Raise if any of them already exists."""
        for spec in specs:
            draft.require_absent(spec.name)
        self.refresh(draft, specs)

    def refresh(self, draft: Transaction, specs: Sequence[TableSpec]) -> None:
        """Overwrite only the given tables with a full load.

        Surrogate keys restart at 1, so a dimension should be refreshed together with the facts that reference it.
        """
        self._load(draft, specs, keep_stored=False)

    def append(
        self,
        draft: Transaction,
        specs: Sequence[TableSpec],
        batch: str | None = None,
        *,
        changed_only: bool = False,
    ) -> None:
        """Append rows as new versions, continuing the existing surrogate key sequence.

        Tables that have already loaded ``batch`` are skipped. If ``changed_only``, the sources are treated as a
        full snapshot, and only rows that differ from their key's latest version are appended.
        """
        loaded_batches = {
            spec.name: draft.notes(spec.name).get("batches", []) for spec in specs
        }
        pending = [spec for spec in specs if batch not in loaded_batches[spec.name]]
        self._load(draft, pending, keep_stored=True, changed_only=changed_only)
        if batch is not None:
            for spec in pending:
                draft.note(spec.name, batches=[*loaded_batches[spec.name], batch])

    def refresh_resumably(
        self,
        warehouse: Warehouse,
        specs: Sequence[TableSpec],
        source_fingerprint: str,
        on_written: Callable[[TableSpec], None] | None = None,
    ) -> None:
        """Like ``refresh``, but checkpoint each table so that rerunning an interrupted load skips completed tables.

        Readers see the old tables until all new ones are complete. A rerun resumes only with the same settings and
        ``source_fingerprint``, which identifies the source data. Dimensions must come before their facts.
        ``on_written`` is called after a table is written and before it is checkpointed.
        """
        settings = (
            source_fingerprint,
            self._load_time,
            self._dictionary,
            self._strict,
            list(specs),
        )
        load_id = hashlib.sha256(repr(settings).encode()).hexdigest()
        with warehouse.draft() as draft:
            completed = draft.resume(load_id) & {spec.name for spec in specs}
            attempt = 1 + max(
                (draft.notes(name)["attempt"] for name in completed), default=0
            )
            remaining = [spec for spec in specs if spec.name not in completed]
            if self._strict:
                self._check_without_writing(draft.spark, remaining)
            for spec in remaining:
                self.refresh(draft, [spec])
                if on_written:
                    on_written(spec)
                draft.note(spec.name, attempt=attempt)
                draft.hold(load_id)

    def _check_without_writing(
        self, spark: SparkSession, specs: Sequence[TableSpec]
    ) -> None:
        run_together(
            spark,
            (
                source.require_agreement
                for source in self._reconciled_sources(spark, specs).values()
            ),
        )
        checked = {
            spec.name: conform(spec, self._sources, self._dictionary).rows
            for spec in specs
        }
        rejected = {
            name: filter_without_pushdown(df, F.isnotnull(REJECT_REASON))
            for name, df in checked.items()
        }
        _require_no_rejects(
            rejected, run_together(spark, (df.count for df in rejected.values()))
        )

    def _load(
        self,
        draft: Transaction,
        specs: Sequence[TableSpec],
        keep_stored: bool,
        changed_only: bool = False,
    ) -> None:
        """Load tables, assigning all surrogate keys first so each is written once, in any order, with links resolved."""
        run_parallel = partial(run_together, draft.spark)
        reconciled = self._reconciled_sources(draft.spark, specs)
        conformed = run_parallel(
            partial(conform, spec, self._sources, self._dictionary) for spec in specs
        )
        if self._strict:
            run_parallel(source.require_agreement for source in reconciled.values())

        last_keys = [
            _max_surrogate_key(draft, spec) if keep_stored else 0 for spec in specs
        ]
        with scratch_scope(draft.spark):
            if changed_only:
                conformed = run_parallel(
                    partial(without_unchanged, draft, table) for table in conformed
                )
            tables = run_parallel(
                partial(self._assign_keys, *args) for args in zip(conformed, last_keys)
            )
            if self._strict:
                rejected = {table.spec.name: table.rejected for table in tables}
                _require_no_rejects(
                    rejected, [table.rejected_count for table in tables]
                )
            read_versions = _post_load_reader(draft, tables, keep_stored)
            linked = (
                LinkMetadata.declared(table.spec).resolve(table.rows, read_versions)
                for table in tables
            )
            writes = [
                partial(_store_table, draft, table, df, keep_stored)
                for table, df in zip(tables, linked)
            ]
            writes += [
                partial(_store_conflicts, draft, name, source)
                for name, source in reconciled.items()
            ]
            writes += [
                partial(_store_rejects, draft, table, keep_stored) for table in tables
            ]
            run_parallel(writes)

    def _reconciled_sources(
        self, spark: SparkSession, specs: Sequence[TableSpec]
    ) -> dict[str, Reconciliation]:
        names = sorted(
            {item.source for spec in specs for item in (spec, *spec.lookups)}
        )
        sources = run_together(spark, (partial(self._sources, name) for name in names))
        return {
            name: source
            for name, source in zip(names, sources)
            if isinstance(source, Reconciliation)
        }

    def _assign_keys(self, table: Conformed, last_key: int) -> _KeyedTable:
        spec = table.spec
        is_rejected = F.col(REJECT_REASON).isNotNull()
        # Only rejects need diagnostic columns (e.g. the raw CSV line), so null them elsewhere to reduce shuffle size.
        required = {*table.payload, *spec.carried, spec.versioned_by, REJECT_REASON}
        diagnostics = {
            name: F.when(is_rejected, F.col(name))
            for name in table.rows.columns
            if name not in required
        }
        numbering = number_rows_except(
            table.rows.withColumns(diagnostics),
            is_rejected,
            table.key_order(),
            spec.surrogate_key,
            last_key + 1,
        )
        load_time = timestamp_ntz_literal(self._load_time).alias(LOAD_TIME_COLUMN)
        links = (unresolved_link(link.column).alias(link.name) for link in spec.links)
        return _KeyedTable(
            spec,
            numbering.numbered.select(
                spec.surrogate_key, load_time, *table.stored_columns(), *links
            ),
            last_key + numbering.numbered_count,
            numbering.skipped.select(load_time, "*"),
            numbering.skipped_count,
        )


def _post_load_reader(
    draft: Transaction, tables: Sequence[_KeyedTable], keep_stored: bool
) -> Callable[[str], DataFrame]:
    """Return a function that reads the rows a table will contain after this load."""
    new_rows = {table.spec.name: table.rows for table in tables}

    def read_versions(name: str) -> DataFrame:
        if name not in new_rows:
            return draft.read(name)
        return (
            draft.read(name).unionByName(new_rows[name])
            if keep_stored and name in draft
            else new_rows[name]
        )

    return read_versions


def _max_surrogate_key(draft: Transaction, spec: TableSpec) -> int:
    """Return the maximum surrogate key. Each load commits it as table metadata so the next can avoid a scan."""
    last_key = draft.notes(spec.name).get("last_key") if spec.name in draft else 0
    if last_key is not None:
        return last_key
    return draft.read(spec.name).agg(F.max(spec.surrogate_key)).first()[0] or 0


def _store_table(
    draft: Transaction, table: _KeyedTable, linked_rows: DataFrame, keep_stored: bool
) -> None:
    name = table.spec.name
    metadata = LinkMetadata.declared(table.spec)
    if not keep_stored:
        draft.clear(name, linked_rows.schema)
    partition = metadata.part()
    draft.append(
        name,
        (
            cluster_by_partition(linked_rows, partition)
            if metadata.filed_by
            else linked_rows
        ),
        partition,
    )
    draft.note(name, last_key=table.last_key)
    metadata.record(draft)


def _store_rejects(draft: Transaction, table: _KeyedTable, keep_stored: bool) -> None:
    name = rejects_of(table.spec.name)
    if not keep_stored or name not in draft:
        draft.clear(name, table.rejected.schema)
    if table.rejected_count:
        draft.append(
            name, table.rejected, LinkMetadata.declared(table.spec).part_of_rare_rows()
        )


def _store_conflicts(draft: Transaction, name: str, source: Reconciliation) -> None:
    draft.replace(conflicts_table_name(name), source.conflicts())


def _require_no_rejects(
    rejected: Mapping[str, DataFrame], counts: Sequence[int]
) -> None:
    failures = [
        f"{count} of {name} (such as {df.first()[REJECT_REASON]})"
        for (name, df), count in zip(rejected.items(), counts)
        if count
    ]
    if failures:
        raise RejectedRowsError(
            f"rows break the warehouse's rules: {', '.join(failures)}"
        )
