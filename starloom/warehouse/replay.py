"""Clean previously rejected rows and replay them into their target tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.operators.numbering import number_rows
from starloom.operators.rules import REJECT_REASON, filter_without_pushdown
from starloom.operators.stacking import union_all
from starloom.parallel import run_together
from starloom.scratch import materialize
from starloom.warehouse.conform import Conformed, Sources, conform
from starloom.warehouse.dictionary import ColumnDictionary
from starloom.warehouse.linking import LinkMetadata, repair_links, tables_linked_to
from starloom.warehouse.loader import Loader
from starloom.warehouse.spec import TableSpec
from starloom.warehouse.store import Transaction, rejects_of


def superseded_of(table: str) -> str:
    """Return the name of the archive table for rejected rows superseded by a later accepted version."""
    return f"superseded/{table}"


def replay_rejects(
    draft: Transaction,
    specs: Sequence[TableSpec],
    sources: Sources,
    load_time: datetime,
    dictionary: ColumnDictionary,
) -> DataFrame:
    """Append each table's stored rejects with invalid values set to null, then backfill unresolved links.

    A row is archived instead if ``sources``, from which the tables were loaded, contain a later accepted version.
    Rows without a valid business key stay rejected. Replay is therefore idempotent. Returns one row per processed
    reject: ``table_name, business_key, version, bad_values``, its new ``surrogate_key`` if any, and
    ``repaired_links``, the number of foreign keys in existing rows that now reference it.
    """
    run_parallel = partial(run_together, draft.spark)
    tables = run_parallel(partial(conform, spec, sources, dictionary) for spec in specs)
    linked = tables_linked_to(draft, [spec.name for spec in specs])
    last_keys = {name: draft.notes(name).get("last_key", 0) for name in draft}
    rejects = run_parallel(
        partial(_pop_replayable_rejects, draft, table) for table in tables
    )

    cleaned = {
        table.spec.name: table.rows.filter("NOT superseded") for table in rejects
    }
    identity_dictionary = replace(
        dictionary, names={name: name for name in dictionary.names.values()}
    )
    flat_specs = [replace(spec, source=spec.name, lookups=()) for spec in specs]
    Loader(cleaned.get, load_time, identity_dictionary).append(draft, flat_specs)
    repair_links(draft, *linked)
    return union_all(
        run_parallel(
            partial(_build_replay_report, draft, table, linked, last_keys)
            for table in rejects
        )
    )


def _pop_replayable_rejects(draft: Transaction, table: Conformed) -> Conformed:
    """Remove rows with a valid key from the rejects table and return them cleaned, with a ``superseded`` flag."""
    spec = table.spec
    rejects = draft.read(rejects_of(table.spec.name))
    key = table.stored_value(spec.business_key)
    flagged = rejects.withColumns({"_key": key, "superseded": F.lit(False)})
    if spec.versioned_by:
        accepted = filter_without_pushdown(table.rows, F.isnull(REJECT_REASON))
        latest = accepted.groupBy(key.alias("_key")).agg(
            F.max(spec.versioned_by).alias("_latest")
        )
        is_superseded = (F.col(spec.versioned_by) < F.col("_latest")).eqNullSafe(True)
        flagged = balanced_join(flagged, latest, "_key", "left").withColumn(
            "superseded", is_superseded
        )
    flagged = materialize(flagged.filter(key.isNotNull()))
    draft.append(
        superseded_of(spec.name), flagged.filter("superseded").select(*rejects.columns)
    )
    draft.replace(rejects_of(spec.name), rejects.filter(key.isNull()))

    invalid_by_column = defaultdict(lambda: F.lit(False))
    for rule in table.dictionary.rules_for(
        flagged, {name: name for name in table.payload}
    ):
        invalid_by_column[rule.column] |= rule.broken.eqNullSafe(True)
    invalid_count = sum(
        (is_invalid.cast("int") for is_invalid in invalid_by_column.values()), F.lit(0)
    )
    cleaned_cols = {
        name: F.when(~is_invalid, F.col(name))
        for name, is_invalid in invalid_by_column.items()
    }
    return replace(
        table,
        rows=flagged.withColumns({**cleaned_cols, "bad_values": invalid_count}).drop(
            REJECT_REASON
        ),
    )


def _build_replay_report(
    draft: Transaction,
    table: Conformed,
    linked: Sequence[LinkMetadata],
    last_keys: dict[str, int],
) -> DataFrame:
    spec = table.spec
    cleaned = table.rows.filter("NOT superseded")
    appended = number_rows(
        cleaned, table.key_order(), "surrogate_key", start=last_keys[spec.name] + 1
    )
    processed = appended.unionByName(
        table.rows.filter("superseded"), allowMissingColumns=True
    )

    fk_dfs = [processed.select("surrogate_key").limit(0)]
    for metadata in linked:
        facts = draft.read(metadata.table)
        existing = facts.filter(F.col(facts.columns[0]) <= last_keys[metadata.table])
        fk_dfs += [
            existing.select(F.col(link.name).alias("surrogate_key"))
            for link in metadata.links_to(spec.name)
        ]
    repaired = (
        union_all(fk_dfs)
        .filter(F.col("surrogate_key") > last_keys[spec.name])
        .groupBy("surrogate_key")
        .count()
    )
    return balanced_join(processed, repaired, "surrogate_key", "left").select(
        F.lit(spec.name).alias("table_name"),
        F.col("_key").alias("business_key"),
        (F.col(spec.versioned_by) if spec.versioned_by else F.lit(None)).alias(
            "version"
        ),
        "bad_values",
        "surrogate_key",
        F.zeroifnull("count").alias("repaired_links"),
    )
