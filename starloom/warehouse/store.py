"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory. A numbered JSON ledger entry then lists the directories and files that
make up each table, and readers use the latest entry. A failed or interrupted load is therefore never visible
to readers, and facts are committed together with the dimensions they reference. Files are never overwritten
or deleted. A warehouse supports one writer at a time.

A write can partition its rows, for example by month. Reads that specify partitions skip all other partitions.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import files
from starloom.errors import StarloomError
from starloom.ledger import read_latest_entry, commit_entry
from starloom.operators.joins import balanced_join
from starloom.operators.versions import get_latest_version, upsert_by_key
from starloom.scratch import PARQUET_OPTIONS, scratch_path

_FOLDER_PREFIX = "load-"
_PART, _REVISION = "filed_under", "_revision"
_FOLDERS_PER_PART = 16


class TableExistsError(StarloomError):
    """The table to be created already exists."""


class UnknownTableError(StarloomError):
    """The table does not exist in the warehouse."""


class SchemaMismatchError(StarloomError):
    """The schema of the incoming rows does not match the table schema."""


def rejects_of(table: str) -> str:
    """Return the name of the auxiliary table that holds a table's rejected rows."""
    return f"rejected/{table}"


def conflicts_table_name(source: str) -> str:
    """Return the name of the auxiliary table that holds conflicting values from two copies of a source."""
    return f"conflicts/{source}"


def cluster_by_partition(rows: DataFrame, part: Column) -> DataFrame:
    """Rebalance by ``part`` to avoid small files, splitting large partitions, and sort each by the first column."""
    rebalanced_df = rows.withColumn(_PART, part).hint("rebalance", _PART)
    return rebalanced_df.sortWithinPartitions(_PART, rows.columns[0]).drop(_PART)


@dataclass(frozen=True)
class TableMetadata:
    """A table's metadata in the ledger. ``paths`` are relative to the table directory, oldest first.

    Upserted tables have a ``key``, and readers see only the latest revision of each key.
    """

    schema: dict
    paths: Sequence[str]
    notes: Mapping[str, Any] = field(default_factory=dict)
    key: str | None = None


class Snapshot:
    """A view of the tables as of one ledger entry, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.version, entry = read_latest_entry(spark, f"{root}/ledger")
        self._records, self._held = (
            _deserialize_metadata(entry.get(section, {}))
            for section in ("tables", "held")
        )
        self._held_for = entry.get("held_for")

    def __contains__(self, name: str) -> bool:
        return name in self._records

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._records))

    def tables(self) -> list[str]:
        """List the star schema's tables, excluding auxiliary tables (those with a prefix such as rejected/)."""
        return [name for name in self if "/" not in name]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read any table, optionally pruned to ``partitions``. Unpartitioned rows are always included."""
        metadata = self._record(name)
        paths = [
            path
            for path in metadata.paths
            if partitions is None or _partition_from_path(path) in ("", *partitions)
        ]
        df = self._read_paths(name, paths)
        return (
            get_latest_version(df, metadata.key, _REVISION).drop(_REVISION)
            if metadata.key
            else df
        )

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the table properties recorded by loads, or an empty mapping if the table does not exist."""
        return self._records[name].notes if name in self else {}

    def register_views(self) -> None:
        """Register every table as a temp view, replacing slashes in its name with underscores."""
        for name in self:
            self.read(name).createOrReplaceTempView(name.replace("/", "_"))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced or unfinished writes. Delete them only when no load is running."""
        all_metadata = [*self._records.values(), *self._held.values()]
        used = {
            path.split("/")[0] for metadata in all_metadata for path in metadata.paths
        }
        patterns = (f"{self.root}/{name}/{_FOLDER_PREFIX}*" for name in self)
        return [
            path
            for pattern in patterns
            for path in files.matches(self.spark, pattern)
            if basename(path) not in used
        ]

    def _record(self, name: str) -> TableMetadata:
        if name not in self:
            raise UnknownTableError(f"{self.root} has no table {name}")
        return self._records[name]

    def _read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._record(name).schema)
        if not paths:
            # Unlike an empty range, limit(0) lets Catalyst optimize away downstream joins and unions.
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}/{path}" for path in paths)
        )


class Transaction(Snapshot):
    """Changes visible only to this transaction until ``commit``. Different tables may be written concurrently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._committed = dict(self._records)

    def require_absent(self, name: str) -> None:
        """Raise ``TableExistsError`` if the table exists."""
        if name in self:
            raise TableExistsError(f"{self.root} already has a table {name}")

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``rows`` and reset its properties."""
        self._records[name] = TableMetadata(
            rows.schema.jsonValue(), [self._write(name, rows, partition_by)]
        )

    def clear(self, name: str, schema: StructType) -> None:
        """Truncate the table and reset its properties without running a Spark job."""
        self._records[name] = TableMetadata(schema.jsonValue(), [])

    def append(self, name: str, rows: DataFrame, part: Column | None = None) -> None:
        """Append rows, creating the table if needed. Column names, order and types must match the table schema.

        ``part`` computes each row's partition value, which should be a short string.
        """
        if name not in self:
            self.clear(name, rows.schema)
        self._store_beside(name, self._record(name).paths, rows, part)

    def upsert(self, name: str, batch: DataFrame, part: Column | None = None) -> None:
        """Upsert the batch, keyed on its first column, without rewriting existing files (merge-on-read).

        Rows are appended, and readers take the latest revision of each key. ``part`` must be determined by the key.
        """
        revision = self.notes(name).get("revision", 0) + 1
        self.append(
            name, batch.withColumn(_REVISION, F.lit(revision).cast("bigint")), part
        )
        self._records[name] = replace(self._record(name), key=batch.columns[0])
        self.note(name, revision=revision)

    def rewrite(
        self,
        name: str,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
    ) -> bool:
        """Update a table by rewriting only the affected files, and return whether any were rewritten.

        ``filter_affected`` selects the stored rows that will change. ``transform`` receives all rows of the
        files that contain an affected row and returns their replacements.
        """
        paths = self._record(name).paths
        if not paths:
            return False
        stored_df = self._read_paths(name, paths).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        touched_files = {
            _relative_path(file)
            for (file,) in filter_affected(stored_df)
            .select("_file")
            .distinct()
            .collect()
        }
        if touched_files:
            # Replace each affected directory's entry with the list of its untouched files.
            touched_dirs = set(paths) & set(map(dirname, touched_files))
            dir_files = map(
                _relative_path,
                self._read_paths(name, sorted(touched_dirs)).inputFiles(),
            )
            retained_paths = [
                path
                for path in (*paths, *sorted(dir_files))
                if path not in touched_dirs and path not in touched_files
            ]
            self._store_beside(
                name,
                retained_paths,
                transform(self._read_paths(name, sorted(touched_files))),
                part,
            )
        return bool(touched_files)

    def merge(self, name: str, batch: DataFrame, key: Sequence[str]) -> None:
        """Upsert by rewriting the files that contain the batch's keys (copy-on-write). Suits large, infrequent batches.

        Files are range-partitioned by key, so a batch of adjacent keys rewrites few of them.
        """

        def filter_matched(target_df: DataFrame) -> DataFrame:
            return balanced_join(
                target_df, batch.select(*key), key, "semi", nulls_match=True
            )

        def merge_batch(target_df: DataFrame) -> DataFrame:
            return upsert_by_key(target_df, batch, key).repartitionByRange(*key)

        if name not in self or not self.rewrite(name, filter_matched, merge_batch):
            self.append(name, batch.repartitionByRange(*key))

    def compact(self, name: str) -> None:
        """Compact all of a table's files, preserving its rows, partitioning and properties."""
        self._gather(name, self._record(name).paths)

    def gather_small_appends(self) -> None:
        """In modified tables, compact the newest directories of each partition that has too many.

        An older directory is included only once the newer ones add up to its size, so each row is rewritten a
        logarithmic number of times while the ledger stays small.
        """
        for name in self:
            paths_by_partition = defaultdict(list)
            paths_to_compact = []
            for path in self._record(name).paths:
                paths_by_partition[_partition_from_path(path)].append(path)
            for paths in paths_by_partition.values():
                if len(paths) > _FOLDERS_PER_PART and self._records[
                    name
                ] != self._committed.get(name):
                    paths_to_compact += self._newest_of_like_size(name, paths)
            self._gather(name, paths_to_compact)

    def note(self, name: str, **notes: Any) -> None:
        """Set JSON-serializable table properties, which are committed atomically with the data."""
        self._records[name] = replace(
            self._record(name), notes={**self.notes(name), **notes}
        )

    def hold(self, checkpoint_id: str) -> None:
        """Checkpoint pending changes, hidden from readers. The next commit of any transaction drops the checkpoint."""
        changed = {
            name: metadata
            for name, metadata in self._records.items()
            if metadata != self._committed.get(name)
        }
        self._publish(
            self._committed, held=_serialize_metadata(changed), held_for=checkpoint_id
        )

    def resume(self, checkpoint_id: str) -> set[str]:
        """Restore any changes saved under ``checkpoint_id`` and return the names of the restored tables."""
        restored = self._held if checkpoint_id == self._held_for else {}
        self._records.update(restored)
        return set(restored)

    def commit(self) -> None:
        """Commit all changes atomically. Raise ``FileExistsError`` if a concurrent writer committed first."""
        if self._records != self._committed:
            self._publish(self._records)
            self._committed = dict(self._records)

    def _publish(
        self, visible_tables: Mapping[str, TableMetadata], **sections: Any
    ) -> None:
        commit_entry(
            self.spark,
            f"{self.root}/ledger",
            self.version + 1,
            {"tables": _serialize_metadata(visible_tables), **sections},
        )
        self.version += 1

    def _newest_of_like_size(self, name: str, paths: Sequence[str]) -> list[str]:
        selected_paths, total_bytes = [], 0
        for path in reversed(paths):
            size = files.get_size_bytes(self.spark, f"{self.root}/{name}/{path}")
            if size > total_bytes and len(selected_paths) >= _FOLDERS_PER_PART // 4:
                break
            selected_paths.append(path)
            total_bytes += size
        return selected_paths

    def _gather(self, name: str, paths: Sequence[str]) -> None:
        partitioned_paths = {path for path in paths if _partition_from_path(path)}
        for group in filter(None, (set(paths) - partitioned_paths, partitioned_paths)):
            metadata, df = self._record(name), self._read_paths(name, sorted(group))
            partition_cols = [_PART] if group is partitioned_paths else []
            partition_value = F.regexp_extract(
                "_metadata.file_path", "=([^/]+)/[^/]+$", 1
            )
            df = df.withColumns(dict.fromkeys(partition_cols, partition_value))
            df = get_latest_version(df, metadata.key, _REVISION) if metadata.key else df
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, df.columns[0]
            )
            retained_paths = [path for path in metadata.paths if path not in group]
            self._records[name] = replace(
                metadata, paths=[*retained_paths, *self._write_filed(name, df)]
            )

    def _store_beside(
        self,
        name: str,
        retained_paths: Sequence[str],
        rows: DataFrame,
        part: Column | None,
    ) -> None:
        metadata = self._record(name)
        stored_schema = StructType.fromJson(metadata.schema).simpleString()
        incoming_schema = rows.schema.simpleString()
        if stored_schema != incoming_schema:
            raise SchemaMismatchError(
                f"{name} is stored as {stored_schema}, not {incoming_schema}"
            )
        new_paths = self._write_filed(
            name, rows if part is None else rows.withColumn(_PART, part)
        )
        self._records[name] = replace(metadata, paths=[*retained_paths, *new_paths])

    def _write_filed(self, name: str, rows: DataFrame) -> list[str]:
        if _PART not in rows.columns:
            return [self._write(name, rows)]
        folder = self._write(name, rows, _PART)
        return list(
            map(
                _relative_path,
                files.matches(self.spark, f"{self.root}/{name}/{folder}/{_PART}=*"),
            )
        ) or [folder]

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"{_FOLDER_PREFIX}{uuid.uuid4().hex}"
        rows.write.options(**PARQUET_OPTIONS).parquet(
            f"{self.root}/{name}/{folder}", partitionBy=partition_by
        )
        return folder


def _deserialize_metadata(serialized: Mapping[str, dict]) -> dict[str, TableMetadata]:
    return {name: TableMetadata(**fields) for name, fields in serialized.items()}


def _serialize_metadata(tables: Mapping[str, TableMetadata]) -> dict[str, dict]:
    return {name: asdict(metadata) for name, metadata in tables.items()}


def _relative_path(path: str) -> str:
    """Return the path relative to its table directory."""
    return path[path.rindex(f"/{_FOLDER_PREFIX}") + 1 :]


def _partition_from_path(path: str) -> str:
    """Return the partition value in a relative path, or an empty string if it is unpartitioned."""
    return path.partition("=")[2].partition("/")[0]


class Warehouse:
    """The tables under ``root``, which defaults to a scratch directory that is removed when the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        txn = Transaction(self.spark, self.root)
        yield txn
        txn.commit()

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and return the stored rows."""
        with self.draft() as txn:
            txn.replace(name, rows)
        return txn.read(name)
