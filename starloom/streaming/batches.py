"""Shared streaming helpers for reading landed extracts, deduplicating rows and applying batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.scratch import scratch_scope
from starloom.sources.extracts import SCHEMAS
from starloom.warehouse.store import Transaction, Snapshot, Warehouse


def read_extract_stream(
    spark: SparkSession, table: str, landing_dir: str, max_bytes_per_batch: int = 2**36
) -> DataFrame:
    """Recursively stream the Parquet files in ``landing_dir`` using an extract table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


class BatchBounds(NamedTuple):
    """The partitions (``parts``) and range predicate (``within``) that cover the stored rows relevant to a batch."""

    parts: list[str]
    within: Column


def get_batch_bounds(
    batch: DataFrame, partition_expr: Column, *columns: str
) -> BatchBounds:
    """Return the batch's distinct partition values and a predicate covering its min/max range in each column."""
    # Collect bounds as strings to avoid Python's time zone conversion.
    min_max_exprs = (
        F.array(F.min(name), F.max(name)).cast("array<string>") for name in columns
    )
    partitions, *ranges = batch.agg(
        F.collect_set(partition_expr), *min_max_exprs
    ).first()
    range_filter = F.lit(True)
    for name, bounds in zip(columns, ranges):
        range_filter &= F.col(name).between(
            *(F.lit(bound).cast(batch.schema[name].dataType) for bound in bounds)
        )
    return BatchBounds(partitions, range_filter)


def key_range_partition(key: str) -> Column:
    """Map a key to one of 256 partitions. Each range of about 16 million consecutive keys shares a partition."""
    return F.pmod(F.shiftright(key, 24), F.lit(256)).cast("string")


def read_matching_rows(
    snapshot: Snapshot, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Read the stored rows whose keys appear in the batch, scanning only the batch's partitions.

    The table must be partitioned by ``key_range_partition``.
    """
    bounds = get_batch_bounds(batch, key_range_partition(key), key)
    return (
        snapshot.read(table, bounds.parts)
        .filter(bounds.within)
        .join(batch.select(key).distinct(), key, "semi")
    )


def deduplicate_batch(
    batch: DataFrame, seen_df: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate the batch on ``dedup_keys`` and drop rows whose keys are already in ``seen_df``.

    Rows with equal keys are assumed to be identical. One aggregation does this with a single shuffle, whereas
    an anti-join and a distinct would take two.
    """
    combined_df = batch.unionByName(
        seen_df.select(*dedup_keys, F.lit(True).alias("_seen")),
        allowMissingColumns=True,
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined_df.columns
        if name not in dedup_keys
    )
    return (
        combined_df.groupBy(*dedup_keys)
        .agg(*agg_exprs)
        .filter(F.isnull("_seen"))
        .select(*batch.columns)
    )


def apply_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` once per micro-batch to update ``table`` and any other tables.

    The batch ID is committed in the same transaction as the changes. If Spark stops before checkpointing the
    batch and replays it, the replay is detected and skipped. The checkpoint is stored in the warehouse so that
    it stays with the data.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        batch_key = [
            batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with scratch_scope(warehouse.spark), warehouse.draft() as txn:
            if txn.notes(table).get("last_batch") != batch_key:
                process_batch(txn, batch)
                txn.gather_small_appends()
                txn.note(table, last_batch=batch_key)

    checkpoint_path = f"{warehouse.root}/checkpoints/{table}"
    return stream.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", checkpoint_path
    )
