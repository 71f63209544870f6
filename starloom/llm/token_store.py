"""A tokenized corpus stored as Parquet list columns, laid out for predicate pushdown and column pruning.

``<folder>/documents`` holds one row per document, sorted and range-partitioned by ``doc_id`` into files (parts).
``<folder>/parts`` holds each part's global token offset. It is written last, so its presence marks the store as
complete. Sorted columns, small pages and Parquet's page indexes let a filter on document ids or token positions
skip files, row groups and pages. Metadata queries never read the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array, flatten_lists
from starloom.llm.tokens import DocumentTokenizer, checksums
from starloom.operators.numbering import rank_with_running_total
from starloom.shipping import ship_package

_DOCUMENT_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_PART_SCHEMA = "part int, part_start bigint, part_tokens bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token id encoding, compression, and row group and page sizes.

    Parquet falls back to delta encoding for a row group if dictionary encoding wouldn't shrink its first page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return the Parquet writer options. The v2 writer delta-encodes integers that aren't dictionary-encoded."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads a stored corpus. ``start`` is a document's global offset: the token count of all earlier documents."""

    spark: SparkSession
    folder: str

    def metadata(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` without reading any token ids."""
        return self._with_start(self._documents().drop("ids"))

    def documents(self) -> DataFrame:
        """Return ``doc_id, n_tokens, ids``. A filter on ``doc_id`` reads only the pages that it needs."""
        return self._documents().select("doc_id", "n_tokens", "ids")

    def checksums(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32``, computing the checksum from the stored token ids."""
        ship_package(self.spark)
        with_checksums = self._documents().withColumn(
            "ids_crc32", F.arrow_udf(_crc32, "bigint")("ids")
        )
        return self._with_start(with_checksums.drop("ids"))

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id, start, ids`` for the tokens in the range ``[start, stop)``, one row per document."""
        overlaps = (F.col("part_start") < stop) & (
            F.col("part_start") + F.col("part_tokens") > start
        )
        part_key = F.struct("part", "part_start")
        first, last = (
            self._parts()
            .filter(overlaps & F.lit(start < stop))
            .agg(F.min(part_key), F.max(part_key))
            .first()
        )
        if first is None:
            return self.spark.createDataFrame(
                [], "doc_id bigint, start bigint, ids array<int>"
            )
        documents = self._documents()
        part = F.col("part")
        offset = F.col("start_in_part")
        leading_docs = documents.filter(
            (part == first.part) & (offset <= start - first.part_start)
        )
        start_filter = (part > first.part) | (
            offset >= (leading_docs.agg(F.max(offset)).first()[0] or 0)
        )
        stop_filter = (part < last.part) | (offset < stop - last.part_start)
        matching_docs = self._with_start(
            documents.filter(
                part.between(first.part, last.part) & start_filter & stop_filter
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return matching_docs.filter(slice_length > 0).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.folder}/parts")

    def _with_start(self, documents: DataFrame) -> DataFrame:
        start = (F.col("part_start") + F.col("start_in_part")).alias("start")
        other_cols = documents.drop("doc_id", "part", "start_in_part").columns
        return documents.join(self._parts(), "part").select(
            "doc_id", start, *other_cols
        )


def write_token_store(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize the ``text`` of every row and write the token ids to a new folder, sorted by ``doc_id``.

    A null or empty text is stored as just the end-of-document id. Long texts are never split; the page grows to fit.
    Null ``doc_id`` values sort first. Rows with duplicate ids are all kept, ordered by a hash of their text. Other
    columns are ignored, and empty input produces an empty store.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, ids, offsets in tokenizer.encode_all(batches):
            key_cols = {"doc_id": batch["doc_id"], "part": batch["part"]}
            position_cols = {
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": offsets[1:] - offsets[:-1],
            }
            yield pa.record_batch(
                {**key_cols, **position_cols, "ids": to_list_array(ids, offsets)}
            )
            tokens_written += len(ids)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    # Use the input partition id as the last range key, so that even many identical rows spread over several parts.
    keyed = texts.withColumns(
        {"variant": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "variant", "origin"
    ).sortWithinPartitions("doc_id", "variant")
    tokenized = ordered.select(
        "doc_id", F.spark_partition_id().alias("part"), "text"
    ).mapInArrow(tokenize, _DOCUMENT_SCHEMA)
    tokenized.write.options(**layout.writer_options()).parquet(f"{folder}/documents")
    _write_part_index(documents.sparkSession, folder)
    return TokenStore(documents.sparkSession, folder)


def _write_part_index(spark: SparkSession, folder: str) -> None:
    documents = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{folder}/documents")
    part_sizes = documents.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    running_totals = rank_with_running_total(part_sizes, ["part"], "part_tokens")
    part_start = (F.col("running_total") - F.col("part_tokens")).alias("part_start")
    running_totals.select("part", part_start, "part_tokens").write.parquet(
        f"{folder}/parts"
    )


def _crc32(ids: pa.Array) -> pa.Array:
    return checksums(*flatten_lists(ids))
