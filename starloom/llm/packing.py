"""Pack documents into fixed-capacity training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let N(g) be the number of open sequences
with a gap of g free tokens. Each piece is placed to minimize the sum of N(g) squared. This keeps gaps of every size
available, so most later pieces find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array, concat_ranges
from starloom.llm.tokens import DocumentTokenizer, checksums
from starloom.operators.numbering import number_rows
from starloom.scratch import materialize
from starloom.shipping import ship_package

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 2048,
    *,
    with_ids: bool = False,
    pieces_per_task: int = 20_000,
) -> DataFrame:
    """Tokenize each ``text`` and pack its pieces into sequences of at most ``capacity`` tokens.

    Only longer documents are split, into full-capacity pieces and a remainder. Returns ``doc_id, piece, start,
    length, ids_crc32``, ``ids`` (if ``with_ids``), ``sequence_id`` and the contiguous ``offset`` in the sequence.

    Pieces are sorted by length and distributed round-robin, so each task packs at most ``pieces_per_task`` with the
    same length distribution, regardless of input partitioning. A null or empty text produces a one-token piece. Rows
    with a null or duplicate ``doc_id`` are packed normally, and ties in length are broken by id. Other columns are
    ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_package(documents.sparkSession)
    pieces = materialize(_tokenize_and_split(documents, tokenizer, capacity, with_ids))
    num_tasks = max(1, -(-pieces.count() // pieces_per_task))
    numbered = number_rows(
        pieces, [F.desc("length"), "doc_id", "piece", "ids_crc32"], "number"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        first_pieces, offsets = pack_by_sum_of_squares(
            group["length"].to_pylist(), capacity
        )
        packed = group.append_column(
            "sequence_id", group["number"].take(first_pieces)
        ).append_column("offset", [offsets])
        return packed.drop_columns(["number", "task"])

    schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    return (
        numbered.withColumn("task", F.col("number") % num_tasks)
        .groupBy("task")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed using ``with_ids=True`` into rows of ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in order. For each, return the index of its sequence's first piece and its offset in the sequence.

    Ties go to the smallest gap. Since all lengths are known up front, a sequence is closed once no piece can fit.
    After reaching the minimum sequence count for the total tokens, a new sequence is opened only if no gap fits.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    min_length = min(lengths, default=1)
    num_unopened = -(-sum(lengths) // capacity)
    first_pieces, offsets = [], []
    for index, length in enumerate(lengths):
        gap = _find_best_gap(gap_counts, length, min_length, may_open=num_unopened > 0)
        if gap < capacity:
            first_piece = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            first_piece = index
            num_unopened = num_unopened - 1
        if gap - length >= min_length:
            sequences_by_gap[gap - length].append(first_piece)
            gap_counts[gap - length] += 1
        first_pieces.append(first_piece)
        offsets.append(capacity - gap)
    return first_pieces, offsets


def _find_best_gap(
    gap_counts: np.ndarray, length: int, min_length: int, may_open: bool
) -> int:
    """Return the gap that minimizes the resulting sum of squares. A gap equal to the capacity means a new sequence."""
    gaps = length + np.flatnonzero(gap_counts[length:])
    if may_open or not len(gaps):
        gaps = np.append(gaps, len(gap_counts) - 1)
    cost_increase = (2 * gap_counts[gaps - length] + 1) * (gaps - length >= min_length)
    cost_decrease = np.maximum(2 * gap_counts[gaps] - 1, 0)
    return int(gaps[np.argmin(cost_increase - cost_decrease)])


def _tokenize_and_split(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int, with_ids: bool
) -> DataFrame:
    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenizer.encode_all(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids_crc32": checksums(ids, bounds),
            }
            yield pa.record_batch(
                {**columns, "ids": to_list_array(ids, bounds)} if with_ids else columns
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    return texts.mapInArrow(
        split_into_pieces,
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )
