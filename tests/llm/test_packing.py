import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from starloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_by_sum_of_squares,
)
from starloom.llm.queries import PACKING_VOCABULARY, load_tokenizer, pack_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, token_ids
from tests.support import data_folder, sort_rows


@pytest.mark.parametrize("shortest", [1, 3])
def test_each_chunk_placement_minimizes_sum_of_squares(shortest):
    def sum_of_squares(gaps):
        return sum(
            count**2 for gap, count in Counter(gaps.values()).items() if gap >= shortest
        )

    lengths = random.Random(1).choices(range(shortest, 13), k=400)
    gaps = {}
    for chunk_index, (length, assigned_id, offset) in enumerate(
        zip(lengths, *pack_by_sum_of_squares(lengths, 12))
    ):
        candidates = {
            sequence_id: gap for sequence_id, gap in gaps.items() if gap >= length
        }
        if not candidates or 12 * len(gaps) < sum(lengths):
            candidates[chunk_index] = 12
        costs = {
            sequence_id: (sum_of_squares(gaps | {sequence_id: gap - length}), gap)
            for sequence_id, gap in candidates.items()
        }
        assert costs[assigned_id] == min(costs.values())
        assert offset == 12 - candidates[assigned_id]
        gaps[assigned_id] = candidates[assigned_id] - length


@pytest.mark.parametrize("length, sequences", [(600, 1000), (40, 59), (1, 2)])
def test_equal_length_chunks_use_minimum_number_of_sequences(length, sequences):
    assert len(set(pack_by_sum_of_squares([length] * 3000, 2048)[0])) == sequences


def test_chunks_reconstruct_documents_and_are_packed_contiguously(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (0, "a " * 63),
        (1, "a " * 64),
        *((doc_id, prose(doc_id, doc_id)) for doc_id in range(2, 90)),
    ]
    tokenizer = load_tokenizer(spark, PACKING_VOCABULARY)
    packed_df = pack_documents(
        documents(spark, rows), tokenizer, 64, with_ids=True, pieces_per_task=700
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            chunk,
        )
        for (doc_id, _), ids in zip(
            rows, token_ids(PACKING_VOCABULARY, [text for _, text in rows])
        )
        for start in range(0, len(ids), 64)
        if (chunk := ids[start : start + 64])
    ]
    chunks = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert sort_rows(row[:6] for row in chunks) == sort_rows(expected)

    chunks_by_sequence = defaultdict(list)
    for row in chunks:
        chunks_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_chunks = chunks_by_sequence.pop(sequence.sequence_id)
        assert (
            sequence.ids == [token for row in sequence_chunks for token in row.ids]
            and len(sequence.ids) <= 64
        )
        assert sequence.offsets == list(
            accumulate((row.length for row in sequence_chunks[:-1]), initial=0)
        )
    assert not chunks_by_sequence


def test_sample_corpus_packing_overhead_is_at_most_one_percent(spark):
    chunks = pack_corpus(spark, data_folder("sf0.01")).collect()
    assert (
        len({row.sequence_id for row in chunks})
        <= 1.01 * sum(row.length for row in chunks) / 2048
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            documents(spark, []), load_tokenizer(spark, PACKING_VOCABULARY)
        ).collect()
        == []
    )
