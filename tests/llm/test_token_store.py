import random
import struct
import zlib
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.queries import PACKING_VOCABULARY, STORAGE_VOCABULARY
from starloom.llm.token_store import StorageLayout, write_token_store
from starloom.llm.tokens import DocumentTokenizer
from starloom.llm.words import CODES_TYPE, WordCoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, token_ids, tokenizer_file
from tests.support import sort_rows, collect_sorted

ROWS = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id, 150)) for doc_id in range(400))]
PIECES = [
    *" \n\t\r\x0b\x1c\x85\xa0  \u2003\u2028\u3000\u0301'sé1.,!東Σİ«",
    "  ",
    " ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.from_file(spark, tokenizer_file(STORAGE_VOCABULARY))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [STORAGE_VOCABULARY, PACKING_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(PIECES, k=rng.randrange(20))) for _ in range(3000)),
    ]
    assert encode_texts(
        DocumentTokenizer.from_file(spark, tokenizer_file(name)), texts
    ) == token_ids(name, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(STORAGE_VOCABULARY))
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference_tokenizer.save(f"{tmp_path}/altered.json")
    document_tokenizer = DocumentTokenizer.from_file(
        spark, tmp_path / "altered.json", end_id=7
    )
    assert encode_texts(document_tokenizer, ["one\ntwo", None]) == [
        [*reference_tokenizer.encode("one\ntwo").ids, 7],
        [7],
    ]


def test_word_coder_encodes_correctly_after_cache_eviction():
    coder = WordCoder(
        lambda words: pa.array([list(word.encode()) for word in words], CODES_TYPE),
        capacity=20,
    )
    for texts in ([prose(seed % 3, 30), "", prose(seed, 5)] for seed in range(6)):
        assert encode_texts(coder, texts) == [list(text.encode()) for text in texts]
    assert encode_texts(coder, [None]) == [[]]


@pytest.mark.parametrize(
    "encoding, used",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_in_order_and_support_range_reads(
    spark, many_partitions, tokenizer, tmp_path, encoding, used
):
    layout = StorageLayout(encoding, row_group_bytes=8192, page_bytes=8192, page_rows=4)
    store = write_token_store(documents(spark, ROWS), tokenizer, str(tmp_path), layout)
    expected_ids = token_ids(STORAGE_VOCABULARY, [text for _, text in ROWS])
    assert collect_sorted(store.documents()) == sort_rows(
        (row[0], len(ids), ids) for row, ids in zip(ROWS, expected_ids)
    )

    ids_by_checksum = {
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)): ids for ids in expected_ids
    }
    stored_rows = sorted(store.checksums().collect(), key=lambda row: row.start)
    assert [row[:1] for row in stored_rows] == sort_rows(row[:1] for row in ROWS)
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert collect_sorted(store.metadata()) == sort_rows(row[:3] for row in stored_rows)

    token_stream = list(
        chain.from_iterable(ids_by_checksum[row.ids_crc32] for row in stored_rows)
    )
    for start, stop in [
        (5, 6),
        (1000, 90_000),
        (len(token_stream), len(token_stream) + 9),
    ]:
        spans = store.tokens_between(start, stop).orderBy("start").collect()
        assert (
            list(chain.from_iterable(row.ids for row in spans))
            == token_stream[start:stop]
        )

    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "documents").glob("*.parquet")
    ]
    assert len(file_metadata) > 1
    # Skip the first row group: it starts with the near-empty texts, too few IDs to benefit from dictionary encoding.
    for row_group in (metadata.row_group(1) for metadata in file_metadata):
        assert used in row_group.column(4).encodings
        assert (
            row_group.column(0).has_column_index
            and row_group.column(4).has_offset_index
        )


def test_reads_use_column_pruning_and_predicate_pushdown(spark, tokenizer, tmp_path):
    store = write_token_store(documents(spark, []), tokenizer, str(tmp_path))
    assert store.checksums().collect() == []
    assert (
        "ids:array"
        not in store.metadata()._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "EqualTo(doc_id,7)"
        in store.documents()
        .filter("doc_id = 7")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
