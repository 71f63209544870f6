"""Tests for benchmark decontamination. All questions and answers here are synthetic."""

import random

import numpy as np
import pytest

from starloom.llm import bm25
from starloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_and_answer,
)
from starloom.llm.queries import find_benchmark_leaks, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import data_folder, create_df, sort_rows, collect_sorted

ITEM_SCHEMA = "item_id long, question string, answer string"
ITEMS = [
    (number, prose(f"q{number}", 24), prose(f"a{number}", 6)) for number in range(20)
]
ITEMS += [
    ITEMS[0],
    (20, None, None),
    (21, "?!", ""),
    (22, "Really?", "Yes."),
    (None, "東京の天気は晴れです", None),
]


def item_text(index):
    return " ".join(ITEMS[index][1:])


CONTAMINATED_ROWS = [
    (1, f"{prose(1, 40_000)} {item_text(0)}"),
    (2, f"{item_text(1).upper().replace(' ', ', ')}\n{prose(2, 300)} {item_text(2)}"),
    (3, f"{prose(3, 50)} {ITEMS[3][1]} {prose(4, 50)}"),
    (4, "明日も東京の天気は晴れです。"),
    (7, "really, yes"),
    *(
        (10 + offset, f"{prose(5, offset)} {item_text(4)} {prose(6, 200)}")
        for offset in range(80, 130, 7)
    ),
]
CLEAN_ROWS = [
    *EDGE_CASE_ROWS,
    (5, " ".join(reversed(item_text(5).split()))),
    (6, f"{prose(7, 50)} {ITEMS[6][2]} really yes"),
]


@pytest.mark.parametrize(
    "block_size, threshold",
    [(1, 0.5), (4, 0.2), (4, 1.5), (16, 1.0), (500, 1.0), (4, 99)],
)
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block_size, threshold):
    monkeypatch.setattr(bm25, "_CURSORS_AT_ONCE", 2000)
    rng = np.random.default_rng(block_size)
    term_probs = 1 / np.arange(1, 81)
    impacts = rng.random((150, 80)) * (rng.random((150, 80)) < term_probs)
    query_terms = (rng.random((60, 80)) < 2 * term_probs) & impacts.any(axis=0)
    items, terms = impacts.nonzero()
    index = bm25.BlockMaxIndex(terms, items, impacts[items, terms], block_size)

    scores = query_terms @ impacts.T
    hits = sorted(index.search(*query_terms.nonzero(), threshold))
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_finds_leaks_regardless_of_position_and_index_sharding(spark):
    docs_df = documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS)
    items_df = create_df(spark, ITEM_SCHEMA, ITEMS)
    annotated_df = find_leaks(docs_df, items_df)
    assert annotated_df.columns == docs_df.columns
    leaks_df = annotated_df.selectExpr("doc_id", "inline(leaks)")
    leaks = collect_sorted(leaks_df)
    assert [
        (doc_id, item_id, *overlaps) for doc_id, item_id, _, *overlaps in leaks
    ] == [
        (1, 0, 1, 1),
        (2, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 3, 1, 0),
        (4, None, 1, 0),
        (7, 22, 1, 1),
        *((doc_id, 4, 1, 1) for doc_id, _ in CONTAMINATED_ROWS[5:]),
    ]
    assert (
        collect_sorted(
            find_leaks(docs_df, items_df, words_per_index=250).selectExpr(
                "doc_id", "inline(leaks)"
            )
        )
        == leaks
    )


def collect_leaks(spark, texts, items):
    annotated_df = find_leaks(
        documents(spark, list(enumerate(texts))), create_df(spark, ITEM_SCHEMA, items)
    )
    return collect_sorted(
        annotated_df.selectExpr("doc_id", "inline(leaks)").drop("score")
    )


def test_finds_standalone_short_question_or_answer_from_long_item(spark):
    items = [
        *ITEMS,
        (30, prose("short q", 12), prose("long a", 150)),
        (31, prose("long q", 150), prose("short a", 10)),
    ]
    texts = [
        f"{prose(1, 300)} {excerpt} {prose(2, 300)}"
        for excerpt in (items[-2][1], items[-1][2])
    ]
    assert collect_leaks(spark, texts, items) == [(0, 30, 1, 0), (1, 31, 0, 1)]


def test_flags_long_ngram_or_large_overlap_regardless_of_item_length(spark):
    words = prose("long question", 200).split()
    repeated_phrase = prose("refrain", 4)
    items = [
        (1, " ".join(words), "yes"),
        (2, " ".join(f"{repeated_phrase} {prose(seed, 9)}" for seed in range(6)), "no"),
    ]

    def embed_spans(*spans):
        return " x ".join(
            [
                prose("start", 390),
                *(" ".join(words[start : start + size]) for start, size in spans),
                "end",
            ]
        )

    contaminated = [
        embed_spans((50, 90)),
        embed_spans((0, 20)),
        embed_spans((187, 13)),
        embed_spans((0, 8), (60, 8), (120, 4)),
    ]
    clean = [
        embed_spans((0, 12)),
        embed_spans((0, 7), (7, 7)),
        embed_spans((0, 8), (60, 7), (120, 4)),
        f"just {repeated_phrase} once",
    ]
    assert [leak[:2] for leak in collect_leaks(spark, contaminated + clean, items)] == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def ngram_overlap_positions(words, other_words, n):
    text = f" {' '.join(other_words)} "
    starts = (
        i
        for i in range(len(words) - n + 1)
        if f" {' '.join(words[i : i + n])} " in text
    )
    return {start + offset for start in starts for offset in range(n)}


def is_leak(text, question, answer):
    words = f"{question} {answer}".split()
    answer_start = len(question.split())
    overlap = ngram_overlap_positions(words, text.split(), 4)
    spans = range(answer_start), range(answer_start, len(words)), range(len(words))
    meets_ratio = any(
        len(overlap.intersection(span)) >= max(10, len(span) / 2) for span in spans
    )
    meets_count = (
        len(overlap) >= 20
        and len(ngram_overlap_positions(text.split(), words, 4)) >= 20
    )
    return (
        meets_ratio
        or meets_count
        or bool(ngram_overlap_positions(words, text.split(), 13))
    )


def test_retrieval_matches_brute_force_verification(spark):
    rng = random.Random(8)
    common_words = prose("common", 12).split()

    def generate_text():
        sampled_words = rng.choices(common_words, k=rng.randint(5, 30))
        return " ".join(
            [*sampled_words, *prose(rng.random(), rng.choice([0, 3, 30])).split()]
        )

    def sample_excerpts(words):
        starts = rng.choices(range(len(words)), k=rng.randint(1, 4))
        return " x ".join(
            " ".join(words[start : start + rng.randint(4, 20)]) for start in starts
        )

    items = [(item_id, generate_text(), generate_text()) for item_id in range(30)]
    texts = [
        sample_excerpts(f"{question} {answer}".split())
        for _, question, answer in items * 15
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, *item in items
        if is_leak(text, *item)
    ]
    assert 100 < len(expected) < len(texts)
    assert [leak[:2] for leak in collect_leaks(spark, texts, items)] == expected


def test_preserves_clean_documents(spark):
    clean_df = drop_contaminated(
        documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS),
        create_df(spark, ITEM_SCHEMA, ITEMS),
    )
    assert collect_sorted(clean_df.select("doc_id", "text", "leaks")) == sort_rows(
        (*row, "leaks") for row in CLEAN_ROWS
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert drop_contaminated(
        documents(spark, CONTAMINATED_ROWS), create_df(spark, ITEM_SCHEMA, [])
    ).count() == len(CONTAMINATED_ROWS)
    assert (
        drop_contaminated(
            documents(spark, []), create_df(spark, ITEM_SCHEMA, ITEMS)
        ).collect()
        == []
    )


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["One. Two? Three.\n", "Which one\nThis", "Only one.", None]
    assert collect_sorted(
        split_question_and_answer(
            create_df(spark, "item_id long, text string", list(enumerate(texts)))
        )
    ) == [
        (0, "One. Two? ", "Three."),
        (1, "Which one\n", "This"),
        (2, "Only one.", ""),
        (3, None, None),
    ]


def test_flags_sample_documents_containing_benchmark_items(spark):
    folder = data_folder("sf0.01")
    items = [
        row.text.lower() for row in read_table(spark, folder, "benchmark").collect()
    ]
    results = (
        find_benchmark_leaks(spark, folder)
        .join(read_table(spark, folder, "documents"), "doc_id")
        .collect()
    )
    exact_match_ids = {
        row.doc_id for row in results if any(item in row.text.lower() for item in items)
    }
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(exact_match_ids)
