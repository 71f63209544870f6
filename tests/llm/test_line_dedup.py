import random
from collections import Counter
from os.path import commonprefix

from starloom.llm import suffix_array
from starloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import create_df, sort_rows, collect_sorted


def shared(left, right):
    return len(commonprefix([left, right]))


def test_suffix_array_lcp_and_longest_matches_equal_brute_force(spark):
    rng = random.Random(3)
    sequences = [
        "".join(rng.choices("aab" + "c" * (size % 2), k=size))
        for size in [*range(1, 14)] * 2
    ]
    sequences += [
        sequences[-1],
        sequences[-1][:-1] + "d",
        "d" + sequences[-1][1:],
        "a" * 12,
    ]
    text = "".join(sequences)
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    rows = [
        (position, position + len(suffix), sorted(text).index(suffix[0]))
        for position, suffix in enumerate(suffixes)
    ]
    symbols_df = create_df(spark, "at long, stop long, symbol long", rows)

    suffix_order = sorted(range(len(text)), key=suffixes.__getitem__)
    expected_lcp = [
        0,
        *(
            shared(suffixes[left], suffixes[right])
            for left, right in zip(suffix_order, suffix_order[1:])
        ),
    ]
    lcp_rows = collect_sorted(
        suffix_array.compute_lcp_array(
            suffix_array.build_suffix_array(symbols_df, len(text)), symbols_df
        )
    )
    assert lcp_rows == list(zip(range(len(text)), suffix_order, expected_lcp))

    match_lengths = [
        max((shared(suffix, earlier) for earlier in suffixes[:position]), default=0)
        for position, suffix in enumerate(suffixes)
    ]
    for block_size in (6, 1000):
        lcp_df = create_df(spark, "place long, at long, lcp long", lcp_rows)
        assert collect_sorted(
            suffix_array.find_longest_earlier_matches(lcp_df, len(text), block_size)
        ) == list(enumerate(match_lengths))


def brute_force_dedup(texts, min_chars):
    """Deduplicate lines by comparing each line-level suffix with every earlier suffix."""
    seen_suffixes, results = [], []
    document_frequency = Counter(
        line for text in texts for line in set(text.split("\n"))
    )
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            match_length = max(
                (shared(lines[start:], suffix) for suffix in seen_suffixes), default=0
            )
            is_full_match = text and match_length == len(lines)
            if (
                is_full_match
                or sum(
                    len(line.strip()) for line in lines[start : start + match_length]
                )
                >= min_chars
            ):
                removed_indices.update(range(start, start + match_length))
            if (
                match_length
                and len(lines[start].strip()) * (document_frequency[lines[start]] - 1)
                >= min_chars
            ):
                removed_indices.add(start)
            seen_suffixes.append(lines[start:])
        results.append(
            (
                "\n".join(
                    line
                    for index, line in enumerate(lines)
                    if index not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def test_dedup_matches_brute_force_and_preserves_edge_case_rows(spark):
    rng = random.Random(4)
    line_pool = [
        "",
        "  ",
        "Yes.",
        "A short line.",
        "Another short line.\r",
        prose("footer", 12),
        prose("passage", 60),
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, prose(rng.random(), 5)])
            for _ in range(rng.randint(1, 7))
        )
        for _ in range(60)
    ]
    texts += [
        texts[7],
        "\n".join(["Again and again."] * 6),
        f"{prose('clean', 9)}\nYes.\n{prose('end', 9)}",
    ]
    texts += [
        f"{prose(seed, 9)}\nNo.\n{prose(seed * 2, 9)}" for seed in ("left", "right")
    ]
    null_id_row = (None, line_pool[-1])
    docs_df = documents(
        spark,
        [*enumerate(texts), *EDGE_CASE_ROWS[:2], *EDGE_CASE_ROWS[4:], null_id_row],
    )

    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [
        (doc_id, *result) for doc_id, result in enumerate(brute_force_dedup(texts, 30))
    ]
    assert expected[61:63] == [
        (61, "Again and again.", 5),
        (62, texts[62].replace("Yes.\n", ""), 1),
    ]
    assert expected[63:] == [(63, texts[63], 0), (64, texts[64], 0)]
    expected += [
        (*row, 0) for row in [*EDGE_CASE_ROWS[:2], *EDGE_CASE_ROWS[4:], null_id_row]
    ]
    actual = deduplicated_df.collect()
    assert sort_rows(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == sort_rows(expected)
    assert Counter((row.key, row.runs, row.variant) for row in actual) == {
        ("key", "runs", "variant"): len(expected)
    }


def test_removes_short_boilerplate_and_duplicate_texts_but_keeps_incidental_repeats(
    spark,
):
    def build_page(seed, *body_lines):
        return "\n".join(
            [prose(f"top{seed}", 9), *body_lines, prose(f"bottom{seed}", 9)]
        )

    footer = "All rights reserved."
    unchanged = [
        (0, build_page(0, "", footer)),
        (3, "Hi."),
        (5, build_page(5, "Maybe so.")),
        *[(6, build_page(6, "Maybe so."))] * 5,
    ]
    duplicates = [
        (1, build_page(1, "", footer)),
        (2, build_page(2, "", footer)),
        (4, "Hi."),
    ]
    deduplicated_df = remove_repeated_lines(documents(spark, unchanged + duplicates))
    expected = [
        *((*row, 0) for row in unchanged),
        (1, build_page(1, ""), 1),
        (2, build_page(2, ""), 1),
        (4, "", 1),
    ]
    assert collect_sorted(
        deduplicated_df.select("doc_id", "text", "removed_lines")
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
