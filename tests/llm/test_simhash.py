import random
import re
from itertools import combinations

import pytest
import xxhash

from starloom.llm.queries import find_near_duplicate_documents
from starloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import create_df, sort_rows, collect_sorted

ORIGINAL = prose("original", 900)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "One"),
    (2, "ONE\x0b"),
    (3, "one two"),
    (4, "É"),
    (5, "é"),
    (6, prose("other", 900)),
]
ROWS += [
    (10 + edits, f"{ORIGINAL} {prose('appendix', 3 * edits)}") for edits in range(25)
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return component_by_node


def pairs_within_distance(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = components(
        distinct_fingerprints, pairs_within_distance(distinct_fingerprints, 3)
    )
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_groups_match_all_pairs_comparison(spark, tmp_path, expected):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted(find_near_duplicate_documents(spark, str(tmp_path))) == expected
    )


def test_keeps_exactly_one_row_per_group(spark, expected):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # The duplicate doc_id has two different texts, so it represents two groups.
    representatives = [
        *{(component, "serial") for *_, component in expected},
        (2**40 + 1, "serial"),
    ]
    assert collect_sorted(deduplicated_df.select("doc_id", "serial")) == sort_rows(
        representatives
    )


def test_dedup_is_order_independent_and_removes_exact_duplicates(
    spark, many_partitions
):
    rows = [
        (1, ORIGINAL),
        (1, ORIGINAL.upper()),
        (None, ORIGINAL),
        *[(2, "Again")] * 50,
        *[(None, "Alone")] * 2,
    ]
    results = [
        collect_sorted(
            drop_near_duplicates(
                create_df(spark, "doc_id long, text string", input_rows)
            )
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert sort_rows(
        (doc_id, text.lower()) for doc_id, text in results[0]
    ) == sort_rows([(1, ORIGINAL), (2, "again"), (None, "alone")])


@pytest.mark.parametrize(
    "distance, bucket_limit", [(3, 2048), (3, 60), (1, 30), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, settings, distance, bucket_limit
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    rng = random.Random(5)
    centres = [rng.getrandbits(64)] * 250 + [rng.getrandbits(64) for _ in range(40)] * 3
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in centres
    )
    fingerprints = {
        (centre ^ mask) - 2**63 for centre, mask in zip(centres, flip_masks)
    }
    edges_df = link_fingerprints(
        create_df(spark, "fingerprint long", list(zip(fingerprints))),
        distance,
        bucket_limit,
    )
    assert components(fingerprints, edges_df.distinct().collect()) == components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
