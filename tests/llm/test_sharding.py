import random
import zlib
from collections import Counter, defaultdict

from starloom.llm.sharding import propagate_labels, shard_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import create_df, sort_rows


def get_shard_loads(assignments):
    loads = Counter()
    for row in assignments:
        loads[row.shard] += row.size
    return loads


def test_colocates_duplicate_and_linked_documents_in_balanced_shards_with_contiguous_slots(
    spark,
):
    edge_case_rows = [row for row in EDGE_CASE_ROWS if row[0] != 2**40]
    rows = [
        *edge_case_rows,
        *((doc_id, prose(min(doc_id, 600 + doc_id % 30), 20)) for doc_id in range(700)),
    ]
    links_df = create_df(
        spark,
        "source long, target long",
        [(1, 2), (3, 2), (1, 2), (4, 4), (5, None), (6, 9999)],
    )
    assignments = shard_documents(documents(spark, rows), 4, links_df).collect()

    encoded_docs = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected_metadata = (
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_docs
    )
    assert sort_rows(row[:3] for row in assignments) == sort_rows(expected_metadata)
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shards_by_group["linked" if row.doc_id in (1, 2, 3) else row.text_crc32].add(
            row.shard
        )
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots_by_shard[shard]) == list(range(len(slots_by_shard[shard])))
        for shard in range(4)
    )
    assert max(get_shard_loads(assignments).values()) < 1.01 * min(
        get_shard_loads(assignments).values()
    )


def test_splits_oversized_group_and_isolates_oversized_document(spark):
    rows = [(doc_id, prose(max(doc_id, 1500), 20)) for doc_id in range(3000)] + [
        (-1, prose("long", 21_000))
    ]
    assignments = shard_documents(documents(spark, rows), 8, max_passes=2).collect()
    mean_load = sum(row.size for row in assignments) / 8
    oversized_doc = next(row for row in assignments if row.doc_id == -1)
    assert all(
        load <= 1.005 * mean_load
        for shard, load in get_shard_loads(assignments).items()
        if shard != oversized_doc.shard
    )
    assert not any(
        row.shard == oversized_doc.shard and row.doc_id > 1500 for row in assignments
    )


def test_label_propagation_beats_random_edge_cut_within_shard_capacity(spark):
    rng = random.Random(2)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(4)
    ]
    nodes_df = create_df(
        spark, "node long, size long", [(node, 1) for node in range(800)]
    )
    shard_by_node = dict(
        propagate_labels(
            nodes_df,
            create_df(spark, "a long, b long", edges),
            4,
            slack=0.05,
            max_passes=4,
        ).collect()
    )
    assert (
        len(shard_by_node) == 800
        and max(Counter(shard_by_node.values()).values()) <= 210
    )
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.3 * len(edges)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 16).collect() == []
