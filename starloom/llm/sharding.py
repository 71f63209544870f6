"""Partition a corpus into evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Linked documents
start evenly distributed. Each pass uses a join to find the shard containing most of each document's neighbours, then
admits the highest-gain moves within the shard quotas. Unlinked documents are assigned last to balance the shards.
Only per-bucket aggregates are collected to the driver, and the number of buckets depends only on the shard count.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal
from starloom.operators.joins import balanced_join
from starloom.operators.numbering import number_rows
from starloom.scratch import materialize

_BUCKETS_PER_SHARD = 64
_MOVE_BUCKETS = 8192
# A pass is considered stalled if it achieves less than this fraction of the proposed gain.
_CONVERGENCE_THRESHOLD = 0.01


def shard_documents(
    documents: DataFrame, shards: int, links: DataFrame | None = None, **options
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard`` and a consecutive 0-based ``slot`` within the shard for each row.

    ``size`` is the full text's UTF-8 byte length plus 1. Identical texts are linked, as are the id pairs in ``links``.
    ``options`` are passed to ``propagate_labels``. Null texts are treated as empty. Rows with a null or duplicate
    ``doc_id`` each get their own slot. Other columns are ignored. Empty input produces empty output.
    """
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    stat_exprs = (
        F.octet_length(text_bytes).cast("bigint") + 1,
        F.crc32(text_bytes),
        F.unhex(F.md5(text_bytes)),
    )
    doc_stats = materialize(
        documents.select("doc_id", *stat_exprs).toDF(
            "doc_id", "size", "text_crc32", "digest"
        )
    )
    nodes = number_rows(doc_stats, ["digest", "doc_id"], "node")

    # Link duplicates to the first node in their group, so each member needs only one edge.
    first_nodes = nodes.groupBy("digest").agg(
        F.min("node").alias("other"), F.count("*").alias("copies")
    )
    edges = balanced_join(nodes, first_nodes.filter("copies > 1"), "digest").select(
        "node", "other"
    )
    if links is not None:
        doc_nodes = nodes.groupBy("doc_id").agg(F.min("node"))
        mapped_links = balanced_join(
            links.toDF("one", "two"), doc_nodes.toDF("one", "node"), "one"
        )
        edges = edges.union(
            balanced_join(mapped_links, doc_nodes.toDF("two", "other"), "two").select(
                "node", "other"
            )
        )

    assignments = nodes.drop("digest").join(
        propagate_labels(nodes, edges, shards, **options), "node"
    )
    numbered = number_rows(assignments, ["shard", "node"], "place", start=0)
    counts = dict(numbered.groupBy("shard").count().collect())
    shard_offsets = array_literal(
        accumulate((counts.get(shard, 0) for shard in range(shards)), initial=0),
        "bigint",
    )
    slot = F.col("place") - F.get(shard_offsets, "shard")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int,
    *,
    slack: float = 0.005,
    max_passes: int = 12,
) -> DataFrame:
    """Assign a ``shard`` to each ``node``. Nodes must be distinct with a positive ``size``; ``edges`` are node pairs.

    No move may grow a shard beyond ``1 + slack`` times the mean size, so a group too large for one shard is split.
    On a tie, a node stays in its current shard. The result is independent of input partitioning.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    nodes = nodes.select("node", "size")
    edges = edges.toDF("node", "other").filter("node != other")
    edge_pair = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    symmetric_edges = materialize(edges.select(F.inline(edge_pair)).distinct())
    capacity = (1 + slack) * (nodes.agg(F.sum("size")).first()[0] or 0) / shards

    loads = [0] * shards
    assignments = materialize(
        _assign_to_lightest_shards(
            materialize(nodes.join(symmetric_edges.select("node").distinct(), "node")),
            loads,
        )
    )
    stalled_passes = 0
    for pass_index in range(max_passes):
        proposals = materialize(
            _propose_moves(assignments, symmetric_edges, shards, pass_index)
        )
        buckets = proposals.groupBy("shard", "target", "tier", "lot").agg(
            F.sum("size"), F.sum("gain")
        )
        buckets = buckets.toDF(
            "shard", "target", "tier", "lot", "size", "gain"
        ).toArrow()
        if not len(buckets):
            break
        admitted = buckets.take(
            pa.array(_admit_moves(buckets.to_pylist(), loads, capacity), pa.int64())
        )
        admitted_keys = nodes.sparkSession.createDataFrame(
            admitted.drop_columns(["size", "gain"])
        )
        moves = proposals.join(
            F.broadcast(admitted_keys), admitted_keys.columns, "semi"
        ).select("node", "target")
        updated = assignments.join(moves, "node", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        assignments = materialize(updated.drop("target"))
        is_stalled = sum(admitted["gain"].to_pylist()) < _CONVERGENCE_THRESHOLD * sum(
            buckets["gain"].to_pylist()
        )
        if (stalled_passes := stalled_passes + 1 if is_stalled else 0) == 2:
            break
    unlinked = _assign_to_lightest_shards(
        materialize(nodes.join(assignments, "node", "anti")), loads
    )
    return assignments.unionByName(unlinked).select("node", "shard")


def _assign_to_lightest_shards(nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Bucket the nodes and assign each bucket, largest first, to the least-loaded ``shard``. Mutates ``loads``."""
    bucket_id = F.pmod(
        F.xxhash64("node"), F.lit(_BUCKETS_PER_SHARD * len(loads))
    ) * 64 + _bit_length("size")
    nodes = nodes.withColumn("lot", bucket_id)
    buckets = nodes.groupBy("lot").agg(F.sum("size").alias("size")).toArrow()
    buckets = buckets.sort_by([("size", "descending"), ("lot", "ascending")])
    load_heap = sorted(zip(loads, range(len(loads))))
    shard_ids = []
    for size in buckets["size"].to_pylist():
        shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        shard_ids.append(shard)
    shard_lookup = nodes.sparkSession.createDataFrame(
        pa.table({"lot": buckets["lot"], "shard": pa.array(shard_ids, pa.int32())})
    )
    return nodes.join(F.broadcast(shard_lookup), "lot").drop("lot")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, shards: int, pass_index: int
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own, with the difference as ``gain``."""
    neighbour_shards = balanced_join(
        edges, assignments.select("node", "shard").toDF("other", "target"), "other"
    )
    vote = F.struct(
        "count", F.xxhash64("node", "target", F.lit(pass_index)).alias("luck"), "target"
    )
    votes = neighbour_shards.groupBy("node", "target").count().groupBy("node")
    votes = votes.agg(
        F.collect_list(vote).alias("votes"), F.sum("count").alias("degree")
    ).join(assignments, "node")
    best = F.array_max("votes")
    current = F.get(F.filter("votes", lambda v: v["target"] == F.col("shard")), 0)
    gain = best["count"] - F.zeroifnull(current["count"])
    proposals = votes.select(
        "node",
        "size",
        "shard",
        "degree",
        best["target"].alias("target"),
        gain.alias("gain"),
    )
    proposals = materialize(proposals.filter("gain > 0"))

    # Neighbours that swap shards stay separated, so defer a move if a higher-priority neighbour targets the node's
    # shard. Lower-degree nodes have priority first; the order reverses each pass in case a quota blocked their move.
    sort_sign = -1 if pass_index % 2 else 1
    priority = F.array(sort_sign * F.col("degree"), sort_sign * F.col("node"))
    incoming = (
        balanced_join(edges, proposals, "node")
        .groupBy("other", "target")
        .agg(F.min(priority))
    )
    proposals = proposals.join(
        incoming.toDF("node", "shard", "first_comer"), ["node", "shard"], "left"
    )
    proposals = proposals.filter(
        F.col("first_comer").isNull() | (priority < F.col("first_comer"))
    )
    bucket_id = F.pmod(
        F.xxhash64("node", F.lit(pass_index)), F.lit(max(1, _MOVE_BUCKETS // shards**2))
    )
    return proposals.select(
        "node",
        "size",
        "shard",
        "target",
        "gain",
        _bit_length("gain").alias("tier"),
        bucket_id.alias("lot"),
    )


def _admit_moves(buckets: list[dict], loads: list[int], capacity: float) -> list[int]:
    """Return the indices of the buckets allowed to move, and update ``loads`` in place.

    All moves are tentatively admitted so that full shards can exchange buckets. Each shard over its quota then
    reverts the incoming moves with the lowest gain per byte, until all shards are within quota.
    """
    quotas = [max(capacity, load) for load in loads]
    incoming_by_shard = defaultdict(list)
    for index, bucket in sorted(
        enumerate(buckets), key=lambda entry: (_move_cost(entry[1]), *entry[1].values())
    ):
        incoming_by_shard[bucket["target"]].append(index)
        loads[bucket["shard"]] -= bucket["size"]
        loads[bucket["target"]] += bucket["size"]
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > quotas[shard]:
            bucket = buckets[incoming_by_shard[shard].pop()]
            loads[shard] -= bucket["size"]
            loads[bucket["shard"]] += bucket["size"]
            shards_to_check.append(bucket["shard"])
    return [index for indices in incoming_by_shard.values() for index in indices]


def _move_cost(bucket: dict) -> float:
    return bucket["size"] / bucket["gain"]


def _bit_length(column: str) -> Column:
    """Return the number of bits needed to represent a positive integer."""
    return F.length(F.bin(column))
