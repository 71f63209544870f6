"""Detect near-duplicate documents using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance d match on at least three of any d + 3 blocks, so joining on every combination
of three blocks finds all near-duplicate pairs (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
Fingerprints are deduplicated before the join. Oversized buckets are split the same way on their unmasked bits, and
each bucket emits a spanning forest instead of all its near-duplicate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal
from starloom.llm.names import unique_column_name
from starloom.llm.workers import prepare_text_workers
from starloom.operators.components import connected_components
from starloom.operators.joins import balanced_join
from starloom.scratch import materialize
from starloom.shipping import ship_package

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_BUCKET_KEY = ["mask", "blocks"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` for each row.

    ``component_id`` is the minimum ``doc_id`` in the connected component formed by linking fingerprints within
    Hamming distance ``max_distance``. Buckets with more than ``bucket_limit`` fingerprints are split further without
    affecting the result. Texts are never truncated; null and blank texts share fingerprint 0. Duplicate rows are
    preserved. Rows with a null ``doc_id`` are linked normally, but ``component_id`` is null only if every id in the
    group is null. Other columns are ignored. Empty input produces empty output.
    """
    prepare_text_workers(documents.sparkSession)
    fingerprints = materialize(
        documents.select(
            "doc_id", _build_fingerprint_column(shingle_words).alias("fingerprint")
        )
    )
    groups = _min_per_component(
        fingerprints, F.col("doc_id"), max_distance, bucket_limit
    )
    joined = balanced_join(fingerprints, groups, "fingerprint")
    return joined.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id``, unchanged, in each group from ``find_near_duplicate_groups``.

    Null ids sort last and ties are broken by text hash. Among rows with the same id and text, an arbitrary one is
    kept. Texts are scanned twice and never materialized; they are shuffled only if many rows must be dropped.
    """
    prepare_text_workers(documents.sparkSession)
    key_col = unique_column_name(documents, "key")
    text_hash = F.xxhash64(F.col("text").cast("binary"))
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_hash.alias("variant")
    )
    fingerprints = materialize(
        documents.select(doc_key, _build_fingerprint_column(shingle_words)).toDF(
            "document", "fingerprint"
        )
    )
    groups = _min_per_component(
        fingerprints, F.col("document"), max_distance, bucket_limit
    )
    joined = balanced_join(
        fingerprints.groupBy("document", "fingerprint").count(), groups, "fingerprint"
    )
    is_canonical = F.col("document") == F.col("least")
    duplicates = joined.filter(~is_canonical | (F.col("count") > 1)).select(
        "document", is_canonical
    )
    duplicates = materialize(duplicates.toDF(key_col, "heads_group"))

    keyed = documents.withColumn(key_col, doc_key)
    canonical_duplicates = duplicates.filter("heads_group")
    deduped = balanced_join(keyed, duplicates.select(key_col), key_col, "anti")
    if not canonical_duplicates.isEmpty():
        deduped = deduped.union(
            balanced_join(
                keyed, canonical_duplicates.select(key_col), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 2048
) -> DataFrame:
    """Return ``high, low`` fingerprint edges with the same connected components as all near-duplicate pairs."""
    ship_package(distinct_fingerprints.sparkSession)

    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [_extend_masks(mask, max_distance, 1) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    # A bucket with more than 2 ** d fingerprints has more than d unmasked bits, so it can always be split.
    limit = max(bucket_limit, 2**max_distance)
    pending, masks, forests = (
        distinct_fingerprints,
        array_literal(_extend_masks(0, max_distance, 3), "bigint"),
        [],
    )
    while True:
        entries = pending.select("fingerprint", F.explode(masks).alias("mask"))
        entries = entries.withColumn(
            "blocks", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            entries.groupBy(_BUCKET_KEY)
            .count()
            .filter(F.col("count") > limit)
            .drop("count")
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, forests, _link_within_buckets(entries, max_distance)
            )
        forests.append(
            _link_within_buckets(
                balanced_join(entries, oversized, _BUCKET_KEY, "anti"), max_distance
            )
        )
        pending = materialize(
            balanced_join(entries, oversized, _BUCKET_KEY, "semi").distinct()
        )
        masks = F.arrow_udf(refine_masks, "array<bigint>")("mask")


def _build_fingerprint_column(shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return F.arrow_udf(compute_fingerprints, "bigint")(F.col("text").cast("binary"))


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``value`` in its connected component as ``least``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    edges = link_fingerprints(nodes.select("fingerprint"), max_distance, bucket_limit)
    components = nodes.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    component_mins = components.groupBy("root").agg(F.min("own").alias("least"))
    return balanced_join(components, component_mins, "root").select(
        "fingerprint", "least"
    )


@cache
def _extend_masks(agreed: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Extend the bitmask ``agreed`` so that near duplicates matching on it also match on at least one returned mask."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    unmasked_bits = [bit for bit in bits if not agreed & bit]
    num_blocks = max_distance + shared_blocks
    blocks = [sum(unmasked_bits[start::num_blocks]) for start in range(num_blocks)]
    return [
        agreed + sum(block_subset)
        for block_subset in combinations(blocks, shared_blocks)
    ]


def _link_within_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    bucketed = (
        entries.repartition(*_BUCKET_KEY)
        .sortWithinPartitions("blocks", "mask")
        .select("mask", "fingerprint")
    )
    return bucketed.mapInArrow(
        partial(_link_sorted_buckets, max_distance), "high bigint, low bigint"
    )


def _link_sorted_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges per bucket. Buckets can span batches, so each batch's last one is carried over."""
    masks = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        blocks = fingerprints & masks
        bucket_ids = np.cumsum(
            np.append(False, (masks[1:] != masks[:-1]) | (blocks[1:] != blocks[:-1]))
        )
        roots = fingerprints[
            _build_spanning_forest(
                fingerprints.view(np.uint64), bucket_ids, max_distance
            )
        ]
        endpoints = fingerprints[roots != fingerprints], roots[roots != fingerprints]
        yield pa.record_batch(
            {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}
        )
        masks = masks[bucket_ids == bucket_ids[-1]]
        fingerprints = fingerprints[bucket_ids == bucket_ids[-1]]


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link rows within each bucket by Hamming distance and return the lowest row index in each row's component."""
    roots = np.arange(len(fingerprints))
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, side="right") - roots - 1
    )
    rows = np.flatnonzero(remaining_in_bucket)
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            endpoints = roots[matches], roots[matches + offset]
            roots[np.maximum(*endpoints)] = np.minimum(*endpoints)
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
