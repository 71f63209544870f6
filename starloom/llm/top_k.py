"""Exact top-k maximum inner product search, with vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
Candidates are sharded by descending norm. The first shard gives each query an initial score threshold, and the query
then searches only the shards that could beat it. A task holds one block of queries and one shard, which it splits into
buckets of similar norm. A query's threshold, divided by its own norm and the bucket's largest, is the minimum cosine
similarity for a result in that bucket. If it is high, the bucket is pruned by coordinate ranges, otherwise only by norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import flatten_lists, concat_ranges, find_runs
from starloom.operators.numbering import number_rows
from starloom.scratch import materialize
from starloom.shipping import ship_package

_SMALLEST_BUCKET = 32
_LARGEST_BUCKET = 1024
_LENGTH_RATIO = 0.9
_QUERIES_AT_ONCE, _PRODUCTS_AT_ONCE = 512, 4096
_FOCUS_COORDINATES = 3
# The minimum cosine at which a coordinate range is selective enough to justify the lookup.
_COORDINATE_PRUNING_FROM = 0.9
# Bounds are computed in floating point, so each is relaxed by this fraction of the product of the norms.
_ROUNDING_TOLERANCE = 1e-6


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_own_id: bool = True,
    shard_size: int = 16_384,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller
    ``vec_id``. Rows with a null id, vector or component are dropped, duplicate rows are kept, and shorter vectors
    are zero-padded. Scores that overflow are clamped to the bigint range. An empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    query_blocks = _group_by_norm(queries, "block", block_size)
    shards = _group_by_norm(candidates, "shard", shard_size)
    shard_max_norms = shards.filter(F.col("number") % shard_size == 0).select(
        "shard", F.col("length").alias("longest")
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id)

    def search_shards(
        routed_queries: DataFrame, block_shard_pairs: DataFrame
    ) -> DataFrame:
        replicated = shards.join(block_shard_pairs, "shard")
        replicated = replicated.select("block", "shard", "vec_id", "vector").toDF(
            "for_block", "own", "id", "components"
        )
        cogrouped = routed_queries.groupBy("block", "shard").cogroup(
            replicated.groupBy("for_block", "own")
        )
        return cogrouped.applyInArrow(
            search, "number bigint, query_id bigint, vec_id bigint, score bigint"
        )

    initial_queries = query_blocks.withColumns(
        {"shard": F.lit(0), "threshold": F.lit(-np.inf)}
    )
    results = search_shards(
        initial_queries,
        materialize(initial_queries.select("block", "shard").distinct()),
    )
    if (num_shards := shard_max_norms.count()) > 1:
        results = materialize(results)
        kth_score = F.when(F.count("*") == k, F.min("score").cast("double")).alias(
            "threshold"
        )
        pending = query_blocks.join(
            results.groupBy("number").agg(kth_score), "number", "left"
        ).fillna({"threshold": -np.inf})
        min_norm = F.when(
            F.col("threshold") > 0,
            F.col("threshold") / F.col("length") / (1 + _ROUNDING_TOLERANCE),
        ).otherwise(0)
        pending = pending.withColumn("needed", min_norm)
        pairs = materialize(
            _pair_with_remaining_shards(pending, shard_max_norms, num_shards)
        )
        results = results.union(
            search_shards(
                pending.join(pairs, "block").filter("longest >= needed"), pairs
            )
        )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _pair_with_remaining_shards(
    queries: DataFrame, shard_max_norms: DataFrame, num_shards: int
) -> DataFrame:
    """Pair each ``block`` with the remaining shards whose maximum norm is large enough for any of its queries."""
    blocks = queries.groupBy("block").agg(F.min("needed").alias("needed"))
    pairs = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(1), F.lit(num_shards - 1)))
    ).join(shard_max_norms, "shard")
    return pairs.filter("longest >= needed").select("block", "shard", "longest")


def _group_by_norm(vectors: DataFrame, group_col: str, group_size: int) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    numbered = number_rows(
        typed.withColumn("length", norm).dropna(),
        [F.desc("length"), "vec_id"],
        "number",
        0,
    )
    return numbered.withColumn(
        group_col, F.expr(f"CAST(number DIV {group_size} AS int)")
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    components: np.ndarray

    @classmethod
    def of(
        cls,
        ids: pa.ChunkedArray,
        vectors: pa.ChunkedArray,
        dimensions: int | None = None,
    ) -> _Vectors:
        """Build a zero-padded matrix, dropping components beyond ``dimensions``, which would be multiplied by zero."""
        values, offsets = flatten_lists(vectors)
        sizes = np.diff(offsets)
        matrix = np.zeros(
            (len(sizes), max(sizes.max(initial=1), dimensions or 1)), np.int64
        )
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
        return cls(ids.to_numpy(), matrix[:, :dimensions])

    def __getitem__(self, rows: slice | np.ndarray) -> _Vectors:
        return _Vectors(self.ids[rows], self.components[rows])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norms. Zero vectors get norm 1, which keeps the bounds valid and avoids division by zero."""
        return np.maximum(np.linalg.norm(self.components, axis=1), 1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.components / self.lengths[:, None]

    @cached_property
    def coordinate_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Row indices sorted by each coordinate f, and the values offset by 4f so the flattened array stays sorted."""
        rows = np.argsort(self.directions.T, axis=1)
        values = (
            np.take_along_axis(self.directions.T, rows, axis=1)
            + 4 * np.arange(len(rows))[:, None]
        )
        return rows.ravel(), values.ravel()


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    candidates = _prune_duplicate_vectors(
        _Vectors.of(shard["id"], shard["components"]), k
    )
    buckets = list(_iter_norm_buckets(candidates[np.argsort(-candidates.lengths)]))
    results = []
    for start in range(0, len(block), _QUERIES_AT_ONCE):
        batch = block.slice(start, _QUERIES_AT_ONCE)
        queries = _Vectors.of(
            batch["vec_id"], batch["vector"], candidates.components.shape[1]
        )
        thresholds = batch["threshold"].to_numpy().copy()
        top_k = np.zeros((3, 0), np.int64)
        for bucket in buckets:
            rows, columns = _find_candidates(
                queries, thresholds, bucket, k, exclude_own_id
            )
            scores = _compute_exact_products(queries, rows, bucket, columns)
            top_k = _keep_top_k(
                np.hstack([top_k, [rows, bucket.ids[columns], scores]]), thresholds, k
            )
        query_keys = (
            batch.select(["number", "vec_id"])
            .take(top_k[0])
            .rename_columns(["number", "query_id"])
        )
        results.append(
            query_keys.append_column("vec_id", [top_k[1]]).append_column(
                "score", [top_k[2]]
            )
        )
    return pa.concat_tables(results)


def _prune_duplicate_vectors(vectors: _Vectors, k: int) -> _Vectors:
    """Keep the ``k`` smallest ids among equal vectors, which always tie, plus one in case the query's id is excluded."""
    matrix = np.ascontiguousarray(vectors.components)
    _, groups = np.unique(
        matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel(),
        return_inverse=True,
    )
    unique_pairs, inverse = np.unique(
        np.column_stack([groups, vectors.ids]), axis=0, return_inverse=True
    )
    _, sizes = find_runs(unique_pairs[:, 0])
    return vectors[concat_ranges(np.zeros_like(sizes), sizes)[inverse.ravel()] <= k]


def _iter_norm_buckets(vectors_by_norm_desc: _Vectors) -> Iterator[_Vectors]:
    norms, start = vectors_by_norm_desc.lengths, 0
    while start < len(norms):
        num_similar = (
            np.searchsorted(-norms, -_LENGTH_RATIO * norms[start], side="right") - start
        )
        stop = start + int(np.clip(num_similar, _SMALLEST_BUCKET, _LARGEST_BUCKET))
        yield vectors_by_norm_desc[start:stop]
        start = stop


def _find_candidates(
    queries: _Vectors,
    thresholds: np.ndarray,
    bucket: _Vectors,
    k: int,
    exclude_own_id: bool,
) -> np.ndarray:
    """Return the (query row, bucket row) index pairs whose inner product could be in the top ``k``."""
    min_norms = (
        _relax_thresholds(thresholds, queries.lengths * bucket.lengths[0])
        / queries.lengths
    )
    min_cosines = min_norms / bucket.lengths[0]
    high_cosine_rows = np.flatnonzero(
        (min_cosines >= _COORDINATE_PRUNING_FROM) & (min_cosines <= 1)
    )
    rows, columns = _prune_by_coordinates(
        queries.directions[high_cosine_rows], min_cosines[high_cosine_rows], bucket
    )
    pairs = np.array([high_cosine_rows[rows], columns])

    low_cosine_rows = np.flatnonzero(min_cosines < _COORDINATE_PRUNING_FROM)
    candidates = bucket[
        : np.count_nonzero(
            bucket.lengths >= min_norms[low_cosine_rows].min(initial=np.inf)
        )
    ]
    products = queries.components[low_cosine_rows].astype(
        float
    ) @ candidates.components.T.astype(float)
    if exclude_own_id:
        products[queries.ids[low_cosine_rows, None] == candidates.ids] = -np.inf
    kth_scores = (
        np.partition(products, -k, axis=1)[:, -k] if products.shape[1] >= k else -np.inf
    )
    min_scores = _relax_thresholds(
        np.maximum(thresholds[low_cosine_rows], kth_scores),
        queries.lengths[low_cosine_rows] * bucket.lengths[0],
    )
    rows, columns = np.nonzero(products >= min_scores[:, None])
    pairs = np.hstack([pairs, [low_cosine_rows[rows], columns]])
    return (
        pairs[:, queries.ids[pairs[0]] != bucket.ids[pairs[1]]]
        if exclude_own_id
        else pairs
    )


def _relax_thresholds(thresholds: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Lower the thresholds to allow for rounding error and for products that tie only after clamping to 64 bits."""
    return np.where(
        thresholds <= -(2.0**63),
        -np.inf,
        np.minimum(thresholds, 2.0**63) - _ROUNDING_TOLERANCE * scales,
    )


def _prune_by_coordinates(
    directions: np.ndarray, min_cosines: np.ndarray, bucket: _Vectors
) -> tuple[np.ndarray, ...]:
    """Return the (query row, bucket row) index pairs whose focus coordinates are in the feasible range.

    If a vector is within some angle of a query, their angles to any axis differ by at most that angle.
    """
    if not len(directions):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    focus_dims = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(directions, focus_dims, axis=1).clip(-1, 1))
    max_angles = np.arccos(min_cosines)[:, None]
    lower_bounds = np.cos(np.minimum(angles + max_angles, np.pi)) - _ROUNDING_TOLERANCE
    upper_bounds = np.cos(np.maximum(angles - max_angles, 0)) + _ROUNDING_TOLERANCE

    sorted_rows, values = bucket.coordinate_lists
    starts, stops = (
        np.searchsorted(values, bounds[:, 0] + 4 * focus_dims[:, 0])
        for bounds in (lower_bounds, upper_bounds)
    )
    rows = np.repeat(np.arange(len(starts)), stops - starts)
    columns = sorted_rows[concat_ranges(starts, stops - starts)]
    coordinates = bucket.directions[columns[:, None], focus_dims[rows]]
    is_feasible = (
        (coordinates >= lower_bounds[rows]) & (coordinates <= upper_bounds[rows])
    ).all(axis=1)
    return rows[is_feasible], columns[is_feasible]


def _compute_exact_products(
    queries: _Vectors, rows: np.ndarray, bucket: _Vectors, columns: np.ndarray
) -> np.ndarray:
    limits = np.iinfo(np.int64)
    dtype = np.int64 if queries.lengths.max() * bucket.lengths[0] < 2.0**62 else object
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(rows), _PRODUCTS_AT_ONCE):
        batch = slice(start, start + _PRODUCTS_AT_ONCE)
        left = queries.components[rows[batch]].astype(dtype)
        right = bucket.components[columns[batch]].astype(dtype)
        scores[batch] = (left * right).sum(axis=1).clip(limits.min, limits.max)
    return scores


def _keep_top_k(results: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top ``k`` (query row, id, score) columns, and raise its threshold in place to the k-th score."""
    results = results[:, np.lexsort((results[1], ~results[2], results[0]))]
    _, sizes = find_runs(results[0])
    ranks = concat_ranges(np.ones_like(sizes), sizes)
    rows, _, scores = results[:, ranks == k]
    thresholds[rows] = np.maximum(thresholds[rows], scores)
    return results[:, ranks <= k]
