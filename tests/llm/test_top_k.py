import math

import duckdb
import numpy as np
import pytest

from starloom.llm import top_k
from starloom.llm.queries import NEAREST_EMBEDDINGS_SQL, find_nearest_embeddings
from tests.support import data_folder, create_df, sort_rows, collect_sorted

SCHEMA = "vec_id long, vector array<long>, length string, shard string"


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    results = []
    for query_id, query in drop_nulls(queries):
        inner_products = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in drop_nulls(candidates)
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in inner_products
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sort_rows(results)


def search(spark, queries, candidates, k, **kwargs):
    input_dfs = (
        create_df(spark, SCHEMA, [(*row, "x", "y") for row in rows])
        for rows in (queries, candidates)
    )
    return collect_sorted(top_k.top_inner_products(*input_dfs, k, **kwargs))


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_pruned_search_matches_brute_force(spark, spread_of_lengths):
    rng = np.random.default_rng(spread_of_lengths)
    points = rng.normal(size=(900, 3))
    points *= (
        100
        * rng.lognormal(0, spread_of_lengths, (900, 1))
        / np.linalg.norm(points, axis=1, keepdims=True)
    )
    rows = list(enumerate(points.astype(int).tolist()))
    rows += [(1000 + index, rows[0][1]) for index in range(300)]
    assert search(
        spark, rows[::9], rows, 5, shard_size=400, block_size=50
    ) == brute_force_top_k(rows[::9], rows, 5)


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_vectors(spark, k):
    rows = [
        (1, [0, 0]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
        (5, [-3]),
        (6, [2, 5, 7]),
        (6, [2, 5, 7]),
    ]
    rows += [
        (7, [2**31 + 1, 1]),
        (8, [2**31 + 1, 2]),
        (9, [2**62, 0]),
        (10, [-(2**62), 0]),
        (11, [1] * 3000),
    ]
    assert search(spark, rows, rows, k, shard_size=3) == brute_force_top_k(
        rows, rows, k
    )


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(spark):
    rows = [(vec_id, [5, 5]) for vec_id in (0, 0, 0, 0, *range(1, 200))] + [
        (200, [1, 7]),
        (201, [9, 0]),
    ]
    ids, components = map(np.array, zip(*rows))
    assert top_k._prune_duplicate_vectors(
        top_k._Vectors(ids, components), 3
    ).ids.tolist() == [0, 0, 0, 0, 1, 2, 3, 200, 201]
    queries = [rows[0], rows[5], *rows[-3:]]
    assert search(spark, queries, rows, 3, shard_size=64) == brute_force_top_k(
        queries, rows, 3
    )


def test_query_block_pairs_only_with_shards_meeting_its_lowest_norm_threshold(spark):
    queries_df = create_df(
        spark, "block int, needed double", [(0, 9.0), (0, 5.0), (1, 0.0), (2, 9.0)]
    )
    shard_norms_df = create_df(
        spark, "shard int, longest double", [(0, 10.0), (1, 5.0), (2, 0.0)]
    )
    assert collect_sorted(
        top_k._pair_with_remaining_shards(queries_df, shard_norms_df, 3)
    ) == [(0, 1, 5.0), (1, 1, 5.0), (1, 2, 0.0)]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    assert search(spark, [(1, [1])], [], 3) == search(spark, [], [(1, [1])], 3) == []
    assert search(spark, [(1, [1])], [(1, [1])], 3) == []


def test_coordinate_pruning_removes_most_candidates_without_false_negatives():
    bucket = top_k._Vectors(
        np.arange(1000), np.random.default_rng(2).integers(-99, 99, (1000, 4))
    )
    queries = bucket.directions[:40]
    candidate_pairs = set(
        zip(*top_k._prune_by_coordinates(queries, np.full(40, 0.95), bucket))
    )
    assert (
        set(zip(*np.nonzero(queries @ bucket.directions.T >= 0.95))) <= candidate_pairs
    )
    assert len(candidate_pairs) < 0.1 * 40 * 1000


def test_nearest_embeddings_match_reference_sql_and_exclude_non_finite_vectors(
    spark, tmp_path
):
    invalid_rows = [
        (100_000 + 100 * index, [value] * 64)
        for index, value in enumerate([math.nan, math.inf, None])
    ]
    embeddings_df = spark.read.parquet(
        f"{data_folder('sf0.01')}/embeddings.parquet"
    ).select("vec_id", "embedding")
    embeddings_df = embeddings_df.union(
        create_df(
            spark, "vec_id long, embedding array<float>", [*invalid_rows, (-100, None)]
        )
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings_df.toArrow())
        expected = connection.execute(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert (
        collect_sorted(find_nearest_embeddings(spark, str(tmp_path)))
        == sorted(expected)
        != []
    )
