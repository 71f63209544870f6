"""Test the similarity join and frequent-pair operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, product

import duckdb
import pytest

from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.similarity import generate_candidate_pairs, edit_distance_join
from tests.support import create_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def reference_edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[i] + (left_char != right_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(5)
    alphabet = "ab é\U0001f3d5"
    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(14), 23, 40] * 4
    ]

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    left = [(row_id, 1, text) for row_id, text in enumerate(originals)] + [
        (-1, None, "a"),
        (-2, 1, None),
    ]
    right = [
        (row_id, 1, add_typos(text)) for row_id, text in enumerate(originals * 8)
    ] + [(-1, None, "a"), (-2, 2, "a")]
    expected = [
        (left_row[0], right_row[0], 1, distance)
        for left_row, right_row in product(left[:-2], right[:-2])
        if (distance := reference_edit_distance(left_row[2], right_row[2])) <= max_edits
    ]
    input_dfs = (
        create_df(spark, "id int, block int, text string", rows)
        for rows in (left, right)
    )
    assert collect_sorted(edit_distance_join(*input_dfs, max_edits)) == expected


def test_candidate_pairs_are_pruned_for_addresses_on_same_street(spark):
    unit_numbers = random.Random(7).sample(range(100_000), 4000)
    rows = [
        (number, 1, f"unit {number}, riverside retail park") for number in unit_numbers
    ]
    left, right = (
        create_df(spark, "id int, block int, text string", side)
        for side in (rows[:2000], rows[2000:])
    )
    assert (
        generate_candidate_pairs(left.drop("id"), right.drop("id"), 2).count()
        < 0.1 * 2000**2
    )
    cross_join_sql = """
        SELECT ours, theirs, 1, levenshtein(ours::TEXT, theirs::TEXT) AS edits
        FROM unnest($1) one (ours), unnest($2) other (theirs) WHERE edits <= 2 ORDER BY ALL"""
    expected = duckdb.execute(
        cross_join_sql, [unit_numbers[:2000], unit_numbers[2000:]]
    ).fetchall()
    assert collect_sorted(edit_distance_join(left, right, 2)) == expected


@pytest.mark.parametrize("block_size", [500, 6, 2])
def test_frequent_pairs_are_exact_regardless_of_block_size(spark, block_size):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [30, 22, 15, 15, 9, 8, 7, *[1, 2, 3, 5] * 8]
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= 4
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_df(
        spark,
        "basket int, item int",
        [*basket_items, *basket_items[:50], (None, 1), (99, None)],
    )
    assert collect_sorted(find_frequent_pairs(df, 4, block_size)) == expected


def test_basket_with_all_items_avoids_pair_explosion(spark):
    # Every item is frequent, so self-joining the large basket would generate five billion pairs.
    small_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS basket", "id % 100000 AS item"
    )
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    pairs = find_frequent_pairs(small_baskets_df.unionByName(large_basket_df), 3)
    assert collect_sorted(
        pairs.groupBy(pairs.item_b - pairs.item_a, "pair_baskets").count()
    ) == [(1, 3, 50_000)]
