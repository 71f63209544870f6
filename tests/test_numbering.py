import random
from decimal import Decimal, localcontext
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.operators.numbering import (
    number_rows,
    number_rows_except,
    rank_with_running_total,
)
from tests.support import create_df, sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = random.Random(1)
PAIRS = [
    (RNG.choice([None, -(2**63), 0, 5, 2**40]), RNG.choice([None, "", "a", "B"]))
    for _ in range(300)
]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    df = create_df(spark, "a long, b string", PAIRS).repartition(partitions)
    expected = [
        (row_number, *pair)
        for row_number, pair in enumerate(sort_rows(PAIRS), start=2**33)
    ]
    assert collect_sorted(number_rows(df, ["a", "b"], "n", start=2**33)) == expected


def test_skipped_rows_leave_no_gaps(spark):
    result = number_rows_except(
        create_df(spark, "a long, b string", PAIRS), F.col("b") == "a", ["a", "b"], "n"
    )
    included = sort_rows(pair for pair in PAIRS if pair[1] != "a")
    assert collect_sorted(result.numbered) == [
        (row_number, *pair) for row_number, pair in enumerate(included, start=1)
    ]
    assert collect_sorted(result.skipped) == sort_rows(
        pair for pair in PAIRS if pair[1] == "a"
    )
    assert (result.numbered_count, result.skipped_count) == (
        len(included),
        len(PAIRS) - len(included),
    )


def test_identical_rows_are_numbered_across_multiple_tasks(spark):
    numbered_df = number_rows(
        spark.range(8000, numPartitions=8).select(F.lit(7).alias("a")), ["a"], "n"
    )
    assert [row_number for row_number, _ in collect_sorted(numbered_df)] == list(
        range(1, 8001)
    )
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.input_file_name()).count().collect()
        )
        <= 2000
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, "a decimal(38,2)", [])
    assert collect_sorted(number_rows(empty_df, ["a"], "n")) == []
    assert collect_sorted(rank_with_running_total(empty_df, ["a"], "a")) == []


def test_running_totals_are_exact_across_range_partitions(spark):
    with localcontext(prec=38):
        amounts = [
            Decimal(random.Random(seed).randint(-(10**33), 10**34)) / 100
            for seed in range(100)
        ]
        ranked = sorted(amounts, reverse=True) + [None]
        running_totals = accumulate(amount or 0 for amount in ranked)
        expected = [
            (*row, sum(amounts)) for row in zip(ranked, range(1, 102), running_totals)
        ]
    df = create_df(spark, "a decimal(38,2)", [(amount,) for amount in [None, *amounts]])
    assert collect_sorted(rank_with_running_total(df, [F.desc("a")], "a")) == sort_rows(
        expected
    )
