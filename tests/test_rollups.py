import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.rollups import rollup_totals
from starloom.operators.skew import fits_window
from tests.support import create_df, sort_rows, collect_sorted

SCHEMA = "a int, b int, basket int, amount int"
ROWS = [tuple(random.Random(seed).choices([None, 1, 2, 3], k=4)) for seed in range(60)]


@pytest.mark.parametrize("by_window", [True, False])
@pytest.mark.parametrize("rows", [ROWS, []], ids=["mixed", "empty"])
def test_both_rollup_strategies_match_reference_aggregation(
    spark, many_partitions, rows, by_window
):
    expected = []
    for prefix in {(), *(row[:depth] for row in rows for depth in (1, 2))}:
        group_rows = [row for row in rows if row[: len(prefix)] == prefix]
        baskets = {row[2] for row in group_rows} - {None}
        amount = sum(row[3] or 0 for row in group_rows)
        expected.append(
            (
                *(*prefix, None, None)[:2],
                len(prefix),
                len(baskets),
                len(group_rows),
                amount,
            )
        )

    measures = {"amount": F.col("amount")}
    totals_df = rollup_totals(
        create_df(spark, SCHEMA, rows),
        ["a", "b"],
        measures,
        "basket",
        fits_window=by_window,
    )
    assert collect_sorted(totals_df) == sort_rows(expected)


def test_null_keys_count_toward_window_limit(spark):
    df = create_df(spark, "k int", [(None,), (None,), (None,), (1,)])
    assert fits_window(df, "k", limit=3)
    assert not fits_window(df, "k", limit=2)
