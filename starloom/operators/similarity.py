"""An exact edit-distance join that uses signature blocking to compare only pairs sharing most of their text."""

from __future__ import annotations

from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal
from starloom.operators.joins import balanced_join
from starloom.operators.stacking import union_all, union_with_label
from starloom.scratch import materialize

# Strings are split into ``max_edits`` plus this many segments. More segments make a signature cover more of
# the string, so it is more selective, but require more signatures per string.
_INTACT_SEGMENTS = 3

# A signature that would generate more candidate pairs per string than this is hot, and is split further.
_PAIRS_PER_TEXT = 16

_BLOCKING_KEY = ["signature", "block"]


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Join rows in the same block whose texts are within a Levenshtein distance of ``max_edits``.

    Both inputs must have ``id, block, text``. Nulls never match. Returns ``left_id, right_id, block,
    distance``.
    """
    left = left.select(
        F.col("id").alias("left_id"), "block", F.col("text").alias("left_text")
    ).dropna()
    right = right.select(
        F.col("id").alias("right_id"), "block", F.col("text").alias("right_text")
    ).dropna()
    candidates_df = generate_candidate_pairs(
        left.select("block", "left_text"),
        right.select("block", "right_text"),
        max_edits,
    )
    distances_df = candidates_df.withColumn(
        "distance", F.levenshtein("left_text", "right_text", max_edits)
    )
    matches_df = distances_df.filter(F.col("distance") >= 0)
    pairs_df = balanced_join(
        right,
        balanced_join(left, matches_df, ["block", "left_text"]),
        ["block", "right_text"],
    )
    return pairs_df.select("left_id", "right_id", "block", "distance")


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """From (block, text) rows, return distinct ``block, left_text, right_text`` candidates covering every match.

    Each left string is split into even segments, of which k edits can affect at most k. So for some choice of k
    segments, all others appear unchanged in the right string, shifted by at most k positions, and their hash is
    the join key. For hot signatures, such as addresses on the same street, all edits fall in the excluded
    segments, so the process is repeated on just those.
    """
    initial_cols = {
        "rest": F.col("text"),
        "signature": F.lit(0),
        "left_length": F.lit(None).cast("int"),
    }
    sides = [
        df.toDF("block", "text").distinct().withColumns(initial_cols)
        for df in (left, right)
    ]
    candidate_dfs = []
    while True:
        sides = [
            _refine_signatures(df, max_edits, max_shift)
            for df, max_shift in zip(sides, (0, max_edits))
        ]
        hot_keys_df = materialize(_find_hot_signatures(*sides, max_edits))
        if hot_keys_df.isEmpty():
            return union_all([*candidate_dfs, _join_on_signature(*sides)]).distinct()
        candidate_dfs.append(
            _join_on_signature(
                balanced_join(sides[0], hot_keys_df, _BLOCKING_KEY, "anti"), sides[1]
            )
        )
        sides = [
            materialize(balanced_join(df, hot_keys_df, _BLOCKING_KEY).distinct())
            for df in sides
        ]


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    left_df = left.select(*_BLOCKING_KEY, F.col("text").alias("left_text"))
    # Hint a sort-merge join: Spark doesn't estimate the signature fan-out and might broadcast too many rows.
    right_df = right.select(*_BLOCKING_KEY, F.col("text").alias("right_text")).hint(
        "merge"
    )
    return balanced_join(right_df, left_df, _BLOCKING_KEY).select(
        "block", "left_text", "right_text"
    )


def _find_hot_signatures(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Return the hot signatures that can still be split, with the common length of their left ``rest`` values.

    Signatures with at most ``max_edits`` unhashed characters are skipped, since most of their pairs match anyway.
    """
    is_left = F.col("side") == "left"
    left_count = F.count_if(is_left)
    right_count = F.count_if(~is_left)
    left_length = F.max(F.when(is_left, F.length("rest"))).alias("left_length")
    grouped = union_with_label({"left": left, "right": right}, "side").groupBy(
        _BLOCKING_KEY
    )
    stats_df = grouped.agg(
        left_length,
        (left_count / (left_count + right_count) * right_count).alias("pairs_each"),
    )
    return stats_df.filter(
        (F.col("pairs_each") > _PAIRS_PER_TEXT) & (F.col("left_length") > max_edits)
    ).drop("pairs_each")


def _refine_signatures(df: DataFrame, max_edits: int, max_shift: int) -> DataFrame:
    """For each possible segment layout, hash the intact segments into the signature and remove them from ``rest``."""
    num_segments = max_edits + _INTACT_SEGMENTS
    layouts = array_literal(
        _enumerate_segment_layouts(num_segments, max_edits, max_shift),
        "array<struct<first int, end int, shift int>>",
    )
    runs = [F.col("layout")[index] for index in range(max_edits + 1)]
    original_length = F.length("rest") - runs[-1]["shift"]

    hash_inputs = [F.col("signature"), original_length]
    remainder = F.col("rest")
    for run in reversed(runs):
        start, stop = (
            (original_length * run[bound] / num_segments).cast("int")
            for bound in ("first", "end")
        )
        hash_inputs += [
            start,
            F.substring("rest", start + run["shift"] + 1, stop - start),
        ]
        remainder = F.overlay(
            remainder, F.lit(""), start + run["shift"] + 1, stop - start
        )
    exploded_df = df.withColumn("layout", F.explode(layouts))
    exploded_df = exploded_df.filter(
        F.isnull("left_length") | (original_length == F.col("left_length"))
    )
    return exploded_df.select(
        "block",
        "text",
        remainder.alias("rest"),
        F.xxhash64(*hash_inputs).alias("signature"),
    )


def _enumerate_segment_layouts(
    num_segments: int, max_edits: int, max_shift: int
) -> list[list[dict[str, int]]]:
    """List the runs of intact segments for each combination of edited segments and their changes in length."""
    length_deltas = [
        deltas
        for deltas in product(range(-max_shift, max_shift + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_shift
    ]
    layouts = set()
    for edited, deltas in product(
        combinations(range(num_segments), max_edits), length_deltas
    ):
        starts = (0, *(segment + 1 for segment in edited))
        ends = (*edited, num_segments)
        runs = zip(starts, ends, accumulate(deltas, initial=0))
        # The shift of an empty run between two edited segments has no effect, so normalize it to 0.
        layouts.add(
            tuple(
                (start, end, 0 if start == end < num_segments else shift)
                for start, end, shift in runs
            )
        )
    return [
        [dict(zip(("first", "end", "shift"), run)) for run in layout]
        for layout in sorted(layouts)
    ]
