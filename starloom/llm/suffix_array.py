"""A distributed suffix array over many sequences, with its longest common prefix (LCP) array and LCP intervals.

The sequences are concatenated in a table of symbols: ``at`` is a symbol's position, ``stop`` is the exclusive end
of its sequence, and ``symbol`` is its initial rank, with a gap to the next symbol large enough for all its
occurrences. A suffix ends with its sequence, and equal suffixes are ordered by position.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.operators.numbering import number_rows
from starloom.scratch import materialize
from starloom.shipping import ship_package

_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame, num_suffixes: int) -> DataFrame:
    """Return each suffix's sorted index ``place``, ``at``, ``stop`` and ``ranks`` by prefixes of 1, 2, 4... symbols.

    Uses prefix doubling. A suffix is settled once the prefix passes its end or its rank is unique. A sequence is
    dropped from later iterations when all its suffixes are settled, so long repeats add work only for the sequences
    that contain them (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).
    """
    active = symbols.select(
        "at", "stop", F.array("symbol").alias("ranks"), F.lit(False).alias("settled")
    )
    finished_dfs, prefix_length = [], 1
    while not active.filter("NOT settled").isEmpty():
        doubled = materialize(
            _double_prefix_length(
                active, prefix_length, band_bits=num_suffixes.bit_length() // 2
            )
        )
        finished_dfs.append(doubled.filter("retired").drop("retired"))
        active = doubled.filter("NOT retired").drop("retired")
        prefix_length = 2 * prefix_length
    ranked = reduce(DataFrame.union, finished_dfs, active).drop("settled")
    return number_rows(ranked, [F.element_at("ranks", -1), "at"], "place", start=0)


def _double_prefix_length(
    suffixes: DataFrame, prefix_length: int, band_bits: int
) -> DataFrame:
    """Break ties between suffixes of equal rank using the rank ``prefix_length`` positions ahead."""
    sequence_window = Window.partitionBy("stop")
    rank = F.element_at("ranks", -1)
    next_rank = F.when(
        ~F.col("settled"),
        F.lead(rank, prefix_length, _END_SENTINEL).over(sequence_window.orderBy("at")),
    )
    paired = suffixes.withColumns(
        {
            "rank": rank,
            "next": next_rank,
            "retired": F.min("settled").over(sequence_window),
        }
    )
    groups = _split_ranks(
        paired.filter("NOT settled").groupBy("rank", "next").count(), band_bits
    )
    refined = balanced_join(paired, groups, ["rank", "next"], "left")
    ranks = F.when(F.col("settled"), F.col("ranks")).otherwise(
        F.array_append("ranks", F.col("new_rank"))
    )
    is_settled = (
        F.col("settled")
        | (F.col("count") == 1)
        | (F.col("stop") - F.col("at") < 2 * prefix_length)
    )
    return refined.select(
        "at", "stop", ranks.alias("ranks"), is_settled.alias("settled"), "retired"
    )


def _split_ranks(groups: DataFrame, band_bits: int) -> DataFrame:
    """Assign each group a ``new_rank``: its old rank plus the total size of the preceding groups with that rank.

    A frequent symbol can have any number of distinct successors, so the prefix sum runs within bands and then across
    them to avoid skew. With half of a rank's bits as the band, each sum has at most about sqrt(n) terms for n suffixes.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    banded = groups.withColumn("band", F.shiftright("next", band_bits))
    bands = banded.groupBy("rank", "band").agg(F.sum("count").alias("size"))
    bands = bands.select(
        "rank",
        "band",
        F.sum("size").over(preceding.partitionBy("rank").orderBy("band")).alias("far"),
    )
    banded = banded.withColumn(
        "near",
        F.sum("count").over(preceding.partitionBy("rank", "band").orderBy("next")),
    )
    new_rank = F.col("rank") + F.zeroifnull("far") + F.zeroifnull("near")
    return banded.join(bands, ["rank", "band"]).select(
        "rank", "next", "count", new_rank.alias("new_rank")
    )


def compute_lcp_array(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return ``place``, ``at`` and ``lcp``, the length of the prefix shared with the previous suffix in sort order.

    The ranks bound the LCP within a factor of two. Symbols are compared only where it can't be derived from the
    previous position's LCP, which limits the work to O(n log n) (Karkkainen, Manzini and Puglisi, 2009).
    """
    previous = suffixes.select(F.col("place") + 1, "at", "stop", "ranks").toDF(
        "place", "other", "other_stop", "others"
    )
    length = F.col("stop") - F.col("at")
    rank_matches = F.zip_with("ranks", "others", lambda left, right: left == right)
    mismatch_length = F.pow(
        2, F.size(F.filter(rank_matches, lambda is_equal: is_equal))
    ).cast("bigint")
    is_identical = F.element_at("ranks", -1) == F.element_at("others", -1)
    min_lcp = (
        F.when(F.col("other").isNull(), 0)
        .when(is_identical, length)
        .otherwise(F.shiftright(mismatch_length, 1))
    )
    max_lcp = F.least(mismatch_length - 1, length, F.col("other_stop") - F.col("other"))
    pairs = suffixes.join(previous, "place", "left")
    pairs = pairs.select(
        "place", "at", "stop", "other", min_lcp.alias("least"), max_lcp.alias("most")
    )

    window = Window.partitionBy("stop").orderBy("at")
    is_reducible = (F.lag("other").over(window) == F.col("other") - 1) & (
        F.lag("least").over(window) > 1
    )
    pairs = materialize(
        pairs.withColumn(
            "open", ~is_reducible.eqNullSafe(True) & (F.col("least") < F.col("most"))
        )
    )
    compared = pairs.join(
        _find_first_mismatches(pairs.filter("open"), symbols), "at", "left"
    )
    # The end of the common prefix is non-decreasing from one position to the next (Kasai et al., 2001).
    prefix_end = F.max(F.col("at") + F.coalesce("lcp", "least")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return compared.select("place", "at", (prefix_end - F.col("at")).alias("lcp"))


def _find_first_mismatches(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    probes = pairs.select(
        "at",
        "other",
        "most",
        F.explode(F.sequence("least", F.col("most") - 1)).alias("offset"),
    )
    for start_col in ("at", "other"):
        probes = probes.withColumn("position", F.col(start_col) + F.col("offset"))
        probes = balanced_join(
            probes,
            symbols.select("at", "symbol").toDF("position", f"symbol_{start_col}"),
            "position",
        )
    mismatch_offset = F.when(
        F.col("symbol_at") != F.col("symbol_other"), F.col("offset")
    ).otherwise(F.col("most"))
    return probes.groupBy("at").agg(F.min(mismatch_offset).alias("lcp"))


def find_longest_earlier_matches(
    lcp_df: DataFrame, num_suffixes: int, block_size: int = 1 << 15
) -> DataFrame:
    """Return ``at`` and ``matched``, the length of the longest substring starting there that also starts earlier.

    Suffixes that share a prefix form an LCP interval of the suffix array, in which all but the earliest occurrence
    are duplicates. Intervals are resolved per block. The few suffixes that can still affect an interval crossing a
    block boundary are regrouped into blocks ``block_size`` times as wide, so no task holds a large interval.
    """
    if block_size < 2:
        raise ValueError("blocks must hold at least two suffixes")
    ship_package(lcp_df.sparkSession)
    schema = "place bigint, at bigint, lcp bigint, matched bigint, open boolean"
    pending = lcp_df.withColumn("matched", F.lit(0).cast("bigint"))
    resolved_dfs = []
    width = block_size
    while True:
        blocks = pending.withColumn("block", F.expr(f"place DIV {width}")).groupBy(
            "block"
        )
        merged = blocks.applyInArrow(_merge_lcp_intervals, schema)
        if width >= num_suffixes:
            return reduce(DataFrame.union, resolved_dfs, merged).select("at", "matched")
        merged = materialize(merged)
        resolved_dfs.append(merged.filter("NOT open"))
        pending = merged.filter("open")
        width = width * block_size


def _merge_lcp_intervals(block: pa.Table) -> pa.Table:
    """Merge adjacent LCP intervals bottom-up, recording a match for the later of their two earliest suffixes."""
    block = block.sort_by("place")
    positions = block["at"].to_pylist()
    match_lengths = block["matched"].to_pylist()
    lcp = block["lcp"].to_numpy().copy()
    stack = []
    for earliest, depth in enumerate([*lcp[1:].tolist(), 0]):
        while stack and stack[-1][0] >= depth:
            interval_lcp, other = stack.pop()
            earliest, later = (
                (other, earliest)
                if positions[other] < positions[earliest]
                else (earliest, other)
            )
            match_lengths[later] = max(match_lengths[later], interval_lcp)
        stack.append((depth, earliest))

    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = np.array(match_lengths) < np.maximum(
        left_boundary_lcp, right_boundary_lcp
    )
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    return pa.table(
        {
            "place": block["place"],
            "at": block["at"],
            "lcp": lcp,
            "matched": match_lengths,
            "open": is_open,
        }
    )
