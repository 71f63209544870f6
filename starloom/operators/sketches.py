"""Approximate aggregations using mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.scratch import materialize

# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256

# Decimals with up to this many significant digits round-trip through a double.
_DOUBLE_DIGITS = 15


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null rows, in a single scan.

    The count error is at most ``tolerance`` times the column's row count, so values up to ``2 * tolerance`` below
    ``min_share`` may also be reported. Returns ``column_name, key_value, estimated_rows, column_rows``.
    """
    threshold = min_share - tolerance
    # A frequent-items sketch with m counters has a count error below 3.5 n / m.
    num_counters = math.ceil(3.5 / tolerance)
    top_k = math.ceil(1 / (threshold - tolerance))
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna()
    sketches_df = (
        unpivoted_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        top_items.alias("top"), F.sum("rows").alias("column_rows")
    )
    estimates_df = merged_df.select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_rows"),
        "column_rows",
    )
    return estimates_df.filter(
        F.col("estimated_rows") >= threshold * F.col("column_rows")
    )


def approx_distinct_counts(
    df: DataFrame,
    value_col: str,
    group_col: str,
    subgroup_col: str,
    precision_bits: int = 14,
) -> DataFrame:
    """Return the exact ``row_count`` and estimated ``distinct_values`` per subgroup and per group (null subgroup).

    Group estimates merge the subgroups' HyperLogLog sketches, so the input is aggregated only once. The
    default precision gives a standard error of about 0.8%.
    """
    sketches_df = df.groupBy(group_col, subgroup_col).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_col, precision_bits).alias("sketch"),
    )
    return sketches_df.groupingSets(
        [[group_col, subgroup_col], [group_col]], group_col, subgroup_col
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def approx_decimal_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's non-null ``row_count`` and one approximate quantile column per entry in ``quantiles``.

    The sketch operates on doubles. If an estimate exceeds double precision, a second pass recovers the
    original decimal, so that every result is a value present in the input.
    """
    decimal_type = df.schema[value_col].dataType
    non_null_df = df.select(group_col, value_col).filter(F.col(value_col).isNotNull())
    as_double = F.col(value_col).cast("double")
    percentiles = F.percentile_approx(
        as_double, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    quantile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    estimates_df = materialize(
        non_null_df.groupBy(group_col).agg(
            F.count("*").alias("row_count"), *quantile_cols
        )
    )

    max_magnitude = F.array_max(F.array(*(F.abs(name) for name in quantiles)))
    if estimates_df.filter(
        max_magnitude >= 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    ).isEmpty():
        return estimates_df.withColumns(
            {name: F.col(name).cast(decimal_type) for name in quantiles}
        )
    original_values = (
        F.min(F.when(as_double == F.col(name), F.col(value_col))).alias(name)
        for name in quantiles
    )
    return (
        balanced_join(non_null_df, estimates_df, group_col, nulls_match=True)
        .groupBy(group_col, "row_count")
        .agg(*original_values)
    )
