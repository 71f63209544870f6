"""Compute refunds by joining returns to their order line versions, regardless of which arrives first."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import month_label
from starloom.parallel import run_together
from starloom.plans.sales import MONEY
from starloom.scratch import materialize
from starloom.sources.extracts import EXTRACTED_AT
from starloom.streaming.batches import (
    apply_each_batch,
    get_batch_bounds,
    deduplicate_batch,
)
from starloom.warehouse.store import Transaction, Warehouse, cluster_by_partition

REFUNDS = "live/Refunds"
SEEN_RETURNS = "live/Seen_Returns"
SEEN_LINES = "live/Seen_Lines"

# An order line version matches if it was extracted within this many days before or after the return.
DAYS_BEFORE, DAYS_AFTER = 120, 60

_LINE_KEY = "order_detail_code"
_VERSION_KEY = [_LINE_KEY, EXTRACTED_AT]


class _JoinSide(NamedTuple):
    """One side of the stream-stream join: its state table, dedup keys, value columns and join window in day offsets."""

    table: str
    identity: list[str]
    values: list[str]
    matching_days: range


_RETURNS = _JoinSide(
    SEEN_RETURNS,
    [*_VERSION_KEY, "return_code"],
    ["return_quantity"],
    range(-DAYS_BEFORE, DAYS_AFTER + 1),
)
_LINES = _JoinSide(
    SEEN_LINES,
    _VERSION_KEY,
    ["product_number", "unit_sale_price"],
    range(-DAYS_AFTER, DAYS_BEFORE + 1),
)


def match_returns_to_lines(
    returns: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append a refund for each return version and matching order line version within the join window.

    Each stream's state is stored in a narrow table, partitioned by month and sorted by order line key. A batch
    scans only the months that overlap its join window, filtered to its own key range.
    """
    projected_dfs = [
        df.select(*side.identity, *side.values)
        for df, side in ((returns, _RETURNS), (lines, _LINES))
    ]
    combined_df = (
        projected_dfs[0]
        .unionByName(projected_dfs[1], allowMissingColumns=True)
        .filter(F.isnotnull(_LINE_KEY))
    )

    def process_batch(draft: Transaction, batch: DataFrame) -> None:
        for side in (_RETURNS, _LINES):
            if side.table not in draft:
                draft.clear(
                    side.table, batch.select(*side.identity, *side.values).schema
                )
        is_return = F.isnotnull("return_code")
        side_args = (batch.filter(is_return), _RETURNS, _LINES), (
            batch.filter(~is_return),
            _LINES,
            _RETURNS,
        )
        results = run_together(
            draft.spark,
            (partial(_get_new_rows_and_candidates, draft, *args) for args in side_args),
        )
        (new_returns, candidate_lines), (new_lines, candidate_returns) = results
        refunds = _compute_refunds(new_returns, new_lines.union(candidate_lines)).union(
            _compute_refunds(candidate_returns, new_lines)
        )
        writes = [partial(draft.append, REFUNDS, refunds)]
        for side, new_df in ((_RETURNS, new_returns), (_LINES, new_lines)):
            writes.append(
                partial(draft.append, side.table, new_df, month_label(EXTRACTED_AT))
            )
        run_together(draft.spark, writes)

    return apply_each_batch(combined_df, warehouse, REFUNDS, process_batch)


def _get_new_rows_and_candidates(
    draft: Transaction, batch: DataFrame, own: _JoinSide, other: _JoinSide
) -> tuple[DataFrame, DataFrame]:
    """Return one side's new, deduplicated rows and their join candidates from the other side's state table."""
    batch = batch.select(*own.identity, *own.values)
    days, range_filter = get_batch_bounds(
        batch, F.col(EXTRACTED_AT).cast("date").cast("string"), _LINE_KEY
    )
    seen_df = draft.read(own.table, _month_partitions(days, range(1))).filter(
        range_filter
    )
    new_df = cluster_by_partition(
        deduplicate_batch(batch, seen_df, own.identity), month_label(EXTRACTED_AT)
    )
    return materialize(new_df), draft.read(
        other.table, _month_partitions(days, own.matching_days)
    ).filter(range_filter)


def _month_partitions(days: list[str], day_offsets: range) -> set[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in day_offsets
    }
    dates = (
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    )
    return {str(100 * day.year + day.month) for day in dates}


def _compute_refunds(returns: DataFrame, lines: DataFrame) -> DataFrame:
    returns = returns.withColumnRenamed(EXTRACTED_AT, "return_extracted_at")
    lines = lines.withColumnRenamed(EXTRACTED_AT, "line_extracted_at")
    lag = F.col("line_extracted_at") - F.col("return_extracted_at")
    in_window = lag.between(
        F.make_dt_interval(F.lit(-DAYS_BEFORE)), F.make_dt_interval(F.lit(DAYS_AFTER))
    )
    refund = (
        (F.col("return_quantity") * F.col("unit_sale_price"))
        .cast(MONEY)
        .alias("refund")
    )
    matched_df = returns.join(lines, _LINE_KEY).filter(in_window)
    return matched_df.select(
        "return_code",
        "return_extracted_at",
        "line_extracted_at",
        _LINE_KEY,
        "product_number",
        "return_quantity",
        refund,
    )
