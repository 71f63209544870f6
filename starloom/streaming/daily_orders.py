"""Maintain live order counts per day and order method, retracting earlier counts when an order is corrected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import iso_date
from starloom.operators.stacking import union_all
from starloom.operators.versions import get_latest_version
from starloom.parallel import run_together
from starloom.scratch import materialize
from starloom.sources.extracts import EXTRACTED_AT
from starloom.streaming.batches import (
    apply_each_batch,
    key_range_partition,
    read_matching_rows,
)
from starloom.warehouse.store import Transaction, Warehouse

DAILY_ORDERS = "live/Daily_Orders"
COUNTED_ORDERS = "live/Counted_Orders"

# An order is late if it is first extracted more than this many days after its order date.
LATE_AFTER_DAYS = 7


def count_daily_orders(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``order_count`` and ``late_orders`` per day and order method, using each order's latest version.

    A state table tracks how each order is counted. Each batch retracts its orders' previous contributions and
    adds the new ones, which avoids reaggregating or rewriting the full history.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        order_day = iso_date(F.col("order_date")).alias("order_day")
        first_seen = F.col(EXTRACTED_AT).cast("date").alias("first_seen")
        versions = batch.select(
            "order_number", order_day, "order_method_code", EXTRACTED_AT, first_seen
        )
        new_state = materialize(_latest_order_state(versions))
        count_dfs = []
        if DAILY_ORDERS in txn:
            old_state = materialize(
                read_matching_rows(txn, COUNTED_ORDERS, new_state, "order_number")
            )
            new_state = _latest_order_state(old_state, new_state)
            count_dfs = [txn.read(DAILY_ORDERS), _count_deltas(old_state, -1)]
        count_dfs.append(_count_deltas(new_state, 1))
        sums = (F.sum(name).alias(name) for name in ("order_count", "late_orders"))
        daily_counts = (
            union_all(count_dfs)
            .groupBy("order_day", "order_method_code")
            .agg(*sums)
            .filter(F.col("order_count") > 0)
        )
        upsert_state = partial(
            txn.upsert, COUNTED_ORDERS, new_state, key_range_partition("order_number")
        )
        run_together(
            txn.spark, [upsert_state, partial(txn.replace, DAILY_ORDERS, daily_counts)]
        )

    return apply_each_batch(orders, warehouse, DAILY_ORDERS, process_batch)


def _latest_order_state(*version_dfs: DataFrame) -> DataFrame:
    """Return each order's latest order day and method, and the date it was first seen."""
    df = union_all(version_dfs).withColumnRenamed("first_seen", "seen")
    return get_latest_version(
        df, "order_number", EXTRACTED_AT, F.min("seen").alias("first_seen")
    ).drop("seen")


def _count_deltas(order_state: DataFrame, sign: int) -> DataFrame:
    is_late = F.datediff("first_seen", "order_day") > LATE_AFTER_DAYS
    return order_state.filter(F.col("order_day").isNotNull()).select(
        "order_day",
        "order_method_code",
        F.lit(sign).alias("order_count"),
        F.when(is_late, sign).otherwise(0).alias("late_orders"),
    )
