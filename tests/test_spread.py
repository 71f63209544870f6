"""Test that large tables use bounded partition sizes and few shuffles, and give the same results as small tables."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators import spread
from starloom.plans import model
from starloom.plans.loads.incremental import load_batch, load_snapshot
from starloom.sources.extracts import Extracts
from tests.runs import JOBS, record_plans
from tests.support import collect_sorted, write_extracts

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the size thresholds so a few thousand rows count as a large table, while an empty table stays small."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", TASK_ROWS)
    monkeypatch.setattr(spread, "SMALL_BYTES", 4000)


@pytest.fixture
def plans(monkeypatch):
    recorded_plans = []
    record_plans(monkeypatch, into=lambda: recorded_plans)
    return recorded_plans


def line(code, year=2023, **values):
    return {"order_detail_code": code, "extracted_at": datetime(year, 2, 1), **values}


def max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    return max(partition.size for partition in sizes_df.collect())


def test_snapshot_comparison_reuses_cached_partitions(spark, tmp_path, plans):
    high_cost = Decimal("999999999999999.98")
    lines = [
        line(code, unit_cost=high_cost if code < 3 else Decimal(code))
        for code in range(1, 901)
    ]
    lines += [
        line(1, 2024, unit_cost=high_cost),
        line(2, 2024, unit_cost=high_cost + Decimal("0.01")),
        line(3, 2024, quantity=1),
    ]
    lines += [line(3, 2025, unit_cost=Decimal(3)), line(901, 2025)]
    stored_df = JOBS["load_changed_snapshots"](
        spark, write_extracts(tmp_path, order_details=lines)
    )

    expected = [(code, code, None) for code in range(1, 901)]
    expected += [(901, 2, 1), (902, 3, 2), (903, 3, 2), (904, 901, None)]
    assert (
        collect_sorted(
            stored_df.select("surrogate_key", "business_key", "changed_columns")
        )
        == expected
    )
    diff_plans = [
        plan
        for plan in plans
        if "max_by(unit_cost" in plan and re.search("LeftOuter.*_key", plan)
    ]
    assert diff_plans and all(
        "InMemoryTableScan" in plan and "greatest(_key" not in plan
        for plan in diff_plans
    )


def test_snapshot_is_compared_with_latest_version_of_hot_key(
    spark, tmp_path, warehouse
):
    lines = [line(code) for code in range(1, 600)] + [
        line(0, year, quantity=year) for year in range(1900, 2100)
    ]
    extracts = Extracts(
        spark, write_extracts(tmp_path / "extracts", order_details=lines)
    )
    load_batch(
        extracts,
        warehouse,
        [model.PRODUCT, model.ORDER_DETAILS],
        "all",
        model.DEFAULT_LOAD_TIME,
    )
    with extracts.snapshots([None]) as (snapshot,):
        load_snapshot(
            snapshot, warehouse, [model.ORDER_DETAILS], model.DEFAULT_LOAD_TIME
        )
    assert warehouse.read("Order_Details").count() == len(lines)


def test_counting_versions_shuffles_large_table_once(spark, tmp_path, plans):
    lines = (
        [line(code) for code in range(1500)]
        + [line(1, 2024), line(2)]
        + [line(None)] * 498
    )
    summary_df = JOBS["repeated_key_summary"](
        spark, write_extracts(tmp_path, order_details=lines)
    )
    assert collect_sorted(summary_df) == [
        ("order_details", 1, 1500, 1998, 498),
        ("order_details", 2, 1, 2, 0),
    ]
    assert len(re.findall(r"Exchange hashpartitioning\(key#\w+, 20\)", plans[-1])) == 1


@pytest.mark.parametrize("hot", [8, None])
def test_sales_mart_distributes_hot_product_key_across_partitions(
    spark, tmp_path, many_partitions, hot
):
    product_by_line = {code: hot if code % 2 else code for code in range(2000)}
    lines = [
        line(code, order_number=code, product_number=number)
        for code, number in product_by_line.items()
    ]
    product_names = {number: f"tent {number}" for number in range(1000)}
    products = [
        {"product_number": number, "product_name": name}
        for number, name in product_names.items()
    ]
    mart_df = JOBS["wide_sales_mart"](
        spark, write_extracts(tmp_path, order_details=lines, product=products)
    )

    expected = [
        (code, product_names.get(number)) for code, number in product_by_line.items()
    ]
    assert (
        collect_sorted(mart_df.select("order_detail_code", "product_name")) == expected
    )
    assert (
        max(
            file["count"]
            for file in mart_df.groupBy(F.input_file_name()).count().collect()
        )
        < 500
    )


def test_current_order_lines_have_bounded_partition_size(spark, tmp_path):
    lines = (
        [line(code, quantity=5) for code in range(3000)]
        + [line(1, 2024, quantity=1)]
        + [line(2, quantity=5)] * 500
    )
    returns = [
        {"return_code": code, "order_detail_code": code % 3, "return_quantity": 3}
        for code in (0, 1, 2, 5)
    ]
    extracts_dir = write_extracts(tmp_path, order_details=lines, returned_item=returns)
    assert collect_sorted(JOBS["over_returned_lines"](spark, extracts_dir)) == [
        (1, None, None, 1, 1, 3),
        (2, None, None, 5, 2, 6),
    ]
    assert (
        max_partition_size(Extracts(spark, extracts_dir).current("order_details"))
        < 2 * TASK_ROWS
    )


def test_partition_planning_handles_special_characters_in_path(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "a b+%20é", order_details=[line(code) for code in range(2000)]
    )
    assert (
        spread.plan_partitions(
            Extracts(spark, extracts_dir).table("order_details"), "order_detail_code"
        ).tasks
        == 20
    )


@pytest.mark.parametrize("large_orders", [0, 1])
def test_shuffle_partitions_scale_with_product_pair_count(
    spark, tmp_path, plans, large_orders
):
    orders = [[1, 2, 10 + number % 200] for number in range(1000)] + [
        [1, 2, *range(1000, 1600)]
    ] * large_orders
    order_items = [
        (number, product)
        for number, products in enumerate(orders)
        for product in products
    ]
    lines = [
        line(code, order_number=number, product_number=product)
        for code, (number, product) in enumerate(order_items)
    ]
    pairs = JOBS["products_bought_together"](
        spark, write_extracts(tmp_path, order_details=lines)
    )

    expected = [
        (1, 2, len(orders)),
        *((hot_key, other, 5) for hot_key in (1, 2) for other in range(10, 210)),
    ]
    assert (
        collect_sorted(pairs.select("product_a", "product_b", "pair_orders"))
        == expected
    )
    assert any(
        re.search(r"Exchange hashpartitioning\(item_a#\w+, item_b#\w+, 30\)", plan)
        for plan in plans
    )
