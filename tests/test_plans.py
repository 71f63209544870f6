"""Check that physical plans are scalable on a cluster."""

import re

import pytest

from starloom.operators.joins import balanced_join, join_with_suffixes
from starloom.sources.extracts import Extracts
from tests.runs import JOBS, get_executed_plan, selected_jobs, find_unscalable_operators


@pytest.fixture(scope="module")
def runs(request, job_runs, awkward_extracts):
    return {
        name: job_runs.start(name, awkward_extracts) for name in selected_jobs(request)
    }


@pytest.mark.parametrize("name", JOBS)
def test_job_plans_have_no_unscalable_operators(runs, name):
    assert find_unscalable_operators(runs[name].result().plans) == []


def test_null_join_key_filter_is_pushed_down_to_both_scans(spark, awkward_extracts):
    lines, products = (
        Extracts(spark, awkward_extracts).table(name)
        for name in ("order_details", "product")
    )
    plan = get_executed_plan(
        balanced_join(lines, products.select("product_number"), "product_number")
    )
    assert plan.count("PushedFilters: [IsNotNull(product_number)]") == 2


def test_join_key_predicate_is_pushed_down_to_both_scans(spark, awkward_extracts):
    lines, products = (
        Extracts(spark, awkward_extracts).table(name)
        for name in ("order_details", "product")
    )
    joined_df = join_with_suffixes(
        lines, products, ["product_number"], nulls_match=False
    )
    assert (
        get_executed_plan(joined_df.filter("product_number = 8")).count(
            "EqualTo(product_number,8)"
        )
        == 2
    )


def test_selecting_current_rows_preserves_column_pruning(spark, awkward_extracts):
    plan = get_executed_plan(JOBS["monthly_revenue_trend"](spark, awkward_extracts))
    assert "unit_sale_price" in plan
    assert not re.search("unit_cost|product_number|retailer_name", plan)


def test_top_products_limit_is_applied_before_shuffle(spark, awkward_extracts):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(JOBS["top_products_per_type"](spark, awkward_extracts)),
    )
