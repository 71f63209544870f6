"""Tests for the full load and for column profiling jobs, whose expected results derive from schemas rather than SQL."""

import json

import pyarrow.parquet as pq
import pytest

from starloom.definitions import definition
from starloom.plans import model
from starloom.plans.loads.incremental import load_batch
from starloom.plans.loads.tables import dim_product, fact_order_details
from starloom.plans.quality.load_audits import dictionary_coverage, rejection_reasons
from starloom.plans.quality.source_profiles import (
    PROFILED_TABLES,
    source_column_profile,
)
from starloom.plans.reports.star import star_revenue_by_line_and_territory
from starloom.plans.staging.ingest import ingest_sources, read_staged
from starloom.sources.extracts import Extracts
from starloom.warehouse.store import TableExistsError
from tests.support import (
    assert_same_result,
    connect_duckdb,
    sort_rows,
    collect_sorted,
    write_extracts,
)

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def describe_columns(connection, table):
    return [column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()]


def test_rejection_reasons_report_all_violations_including_lookup_columns(
    spark, tmp_path
):
    extracts_dir = write_extracts(
        tmp_path,
        lookup_rows=[
            {"source_table": "order_method", "code": 1, "order_method_en": "x" * 81}
        ],
        order_header=[
            {"order_number": 1, "order_method_code": 1, "order_date": "x" * 31},
            {"order_number": 2, "order_method_code": 1},
            {"order_number": 3, "order_method_code": 9, "order_date": "x" * 31},
        ],
        csv_lines=[{"file_name": "forecast/a.csv", "line_no": 2, "line_text": "1,2"}],
    )
    assert collect_sorted(rejection_reasons(spark, extracts_dir)) == [
        ("Orders", "ORDER_DATE_date", "too_long", 1),
        ("Orders", "ORDER_METHOD_name", "too_long", 2),
        ("Sales_Forecast", None, "field_count", 1),
    ]


def test_fact_load_links_to_existing_dimension(spark, awkward_extracts, warehouse):
    dim_product(spark, awkward_extracts, warehouse.root)
    fact_df = fact_order_details(spark, awkward_extracts, warehouse.root)
    assert_same_result(
        fact_df.toArrow(), definition("fact_order_details"), awkward_extracts
    )
    with pytest.raises(TableExistsError):
        dim_product(spark, awkward_extracts, warehouse.root)


def test_late_arriving_products_repair_unresolved_fact_links(
    spark, tmp_path, warehouse
):
    lookups = [
        {"source_table": "product_type", "code": 1, "product_line_code": 1},
        {"source_table": "product_line", "code": 1},
    ]
    fact_extracts = write_extracts(
        tmp_path / "monday",
        order_details=[{"order_detail_code": 1, "product_number": 8}],
    )
    late_product = {"product_number": 8, "product_type_code": 1}
    product_extracts = write_extracts(
        tmp_path / "tuesday", product=[late_product], lookup_rows=lookups
    )

    assert (
        fact_order_details(spark, fact_extracts, warehouse.root).first().SK_PRODUCT_id
        == 0
    )
    load_batch(
        Extracts(spark, product_extracts),
        warehouse,
        [model.PRODUCT],
        "tuesday",
        model.DEFAULT_LOAD_TIME,
    )
    assert warehouse.read("Order_Details").first().SK_PRODUCT_id == 1


def test_ingest_sources_is_idempotent_and_preserves_source_rows(
    spark, awkward_extracts, warehouse
):
    for _ in range(2):
        counts_df = ingest_sources(spark, awkward_extracts, warehouse.root)
    assert_same_result(
        counts_df.toArrow(), definition("ingest_sources"), awkward_extracts
    )
    source_df = Extracts(spark, awkward_extracts).table("staff_records")
    for name in ("training", "Training", "", "a/b=c"):
        staged_df = read_staged(warehouse.snapshot(), "staff_records", name)
        assert (
            collect_sorted(staged_df)
            == collect_sorted(source_df.filter(source_df.source_table == name))
            != []
        )


def test_source_profile_matches_per_column_aggregates(spark, any_extracts):
    expected = []
    with connect_duckdb(any_extracts) as connection:
        for table in PROFILED_TABLES:
            for column, dtype in describe_columns(connection, table):
                value_expr = (
                    f"CASE WHEN {column}::TEXT NOT LIKE '%nan' THEN {column} END"
                    if dtype == "DOUBLE"
                    else column
                )
                length_expr = f"length({column})" if dtype == "VARCHAR" else "NULL"
                aggregates = f"count(*), count(*) - count({value_expr}), count(DISTINCT {value_expr}), min({length_expr}), max({length_expr})"
                expected.append(
                    (
                        table,
                        column,
                        *connection.execute(
                            f"SELECT {aggregates} FROM {table}"
                        ).fetchall()[0],
                    )
                )
    assert collect_sorted(source_column_profile(spark, any_extracts)) == sort_rows(
        expected
    )


def test_dictionary_coverage_reports_dropped_columns(spark, awkward_extracts):
    coverage = {
        row[:2]: row for row in dictionary_coverage(spark, awkward_extracts).collect()
    }
    dropped = {
        column_key: row for column_key, row in coverage.items() if row.fate != "kept"
    }
    unmapped = (
        "extracted_at",
        "trial219",
        "sales_year",
        "sales_period",
        "target_amount",
    )
    assert len(coverage) == 69
    assert tuple(coverage["sales_target", "id"])[2:] == ("TARGET_id", "kept", 0)
    assert {
        (row.column_name, row.warehouse_name, row.fate) for row in dropped.values()
    } == {
        ("retailer_site_code", "RETAILER_SITE_id", "excluded"),
        ("sales_branch_code", "SALES_BRANCH_id", "excluded"),
        *((name, None, "unmapped") for name in unmapped),
    }
    assert {row.table_name for row in dropped.values() if row.fate == "excluded"} == {
        "order_header"
    }
    with connect_duckdb(awkward_extracts) as connection:
        for (table, column), row in dropped.items():
            assert connection.execute(
                f"SELECT count({column}) FROM {table}"
            ).fetchall() == [(row.dropped_values,)]
