"""Check that approximate results are within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from starloom.definitions import definition
from starloom.operators.sketches import approx_frequent_values
from starloom.plans.reports import estimates
from tests.support import connect_duckdb


def query_exact(extracts_dir, sql):
    with connect_duckdb(extracts_dir) as connection:
        return connection.execute(sql).fetchall()


def test_buyer_counts_are_within_five_percent(spark, any_extracts):
    exact_counts = {
        (category, year): counts
        for category, year, *counts in query_exact(
            any_extracts, definition("exact_buyers")
        )
    }
    approx_rows = estimates.approx_distinct_buyers(spark, any_extracts).collect()
    assert len(approx_rows) == len(exact_counts)
    for category, year, line_count, buyer_count in approx_rows:
        exact_line_count, exact_buyer_count = exact_counts[category, year]
        assert line_count == exact_line_count
        assert abs(buyer_count - exact_buyer_count) <= 0.05 * exact_buyer_count


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_extracts):
    values_by_type = dict(query_exact(any_extracts, definition("sorted_line_values")))
    approx_rows = estimates.approx_line_value_quantiles(spark, any_extracts).collect()
    assert len(approx_rows) == len(values_by_type)
    for row in approx_rows:
        values = values_by_type[row.product_type_code]
        assert row.line_count == len(values)
        assert row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(values) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, any_extracts):
    approx_rows = estimates.approx_hot_keys(spark, any_extracts).collect()
    for table, columns in estimates.LINKED_COLUMNS.items():
        for column in columns:
            counts_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
            exact_counts = dict(query_exact(any_extracts, counts_sql))
            total_rows = sum(exact_counts.values())
            hot_keys = {
                row.key_value: row
                for row in approx_rows
                if (row.table_name, row.column_name) == (table, column)
            }
            assert {
                value
                for value, count in exact_counts.items()
                if count >= 0.01 * total_rows
            } <= set(hot_keys)
            for value, row in hot_keys.items():
                assert row.column_rows == total_rows
                assert exact_counts[value] >= 0.005 * total_rows
                assert (
                    abs(row.estimated_rows - exact_counts[value]) <= 0.0025 * total_rows
                )


def test_frequent_values_are_detected_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id < 4000 THEN -3 ELSE id END AS v"
    df = spark.range(300_000, numPartitions=5).selectExpr(
        value_expr, "CAST(NULL AS BIGINT) AS nothing"
    )
    approx_counts = dict(
        approx_frequent_values(df, ["v", "nothing"], 0.01, 0.002)
        .select("key_value", "estimated_rows")
        .collect()
    )
    assert set(approx_counts) == {-1, -3}
    assert abs(approx_counts[-1] - 3000) <= 600
