"""Check that the models return the expected rows, beat simple baselines on held-out data, and avoid data leakage."""

import shutil

import numpy as np
import pytest

from starloom.definitions import definition
from starloom.plans.learning.demand import _compute_seasonal_factors, demand_forecast
from starloom.plans.learning.return_risk import return_risk_scores
from starloom.plans.learning.segments import retailer_segments
from tests.support import (
    assert_same_result,
    connect_duckdb,
    create_df,
    collect_sorted,
    write_extracts,
)

OUTCOMES = definition("lines_with_outcome")
MONTHS = definition("months_to_forecast")


def query_scalar(extracts_dir, sql):
    with connect_duckdb(extracts_dir) as connection:
        return connection.execute(sql).fetchall()[0][0]


def copy_with_modified_table(source_dir, target_dir, table, sql):
    shutil.copytree(source_dir, target_dir)
    with connect_duckdb(source_dir) as connection:
        connection.execute(f"COPY ({sql}) TO '{target_dir / table}.parquet'")
    return str(target_dir)


def test_every_holdout_line_has_valid_probability(spark, any_extracts):
    scores = return_risk_scores(spark, any_extracts).toArrow()
    expected_sql = (
        f"SELECT order_detail_code, returned FROM ({OUTCOMES}) WHERE is_scored"
    )
    assert_same_result(scores.drop_columns("risk"), expected_sql, any_extracts)
    assert all(0 < risk < 1 for risk in scores["risk"].to_pylist())


def test_risk_scores_beat_base_rate_on_auc_and_log_loss(spark, sample_extracts):
    scores = return_risk_scores(spark, sample_extracts).toPandas()
    base_rate = query_scalar(
        sample_extracts,
        f"SELECT avg(returned::INT) FROM ({OUTCOMES}) WHERE NOT is_scored",
    )

    def log_loss(risk):
        return -np.log(np.where(scores.returned, risk, 1 - risk)).mean()

    positive_count = scores.returned.sum()
    negative_count = (~scores.returned).sum()
    area_under_roc = (
        scores.risk.rank()[scores.returned].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert area_under_roc > 0.68
    assert log_loss(scores.risk) < 0.96 * log_loss(base_rate)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, awkward_extracts, tmp_path):
    training_returns_sql = f"""
        FROM ({definition('current_returned_item')})
        WHERE order_detail_code IN (SELECT order_detail_code FROM ({OUTCOMES}) WHERE NOT is_scored)"""
    masked_extracts = copy_with_modified_table(
        awkward_extracts, tmp_path / "blinded", "returned_item", training_returns_sql
    )
    scores, masked_scores = (
        np.array(collect_sorted(return_risk_scores(spark, path)))
        for path in (awkward_extracts, masked_extracts)
    )
    assert scores[:, 1].any() and not masked_scores[:, 1].any()
    assert masked_scores[:, 2] == pytest.approx(scores[:, 2], rel=1e-9)


def test_every_sold_product_has_six_finite_non_negative_forecasts(spark, any_extracts):
    forecasts = demand_forecast(spark, any_extracts).toArrow()
    expected_sql = f"SELECT * EXCLUDE (year_before) FROM ({MONTHS})"
    assert_same_result(
        forecasts.drop_columns("predicted_units"), expected_sql, any_extracts
    )
    assert all(
        0 <= units < float("inf") for units in forecasts["predicted_units"].to_pylist()
    )


def test_seasonal_factors_use_all_complete_years_and_ignore_partial_year(spark):
    def compute_factors(history_months):
        sales = [
            (-lag, 100 if lag == 30 else 10) for lag in range(1, history_months + 1)
        ]
        return _compute_seasonal_factors(
            create_df(spark, "step int, units long", sales)
        )

    assert compute_factors(24) == compute_factors(35) == [1.0] * 12
    assert np.argmax(compute_factors(36)) == -30 % 12


def test_forecast_beats_seasonal_naive_baseline(spark, sample_extracts):
    forecasts = demand_forecast(spark, sample_extracts).toPandas()
    naive_error = query_scalar(
        sample_extracts, f"SELECT sum(abs(actual_units - year_before)) FROM ({MONTHS})"
    )
    assert (
        forecasts.predicted_units - forecasts.actual_units
    ).abs().sum() < 0.9 * naive_error


def test_holdout_sales_do_not_leak_into_forecast(spark, awkward_extracts, tmp_path):
    holdout_predicate = f"order_detail_code IN (SELECT order_detail_code FROM ({OUTCOMES}) WHERE is_scored)"
    inflated_sales_sql = f"SELECT * REPLACE (if({holdout_predicate}, 1000, quantity) AS quantity) FROM order_details"
    modified_extracts = copy_with_modified_table(
        awkward_extracts, tmp_path / "boom", "order_details", inflated_sales_sql
    )
    before, after = (
        list(zip(*collect_sorted(demand_forecast(spark, path))))
        for path in (awkward_extracts, modified_extracts)
    )
    assert after[2] != before[2]
    assert after[3] == pytest.approx(before[3], rel=1e-9)


def test_every_retailer_with_orders_is_assigned_a_segment(spark, any_extracts):
    retailers = retailer_segments(spark, any_extracts).toArrow()
    assert_same_result(
        retailers.drop_columns("segment"), definition("retailer_activity"), any_extracts
    )
    assert set(retailers["segment"].to_pylist()) <= set(range(5))


@pytest.mark.parametrize("days", [[1], [1, 1, 1], [1, 2]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, days):
    extracts_dir = write_extracts(
        tmp_path,
        order_details=[{"order_detail_code": n, "order_number": n} for n in range(3)],
        order_header=[
            {
                "order_number": n,
                "retailer_site_code": n,
                "order_date": f"2024-01-0{day}",
            }
            for n, day in enumerate(days)
        ],
        retailer_site=[
            {"retailer_site_code": n, "source_system": "crm", "retailer_code": n}
            for n in range(3)
        ],
    )
    segments = [row.segment for row in retailer_segments(spark, extracts_dir).collect()]
    assert (len(segments), len(set(segments))) == (len(days), len(set(days)))


def test_segments_are_compact_and_retailers_are_assigned_to_nearest_centroid(
    spark, sample_extracts
):
    retailers = retailer_segments(spark, sample_extracts).toPandas()
    log_features = np.log1p(
        retailers[["order_count", "revenue", "idle_days"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [
            scaled_features[retailers.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == retailers.segment).mean() > 0.95
    assert ((scaled_features - centroids[retailers.segment]) ** 2).sum() < 0.3 * (
        scaled_features**2
    ).sum()
