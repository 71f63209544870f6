"""Forecast monthly demand per product as its exponentially smoothed level times a shared seasonal factor.

Most products' sales are too sparse to estimate their own seasonality. Every step is a grouped sum, so no
product's history is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.functions.numbers import total
from starloom.plans.sales import monthly_units
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts

# Candidate half-lives for exponential smoothing, in months.
_HALF_LIVES = (3, 6, 12, 24)


def demand_forecast(
    spark: SparkSession, folder: str, start: date = date(2024, 7, 1), months: int = 6
) -> DataFrame:
    """Forecast units for ``months`` months from the month of ``start``, for every product sold before that month.

    ``actual_units`` is included for evaluation only and does not affect the forecast.
    """
    first_month = F.trunc(F.lit(start), "month")
    # ``step`` is the month offset from the forecast start, so it is negative for historical months.
    step = month_index("month") - month_index(first_month)
    sales_df = materialize(
        monthly_units(Extracts(spark, folder)).withColumn("step", step)
    )
    history_df = sales_df.filter(F.col("step") < 0)
    seasonal_factors = _compute_seasonal_factors(history_df)
    half_life = _select_half_life(history_df, seasonal_factors, months)
    return _compute_forecasts(
        sales_df, seasonal_factors, [half_life], range(months)
    ).select(
        "product_number",
        F.add_months(first_month, "step").alias("forecast_month"),
        "actual_units",
        F.col(f"predicted_{half_life}").alias("predicted_units"),
    )


def _compute_seasonal_factors(history_df: DataFrame) -> list[float]:
    """Return each month's smoothed demand relative to the mean over complete years, indexed by step modulo 12.

    A year is complete if it has sales in every month. Partial years would bias the factors towards their months.
    """
    totals = dict(history_df.groupBy("step").sum("units").collect())
    years = (
        range(12 * year, 12 * year + 12) for year in {step // 12 for step in totals}
    )
    complete_years = [
        [max(totals[step], 0) for step in year]
        for year in years
        if totals.keys() >= set(year)
    ]
    monthly_totals = (
        np.array(complete_years, dtype=float).reshape(-1, 12).sum(axis=0) + 1
    )
    smoothed = (
        np.roll(monthly_totals, 1) + 2 * monthly_totals + np.roll(monthly_totals, -1)
    )
    return (smoothed / smoothed.mean()).tolist()


def _select_half_life(
    history_df: DataFrame, seasonal_factors: list[float], months: int
) -> int:
    """Return the half-life with the lowest absolute error in a backtest on the last ``months`` months."""
    backtest_df = _compute_forecasts(
        history_df, seasonal_factors, _HALF_LIVES, range(-months, 0)
    )
    errors = (
        total(F.abs(F.col(f"predicted_{half_life}") - F.col("actual_units")))
        for half_life in _HALF_LIVES
    )
    return _HALF_LIVES[np.argmin(backtest_df.agg(*errors).first())]


def _compute_forecasts(
    sales_df: DataFrame,
    seasonal_factors: list[float],
    half_lives: Sequence[int],
    steps: range,
) -> DataFrame:
    """Return ``actual_units`` and each ``predicted_<half_life>`` per product and step, fit on sales before ``steps``."""
    factor = F.lit(seasonal_factors)[F.pmod("step", F.lit(12))]
    age = F.when(F.col("step") < steps.start, steps.start - 1 - F.col("step"))

    def compute_level(half_life: int) -> Column:
        # Months without sales have no row, but count towards the total weight from the product's first sale onwards.
        decay = 0.5 ** (1 / half_life)
        total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
        return F.greatest(
            F.sum(F.col("units") / factor * F.pow(decay, age)) / total_weight,
            F.lit(0.0),
        )

    actuals = (
        F.struct(
            F.lit(step).alias("step"),
            total(F.when(F.col("step") == step, F.col("units"))).alias("actual_units"),
        )
        for step in steps
    )
    products_df = sales_df.groupBy("product_number").agg(
        F.count(age).alias("months_sold"),
        F.array(*actuals).alias("actuals"),
        *(
            compute_level(half_life).alias(f"level_{half_life}")
            for half_life in half_lives
        ),
    )
    horizon_df = products_df.filter(F.col("months_sold") > 0).select(
        "*", F.inline("actuals")
    )
    return horizon_df.withColumns(
        {
            f"predicted_{half_life}": F.col(f"level_{half_life}") * factor
            for half_life in half_lives
        }
    )
