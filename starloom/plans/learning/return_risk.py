"""Predict the probability that an order line is returned.

A logistic regression learns the effects of product type, order method and discount. Product cardinality is too
high for one coefficient vector, so each product gets a log-odds correction from a grouped aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import safe_ratio
from starloom.operators.joins import balanced_join
from starloom.plans.sales import (
    current_lines,
    dated_orders,
    returns_per_line,
    with_product_type,
)
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts

_FEATURE_COLUMNS = ["product_type_code", "order_method_code", "discount_band"]

# The prior on log-odds effects has a standard deviation of 0.5, which shrinks the effects of rare categories.
_PRIOR_PRECISION = 1 / 0.5**2
_DISCOUNT_BANDS = 20
_MAX_LOG_ODDS = 15.0


def return_risk_scores(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on lines ordered before ``cutoff`` and return those ordered on or after it with a ``risk`` score.

    ``returned`` is the scored line's actual label. It is included for evaluation only and does not affect ``risk``.
    """
    lines_df = materialize(_build_line_features(Extracts(spark, folder)))
    is_train = F.col("order_day") < F.lit(cutoff)
    train_counts_df = _count_lines_and_returns(
        lines_df.filter(is_train), "product_number", *_FEATURE_COLUMNS
    )
    model = _fit(_count_lines_and_returns(lines_df.filter(is_train), *_FEATURE_COLUMNS))

    # One Newton step from a zero effect: residual / (variance + prior precision).
    probability = _sigmoid(F.col("log_odds"))
    residual = F.sum(F.col("returns") - F.col("lines") * probability)
    variance = F.sum(F.col("lines") * probability * (1 - probability))
    by_product = (
        _with_log_odds(train_counts_df, model)
        .filter(F.col("product_number").isNotNull())
        .groupBy("product_number")
    )
    corrections_df = by_product.agg(
        (residual / (variance + _PRIOR_PRECISION)).alias("correction")
    )

    scored_df = balanced_join(
        _with_log_odds(lines_df.filter(~is_train), model),
        corrections_df,
        "product_number",
        "left",
    )
    risk = _sigmoid(F.col("log_odds") + F.coalesce("correction", F.lit(0.0)))
    return scored_df.select("order_detail_code", "returned", risk.alias("risk"))


def _build_line_features(extracts: Extracts) -> DataFrame:
    lines_df = current_lines(extracts).join(
        returns_per_line(extracts), "order_detail_code", "left"
    )
    lines_df = with_product_type(
        balanced_join(lines_df, dated_orders(extracts), "order_number"), extracts
    )
    discount = 1 - safe_ratio(F.col("unit_sale_price"), F.col("unit_price"))
    band = F.when(
        discount.between(-1, 1), F.rint(discount * _DISCOUNT_BANDS).cast("int")
    )
    features_df = lines_df.withColumns(
        {"discount_band": band, "returned": F.col("return_count").isNotNull()}
    )
    return features_df.select(
        "order_detail_code",
        "order_day",
        "product_number",
        *_FEATURE_COLUMNS,
        "returned",
    )


def _count_lines_and_returns(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    return lines_df.groupBy(*group_cols).agg(
        F.count("*").alias("lines"), F.count_if("returned").alias("returns")
    )


def _fit(counts_df: DataFrame) -> PipelineModel | None:
    """Fit on two weighted rows per feature combination, so that iterations don't rescan the order lines."""
    counts_df = materialize(counts_df)
    line_count = counts_df.agg(F.sum("lines")).first()[0]
    if not line_count:
        return None
    # A pseudocount of 0.5 per class, spread over all groups, keeps the fit finite when there are no returns.
    pseudocount = F.col("lines") * (0.5 / line_count)
    weights = F.array(
        F.col("lines") - F.col("returns") + pseudocount, F.col("returns") + pseudocount
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / line_count,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        counts_df.select("*", F.posexplode(weights).alias("label", "weight"))
    )


def _with_log_odds(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("log_odds", F.lit(0.0))
    return model.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(log_odds, F.lit(_MAX_LOG_ODDS)))
        )
    )
