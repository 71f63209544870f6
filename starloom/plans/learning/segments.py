"""Retailer segmentation by order recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.parallel import run_together
from starloom.plans.sales import dated_orders, total_money, with_retailer, with_revenue
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts

_FEATURE_COLUMNS = ("order_count", "revenue", "idle_days")

# K-means can converge to a poor local optimum, so fit several seeds in parallel and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def retailer_segments(
    spark: SparkSession, folder: str, as_of: date = date(2025, 1, 1), segments: int = 5
) -> DataFrame:
    """Cluster retailers by order count, revenue and days since last order, each log-transformed and standardized."""
    extracts = Extracts(spark, folder)
    retailers = materialize(
        with_retailer(with_revenue(dated_orders(extracts), extracts), extracts)
        .groupBy("retailer_code")
        .agg(
            F.count("*").alias("order_count"),
            total_money("revenue").alias("revenue"),
            F.datediff(F.lit(as_of), F.max("order_day")).alias("idle_days"),
        )
    )
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURE_COLUMNS
    ]
    stats = retailers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return retailers.withColumn("segment", F.lit(0))

    z_scores = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    )
    features_df = retailers.withColumn("features", array_to_vector(F.array(*z_scores)))
    # The default block solver fails when there are fewer distinct points than clusters.
    kmeans_params = {
        "k": segments,
        "solver": "row",
        "maxIter": 100,
        "tol": 0.01,
        "predictionCol": "segment",
    }
    estimators = (KMeans(seed=seed, **kmeans_params) for seed in _SEEDS)
    models = run_together(
        spark, (partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
