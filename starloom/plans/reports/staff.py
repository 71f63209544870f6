"""Reports on sales staff: reporting hierarchy, team revenue, and training versus satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.hierarchy import find_ancestors, subtree_totals
from starloom.plans.sales import current_orders, total_money, with_revenue
from starloom.sources.extracts import Extracts

WORST_RATING, BEST_RATING = 1, 5


def staff_reporting_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build a bridge table from each seller to all direct and indirect managers, plus a self row at distance 0."""
    return find_ancestors(_staff_hierarchy_edges(Extracts(spark, folder))).toDF(
        "sales_staff_code", "superior_code", "distance"
    )


def team_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's own revenue, plus team size and revenue including all direct and indirect reports."""
    extracts = Extracts(spark, folder)
    seller_revenue = (
        with_revenue(current_orders(extracts), extracts)
        .groupBy(F.col("sales_staff_code").alias("node"))
        .agg(total_money("revenue").alias("amount"))
    )
    teams = subtree_totals(
        _staff_hierarchy_edges(extracts)
        .join(seller_revenue, "node", "left")
        .fillna({"amount": 0})
    )
    return teams.toDF(
        "sales_staff_code", "own_revenue", "team_size", "team_revenue", "in_loop"
    )


def training_and_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean satisfaction by year and course count, and the number of staff whose score rose year over year."""
    records = (
        Extracts(spark, folder)
        .table("staff_records")
        .dropna(subset=["sales_staff_code", "year"])
    )
    source_table = F.col("source_table")
    rating = F.col("satisfaction_type_code")
    courses_and_ratings = records.select(
        "sales_staff_code",
        "year",
        F.when(source_table == "training", F.col("course_code")).alias("course"),
        F.when(
            (source_table == "satisfaction")
            & rating.between(WORST_RATING, BEST_RATING),
            rating,
        ).alias("rating"),
    )
    scores = (
        courses_and_ratings.distinct()
        .groupBy("sales_staff_code", "year")
        .agg(
            F.count("course").cast("int").alias("courses"),
            F.avg("rating").alias("score"),
        )
        .filter(F.col("score").isNotNull())
    )
    prev_year_window = (
        Window.partitionBy("sales_staff_code")
        .orderBy(F.col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return (
        scores.withColumn("score_before", F.max("score").over(prev_year_window))
        .groupBy(F.col("year").alias("survey_year"), "courses")
        .agg(
            F.count("*").alias("staff_count"),
            F.avg("score").alias("mean_score"),
            F.count("score_before").alias("compared_count"),
            F.count_if(F.col("score") > F.col("score_before")).alias("improved_count"),
        )
    )


def _staff_hierarchy_edges(extracts: Extracts) -> DataFrame:
    return extracts.current("sales_staff").selectExpr(
        "sales_staff_code AS node", "manager_code AS parent"
    )
