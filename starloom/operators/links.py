"""Resolve surrogate foreign keys (links) against dimension tables.

A foreign key is null if the natural key is null, ``UNRESOLVED`` while that key is missing from the dimension,
and otherwise the surrogate key of a dimension row. Once resolved, it never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join

# Surrogate keys start at 1, so this sentinel never matches a dimension row.
UNRESOLVED = 0


def unresolved_link(natural_key: str) -> Column:
    """Return the initial foreign key value: ``UNRESOLVED``, or null if the natural key is null."""
    return F.when(F.col(natural_key).isNotNull(), F.lit(UNRESOLVED).cast("bigint"))


def get_latest_surrogate_keys(
    dimension: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    """Return each business key with the surrogate key of its latest version.

    Surrogate keys increase monotonically across loads, so the latest version has the highest key.
    """
    return dimension.groupBy(business_key).agg(
        F.max(surrogate_key).alias(surrogate_key)
    )


def resolve_link(
    df: DataFrame, natural_key: str, foreign_key: str, latest_keys: DataFrame
) -> DataFrame:
    """Fill in unresolved foreign keys from the output of ``get_latest_surrogate_keys``, preserving the row count."""
    joined = balanced_join(
        df, latest_keys.toDF(natural_key, "_newest"), natural_key, "left"
    )
    resolved_key = F.when(F.col(foreign_key) == UNRESOLVED, F.col("_newest"))
    return joined.withColumn(foreign_key, F.coalesce(resolved_key, foreign_key)).drop(
        "_newest"
    )


def find_resolvable_rows(
    df: DataFrame, natural_key: str, foreign_key: str, latest_keys: DataFrame
) -> DataFrame:
    """Return the rows that ``resolve_link`` would update."""
    unresolved = df.filter(F.col(foreign_key) == UNRESOLVED)
    return balanced_join(
        unresolved, latest_keys.toDF(natural_key, "_newest"), natural_key, "semi"
    )
