"""Data skew check that must run before applying a window function to partitions of unbounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows per key to sort in a single task.
WINDOW_LIMIT = 1_000_000


def fits_window(df: DataFrame, key: str, limit: int = WINDOW_LIMIT) -> bool:
    """Return whether every value of ``key``, including null, has at most ``limit`` rows. Reads only that column."""
    return df.groupBy(key).count().filter(F.col("count") > limit).isEmpty()
