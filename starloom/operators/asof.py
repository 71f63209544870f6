"""As-of (point-in-time) join at daily granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.scratch import materialize


def join_as_of_day(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, known_at_col: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``known_at_col`` on or before the row's ``date_col``.

    The version columns are null if no such version exists. The row count is preserved.

    ``df`` is never sorted by key, so hot keys add no overhead. The versions are bucketed into a calendar
    table with one entry per key and month. Each entry holds the versions valid in that month (at most 31),
    and each row looks up a single entry.
    """
    intervals = _build_daily_intervals(versions, key, known_at_col)
    end_month = F.trunc(F.coalesce(F.date_sub("_until", 1), "_from"), "month")
    months = F.sequence(
        F.trunc("_from", "month"), end_month, F.expr("INTERVAL 1 MONTH")
    )
    # Materialize so that Spark bases its broadcast decision on the size of the calendar, not of the versions.
    calendar = materialize(
        intervals.withColumn("_month", F.explode(months))
        .groupBy(key, "_month")
        .agg(F.collect_list(F.struct("_from", "_version")).alias("_valid"))
    )

    # A key's calendar ends at its latest version, so clamp later dates to that version's month.
    last_version_dates = versions.groupBy(key).agg(
        F.max(known_at_col).cast("date").alias("_last_day")
    )
    bucketed = balanced_join(df, last_version_dates, key, "left")
    bucketed = bucketed.withColumn(
        "_month", F.trunc(F.least(date_col, "_last_day"), "month")
    )
    known_versions = F.filter("_valid", lambda entry: entry["_from"] <= F.col(date_col))
    joined = balanced_join(bucketed, calendar, [key, "_month"], "left")
    return joined.withColumn("_match", F.array_max(known_versions)["_version"]).select(
        *df.columns, "_match.*"
    )


def _build_daily_intervals(
    versions: DataFrame, key: str, known_at_col: str
) -> DataFrame:
    """Return each day's latest version, valid over ``[_from, _until)``. One row per day bounds each key's window."""
    version = F.struct(*(name for name in versions.columns if name != key))
    by_day = versions.groupBy(key, F.col(known_at_col).cast("date").alias("_from"))
    daily_versions = by_day.agg(F.max_by(version, known_at_col).alias("_version"))
    return daily_versions.withColumn(
        "_until", F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    )
