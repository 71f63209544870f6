"""An append-only commit log, stored as a directory of numbered JSON entries. The latest entry is the current state."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from starloom import files


def read_latest_entry(spark: SparkSession, log_dir: str) -> tuple[int, dict]:
    """Return the latest entry's version and content, or ``(0, {})`` if the log is empty.

    Versions are contiguous, so exponential search finds it in a few probes. A listing would grow with every entry.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _entry_path(log_dir, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    return version, (
        json.loads(files.read_text(spark, _entry_path(log_dir, version)))
        if version
        else {}
    )


def commit_entry(
    spark: SparkSession, log_dir: str, version: int, content: dict
) -> None:
    """Append an entry. Raise ``FileExistsError`` if another writer has already committed this version."""
    files.write_text_atomic(spark, _entry_path(log_dir, version), json.dumps(content))


def _entry_path(log_dir: str, version: int) -> str:
    return f"{log_dir}/{version:012}.json"
