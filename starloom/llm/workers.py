"""Configure a Spark session for Python workers that process full text documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.shipping import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM pools Arrow buffers up to 4 MiB. Larger buffers are allocated on the C heap, which rarely releases memory.
_BATCH_BYTES = 7 << 19


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and limit Arrow batches to 3.5 MiB, unless a limit is already configured.

    Each task holds several copies of its batch off-heap, where Spark can't spill them. The setting is left on
    the session because it is only read when an action runs. It does not affect results: a text that exceeds
    the limit is still delivered intact.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
