"""Load forecast files as they arrive and record a load summary for each file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.numbers import total
from starloom.operators.rules import REJECT_REASON
from starloom.parallel import run_together
from starloom.scratch import materialize
from starloom.sources.csv_files import (
    FORECAST,
    number_lines,
    parse_lines,
    raw_lines,
    rejected_lines,
    valid_rows,
)
from starloom.streaming.batches import apply_each_batch
from starloom.warehouse.store import Transaction, Warehouse, rejects_of

LANDED_FORECASTS = "live/Forecasts"
FORECAST_FILES = "live/Forecast_Files"


def read_forecast_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively stream lines from the ``forecast`` subfolder, with file names relative to ``landing_dir``."""
    return raw_lines(spark, spark.readStream, landing_dir, FORECAST.folder)


def load_forecast_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the valid rows, the rejected lines and one summary row for each forecast file."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        parsed_df = materialize(parse_lines(number_lines(batch), FORECAST))
        is_valid = F.col(REJECT_REASON).isNull()
        file_summaries = parsed_df.groupBy("file_name").agg(
            F.count_if(is_valid).alias("loaded_rows"),
            F.count(REJECT_REASON).alias("rejected_rows"),
            total(F.when(is_valid, F.col("expected_volume"))).alias("total_volume"),
        )
        outputs = {
            LANDED_FORECASTS: valid_rows(parsed_df),
            rejects_of(LANDED_FORECASTS): rejected_lines(parsed_df),
            FORECAST_FILES: file_summaries,
        }
        run_together(
            txn.spark, (partial(txn.append, name, df) for name, df in outputs.items())
        )

    return apply_each_batch(lines, warehouse, FORECAST_FILES, process_batch)
