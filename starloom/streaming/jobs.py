"""Registry of streaming jobs. Each job reads from a landing zone with one subfolder per extract table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.sources.extracts import SCHEMAS
from starloom.streaming.batches import read_extract_stream
from starloom.streaming.daily_orders import count_daily_orders
from starloom.streaming.forecast_files import read_forecast_stream, load_forecast_files
from starloom.streaming.master_data import (
    upsert_current_contacts,
    upsert_reconciled_sites,
)
from starloom.streaming.order_lines import load_order_lines, monitor_deliveries
from starloom.streaming.refunds import match_returns_to_lines
from starloom.warehouse.store import Warehouse


@dataclass(frozen=True)
class Landing:
    """The folder for incoming files: Parquet files under each table's name, CSV files under ``forecast``."""

    spark: SparkSession
    folder: str

    def stream(self, table: str) -> DataFrame:
        """Read an extract table as a stream."""
        return read_extract_stream(self.spark, table, f"{self.folder}/{table}")

    def so_far(self, table: str) -> DataFrame:
        """Read an extract table's currently available files as a static DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}", recursiveFileLookup=True
        )

    def forecast_lines(self) -> DataFrame:
        """Read the forecast files as a stream of lines."""
        return read_forecast_stream(self.spark, self.folder)


STREAMING_JOBS: dict[str, Callable[[Landing, Warehouse], DataStreamWriter]] = {
    "order_lines": lambda landing, target: load_order_lines(
        landing.stream("order_details"), target
    ),
    "deliveries": lambda landing, target: monitor_deliveries(
        landing.stream("order_details"), landing.so_far("product"), target
    ),
    "contacts": lambda landing, target: upsert_current_contacts(
        landing.stream("retailer_contact"), target
    ),
    "sites": lambda landing, target: upsert_reconciled_sites(
        landing.stream("retailer_site"), target
    ),
    "daily_orders": lambda landing, target: count_daily_orders(
        landing.stream("order_header"), target
    ),
    "refunds": lambda landing, target: match_returns_to_lines(
        landing.stream("returned_item"), landing.stream("order_details"), target
    ),
    "forecasts": lambda landing, target: load_forecast_files(
        landing.forecast_lines(), target
    ),
}
