"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.session import build_session
from starloom.sources.extracts import EXTRACTED_AT, SCHEMAS


def local_session() -> SparkSession:
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "3g"}
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract table in ``folder``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers in each test."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_extracts(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given rows as Parquet extracts in ``folder``. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{EXTRACTED_AT: datetime(2023, 1, 1), **row} for row in rows], schema
        ),
        path,
    )


def assert_same_result(result: pa.Table, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the reference SQL. Only doubles are compared with a tolerance."""
    with connect_duckdb(folder) as connection:
        connection.register("actual", result)
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [
                column[:2]
                for column in connection.execute(f"DESCRIBE {table_name}").fetchall()
            ]
            for table_name in ("actual", "expected")
        )
        assert actual_schema == expected_schema

        double_columns = [
            f'"{name}"' for name, dtype in actual_schema if dtype == "DOUBLE"
        ]
        exact_columns = [
            f'"{name}"' for name, dtype in actual_schema if dtype != "DOUBLE"
        ]
        match_conditions = [
            f"a.{name} IS NOT DISTINCT FROM e.{name}" for name in exact_columns
        ] + [
            f"(a.{name} IS NOT DISTINCT FROM e.{name} OR abs(a.{name} / e.{name} - 1) < 1e-12)"
            for name in double_columns
        ]
        row_number_sql = f"SELECT *, row_number() OVER (ORDER BY {', '.join(exact_columns + double_columns)}) AS row_no FROM"
        mismatches = connection.execute(
            f"SELECT a, e FROM ({row_number_sql} actual) a FULL JOIN ({row_number_sql} expected) e USING (row_no) "
            f"WHERE (a.row_no = e.row_no AND {' AND '.join(match_conditions)}) IS NOT TRUE ORDER BY row_no LIMIT 3"
        ).fetchall()
        assert not mismatches, mismatches
