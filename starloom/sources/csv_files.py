"""Read and validate the hand-edited planning CSV files.

Files are represented as rows of ``file_name, line_no, line_text``. Each line is either parsed into typed values
or rejected with its location and a reason, and large files are processed in parallel across tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom import files
from starloom.functions.csv import field_value, split_fields
from starloom.functions.numbers import is_decimal_text, is_integer_text, parse_integer
from starloom.functions.text import is_missing_marker
from starloom.operators.joins import balanced_join
from starloom.operators.rules import REJECT_REASON
from starloom.scratch import materialize

LINE_COLUMNS = ("file_name", "line_no", "line_text")


@dataclass(frozen=True)
class CsvLayout:
    """The declared schema of one folder's files: each field's name and integer type, in order."""

    folder: str
    fields: Mapping[str, str]
    required: tuple[str, ...] = ()


@dataclass(frozen=True)
class NamedColumn:
    """An integer column that can appear at any position, under any of the header names in ``headings``."""

    name: str
    data_type: str
    headings: tuple[str, ...]


FORECAST = CsvLayout(
    "forecast",
    {
        "product_number": "bigint",
        "year": "int",
        "month": "int",
        "expected_volume": "int",
    },
    required=("product_number",),
)
INVENTORY = CsvLayout(
    "inventory",
    {
        "inventory_year": "int",
        "inventory_month": "int",
        "product_number": "bigint",
        "inventory_count": "int",
    },
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` as numbered lines, with the relative path as ``file_name``."""
    return number_lines(raw_lines(spark, spark.read, folder))


def raw_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    subfolder: str = "",
) -> DataFrame:
    """Recursively read text lines, in batch or streaming mode, with each line's source file and block offset."""
    prefix_pattern = (
        f"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{files.get_path_depth(spark, folder)}}}/"
    )
    relative_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return reader.text(f"{folder}/{subfolder}", recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers to a batch of ``raw_lines``.

    Each block is read sequentially by one task, so a line's number is its position in the block plus the line
    count of the file's preceding blocks. This avoids sorting the lines.
    """
    block_keys = ["file_path", "block_start"]
    lines = materialize(raw_df.withColumn("serial", F.monotonically_increasing_id()))
    block_sizes = lines.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = block_sizes.select(
        *block_keys, (last_line_no - F.col("last_serial")).alias("shift")
    )
    joined_df = balanced_join(lines, offsets, block_keys, "left")
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift")).select(
        *LINE_COLUMNS
    )


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the data lines in the layout's folder into typed fields and a ``reject_reason`` (null if valid).

    The first failing check sets the reason, in this order: field_count, not_integer, out_of_range, missing_key.
    """
    data_lines = _data_lines(
        lines.filter(F.col("file_name").startswith(f"{layout.folder}/"))
    )
    positions = {name: F.lit(position) for position, name in enumerate(layout.fields)}
    return _parse_and_validate_lines(
        data_lines, layout.fields, positions, F.lit(len(positions)), layout.required
    )


def read_headers(lines: DataFrame, columns: Sequence[NamedColumn]) -> DataFrame:
    """Parse each file's header into ``field_count`` and ``places`` (zero-based column positions, null if absent).

    Each column maps to the leftmost field that matches one of its headings. ``missing_columns`` lists unmatched
    columns and ``unknown_columns`` lists unmapped fields. Both are comma-separated, or null if empty.
    """
    first_lines = lines.filter((F.col("line_no") == 1) & (F.trim("line_text") != ""))
    headers = first_lines.select(
        "file_name",
        F.transform(split_fields(F.col("line_text")), field_value).alias("names"),
    )

    def find_position(column: NamedColumn) -> Column:
        position = F.array_position(
            F.transform("names", lambda name: name.isin(*column.headings)), True
        )
        return (F.nullif(position, F.lit(0)) - 1).cast("int")

    def join_names(names: Column) -> Column:
        return F.when(F.size(names) > 0, F.array_join(names, ","))

    missing = F.array(
        *(
            F.when(F.get("places", i).isNull(), column.name)
            for i, column in enumerate(columns)
        )
    )
    unknown = F.filter(
        "names",
        lambda name, position: ~F.array_contains(F.array_compact("places"), position),
    )
    return headers.withColumn("places", F.array(*map(find_position, columns))).select(
        "file_name",
        F.size("names").alias("field_count"),
        "places",
        join_names(F.array_compact(missing)).alias("missing_columns"),
        join_names(unknown).alias("unknown_columns"),
    )


def parse_by_header(
    lines: DataFrame, headers: DataFrame, columns: Sequence[NamedColumn]
) -> DataFrame:
    """Parse lines like ``parse_lines``, using each file's layout from ``read_headers``.

    Every line includes its file's ``missing_columns`` and ``unknown_columns``. Unmapped fields are not validated.
    Lines from a file without a header are rejected as no_header.
    """
    positions = {column.name: F.get("places", i) for i, column in enumerate(columns)}
    joined_df = balanced_join(
        _data_lines(lines).filter(F.col("line_no") > 1), headers, "file_name", "left"
    )
    types = {column.name: column.data_type for column in columns}
    return _parse_and_validate_lines(
        joined_df, types, positions, F.col("field_count")
    ).drop("field_count", "places")


def _parse_and_validate_lines(
    lines: DataFrame,
    types: Mapping[str, str],
    positions: Mapping[str, Column],
    expected_field_count: Column,
    required: Sequence[str] = (),
) -> DataFrame:
    text_cols = {name: F.col(f"{name}_text") for name in types}
    typed_df = (
        _with_fields(lines)
        .withColumns(
            {
                f"{name}_text": field_value(F.get("fields", position))
                for name, position in positions.items()
            }
        )
        .withColumns(
            {
                name: parse_integer(text_cols[name], data_type)
                for name, data_type in types.items()
            }
        )
    )
    parse_failed = {
        name: F.col(name).isNull() & ~is_missing_marker(text)
        for name, text in text_cols.items()
    }
    reason = (
        F.when(expected_field_count.isNull(), "no_header")
        .when(F.size("fields") != expected_field_count, "field_count")
        .when(
            _any(
                parse_failed[name] & ~is_integer_text(text)
                for name, text in text_cols.items()
            ),
            "not_integer",
        )
        .when(_any(parse_failed.values()), "out_of_range")
        .when(_any(F.col(name).isNull() for name in required), "missing_key")
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the line again.
    parsed_fields = F.inline(F.array(F.struct(*types, reason.alias(REJECT_REASON))))
    return typed_df.select(*lines.columns, parsed_fields)


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the file name and typed fields of each valid line from ``parse_lines``."""
    return parsed_df.filter(F.col(REJECT_REASON).isNull()).drop(
        "line_no", "line_text", REJECT_REASON
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, line number, text and reject reason of each invalid line from ``parse_lines``."""
    return parsed_df.filter(F.col(REJECT_REASON).isNotNull()).select(
        *LINE_COLUMNS, REJECT_REASON
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column of each file.

    Lines whose field count differs from the header's are ignored. Numbers of up to 18 digits have the same type
    as 0, so they are normalized to 0 first, which leaves only a few distinct lines per file to parse.
    """
    normalized_text = F.regexp_replace(
        "line_text", "(?<![0-9])[0-9]{1,18}+(?![0-9])", "0"
    ).alias("line_text")
    pattern_counts = _data_lines(lines).groupBy("file_name", normalized_text).count()
    field_keys = ["file_name", "field_count", "position"]
    value = F.col("value")
    is_present = ~is_missing_marker(value)
    field_stats = (
        _explode_fields(pattern_counts)
        .groupBy(*field_keys)
        .agg(
            F.sum(F.when(is_present, F.col("count"))).alias("present_values"),
            F.sum(F.when(~is_present, F.col("count"))).alias("missing_values"),
            F.bool_and(F.when(is_present, parse_integer(value).isNotNull())).alias(
                "all_integers"
            ),
            F.bool_or(is_present & ~is_decimal_text(value)).alias("any_words"),
        )
    )
    inferred_type = (
        F.when(F.col("all_integers"), "bigint")
        .when(F.col("any_words"), "string")
        .otherwise("double")
    )
    headers = _explode_fields(lines.filter(F.col("line_no") == 1))
    return headers.join(field_stats, field_keys, "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_position"),
        value.alias("column_name"),
        inferred_type.alias("inferred_type"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("present_values", "missing_values")
        ),
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields(F.col("line_text")))


def _explode_fields(lines: DataFrame) -> DataFrame:
    field = F.posexplode_outer("fields").alias("position", "value")
    exploded_df = _with_fields(lines).select(
        *lines.columns, F.size("fields").alias("field_count"), field
    )
    return exploded_df.withColumn("value", field_value(F.col("value")))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
