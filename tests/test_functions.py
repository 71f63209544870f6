from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.csv import field_value, split_fields
from starloom.functions.dates import (
    iso_date,
    month_start,
    source_date,
    timestamp_ntz_literal,
)
from starloom.functions.numbers import parse_integer, safe_ratio
from starloom.functions.text import digits_only, folded, full_name, name_skeleton
from tests.support import create_df


def assert_maps(spark, column_fn, expected):
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", column_fn(F.col("text"))).collect()) == expected


def test_full_name_is_null_when_either_part_is_null(spark):
    df = create_df(
        spark,
        "first string, last string",
        [("Ada", "Lee"), (None, "Lee"), ("Ada", None), ("", "Lee")],
    )
    assert [name for (name,) in df.select(full_name("first", "last")).collect()] == [
        "Ada Lee",
        None,
        None,
        " Lee",
    ]


def test_folded_and_digits_only_return_null_instead_of_empty_string(spark):
    assert_maps(spark, folded, {" ÉLM ": "élm", "\tA": "\ta", "  ": None, None: None})
    assert_maps(spark, digits_only, {"+01 (555)-2": "015552", "١": None, "": None})


def test_name_skeleton_ignores_spelling_variants(spark):
    assert_maps(
        spark,
        name_skeleton,
        {"Müller": "mlr", " MUELER": "mlr", "O'Hara": "ohr", "Жор": "жор", "-": None},
    )


def test_only_plain_integers_are_parsed(spark):
    invalid = dict.fromkeys(
        ["", " 1", "+1", "1.0", "1\n", "1e3", "١", "2147483648", None]
    )
    valid = {"007": 7, "-0": 0, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    assert_maps(spark, lambda text: parse_integer(text, "int"), invalid | valid)


def test_only_valid_dates_are_parsed(spark):
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2023-1-01",
            "2023-01-01 ",
            "2023-01-01\n",
            "2023",
            None,
        ]
    )
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date(1, 1, 1),
    }
    assert_maps(spark, iso_date, invalid | valid | {"1-2-2023": None})
    day_first = {
        "1-2-2023": date(2023, 2, 1),
        "31-12-9999": date(9999, 12, 31),
        "31-4-2023": None,
        "1-1-0000": None,
    }
    assert_maps(spark, source_date, invalid | valid | day_first)


def test_month_start_is_null_for_invalid_year_or_month(spark):
    df = create_df(
        spark,
        "year int, month int",
        [(2024, 12), (2024, 13), (0, 1), (10000, 1), (None, 1)],
    )
    rows = df.select(month_start(F.col("year"), F.col("month"))).collect()
    assert [start for (start,) in rows] == [date(2024, 12, 1), None, None, None, None]


def test_timestamp_ntz_literal_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Amsterdam"})
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30)
    assert (
        spark.range(1).select(timestamp_ntz_literal(dst_gap_timestamp)).first()[0]
        == dst_gap_timestamp
    )


def test_safe_ratio_preserves_precision_and_requires_positive_denominator(spark):
    amounts = [(Decimal(1), Decimal(denominator)) for denominator in (3, 0, -3)]
    ratios_df = create_df(spark, "a decimal(38,2), b decimal(38,2)", amounts).select(
        safe_ratio(F.col("a"), F.col("b"))
    )
    assert [value for (value,) in ratios_df.collect()] == [1 / 3, None, None]


def test_csv_fields_split_on_unquoted_commas(spark):
    # Synthetic lines, some intentionally malformed.
    expected = {
        "1,2": ["1", "2"],
        ",,": ["", "", ""],
        ' 1 , " 2 " ,"1,250",': ["1", "2", "1,250", ""],
        '"say ""hi""",""': ['say "hi"', ""],
        '1,"2,3': ["1", '"2,3'],
        '"': ['"'],
        '"a,"' * 20_000: ['a,"' * 19_999 + "a,"],
    }
    assert_maps(
        spark,
        lambda line: F.transform(split_fields(line), lambda field: field_value(field)),
        expected,
    )
