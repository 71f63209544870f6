import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starloom.operators.columns import (
    DuplicateColumnError,
    MissingColumnError,
    ColumnCountError,
)
from starloom.operators.rules import REJECT_REASON
from starloom.warehouse.conform import conform
from starloom.warehouse.dictionary import (
    ColumnDictionary,
    MissingSuffixError,
    UnknownSuffixError,
)
from starloom.warehouse.spec import Link, TableSpec
from starloom.warehouse.types import CalendarDate
from tests.support import create_df

NON_BMP_CHAR = "\U0001f3d5"

# Each case is (suffix, source type, {valid input: stored value}, {invalid input: violation}).
CASES = [
    (
        "name",
        "string",
        {NON_BMP_CHAR * 80: NON_BMP_CHAR * 80, "None": "None", "": ""},
        {"x" * 80 + " ": "too_long"},
    ),
    ("char", "string", {NON_BMP_CHAR: NON_BMP_CHAR}, {"e\u0301": "too_long"}),
    ("description", "string", {"x" * 20_000: "x" * 20_000}, {}),
    ("code", "bigint", {-7: "-7"}, {}),
    ("id", "string", {"5000000000": 5_000_000_000}, {"8.0": "not_integer"}),
    ("number", "bigint", {2**31 - 1: 2**31 - 1}, {2**31: "out_of_range"}),
    ("number", "double", {3.0: 3, float("nan"): None}, {3.7: "not_integer"}),
    (
        "money",
        "double",
        {0.00005: Decimal("0.0001"), -2.00005: Decimal("-2.0001")},
        {-1e15: "out_of_range"},
    ),
    (
        "money",
        "string",
        {"1.5": Decimal("1.5")},
        {"free": "not_number", "1e15": "out_of_range"},
    ),
    (
        "percentage",
        "double",
        {-0.5: Decimal("-0.5")},
        {0.9999999999996: "out_of_range", float("inf"): "out_of_range"},
    ),
    ("bool", "int", {0: False, 1: True}, {2: "not_boolean"}),
    ("bool", "string", {"TRUE": True, "0": False}, {"Y": "not_boolean"}),
    ("date", "string", {"2023-02-30": "2023-02-30"}, {"x" * 31: "too_long"}),
    ("day", "string", {"1-2-2023": date(2023, 2, 1)}, {"2023-02-30": "not_date"}),
]


@pytest.mark.parametrize("suffix, source_type, accepted, refused", CASES)
def test_suffix_type_casts_valid_values_and_rejects_invalid_values(
    spark, suffix, source_type, accepted, refused
):
    column_name = f"X_{suffix}"
    dictionary = replace(
        ColumnDictionary({}).with_types(day=CalendarDate()), names={"x": column_name}
    )
    source_df = create_df(
        spark, f"x {source_type}", [(value,) for value in [None, *accepted, *refused]]
    )
    table = conform(TableSpec("T", "t", width=1), lambda _: source_df, dictionary)

    assert [value for (value,) in table.accepted().collect()] == [
        None,
        *accepted.values(),
    ]
    reasons = dict(table.rows.dropna(subset=REJECT_REASON).collect())
    assert reasons == {
        value: f"{column_name}: {violation}" for value, violation in refused.items()
    }


@pytest.mark.parametrize(
    "name, error",
    [
        ("PRICE", MissingSuffixError),
        ("PRICE_float", UnknownSuffixError),
        ("A_ID", UnknownSuffixError),
    ],
)
def test_dictionary_file_with_invalid_suffix_raises(tmp_path, name, error):
    path = tmp_path / "columns.json"
    path.write_text(json.dumps({"price": name}))
    with pytest.raises(error):
        ColumnDictionary.from_file().extended_by(str(path))


@pytest.mark.parametrize(
    "schema, error",
    [
        ("course_code long, email string, e_mail string", DuplicateColumnError),
        ("course_code long, unmapped string", ColumnCountError),
        ("city string, region string", MissingColumnError),
    ],
)
def test_conform_raises_when_schema_does_not_match_spec(spark, schema, error):
    spec = TableSpec("T", "t", width=2, business_key="COURSE_id")
    with pytest.raises(error):
        conform(
            spec, lambda _: create_df(spark, schema, []), ColumnDictionary.from_file()
        )


def test_spec_raises_when_link_name_collides_with_surrogate_key():
    with pytest.raises(ValueError, match="SK_PRODUCT_id"):
        TableSpec(
            "T",
            "t",
            width=4,
            business_key="PRODUCT_id",
            links=(Link("PRODUCT_id", "Product"),),
        )
