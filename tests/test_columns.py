import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from starloom.operators.columns import (
    DuplicateColumnError,
    MissingColumnError,
    ColumnCountError,
    exclude_columns,
    conform_to_schema,
    keep_columns,
    rename_columns,
    require_column_count,
)
from starloom.operators.missing import nullify_missing_markers, nullify_nans
from tests.support import create_df, collect_sorted


@pytest.fixture
def rows(spark):
    return create_df(spark, "a int, b int, `c.d` int", [(1, 2, 3)])


def test_renames_are_simultaneous_and_case_sensitive(rows):
    renamed_df = rename_columns(rows, {"a": "b", "b": "a", "C.D": "x", "unused": "y"})
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c.d": 3}


@pytest.mark.parametrize("names", [{"a": "x", "b": "x"}, {"a": "B"}])
def test_rename_rejects_duplicate_column_names(rows, names):
    with pytest.raises(DuplicateColumnError):
        rename_columns(rows, names)


def test_keep_and_exclude_are_case_sensitive_and_preserve_column_order(rows):
    assert keep_columns(rows, ["c.d", "a", "B"]).columns == ["a", "c.d"]
    assert exclude_columns(rows, ["A", "b"]).columns == ["a", "c.d"]


def test_strict_exclude_raises_on_missing_column(rows):
    with pytest.raises(MissingColumnError, match="lacks A"):
        exclude_columns(rows, ["A"], strict=True)


def test_require_column_count_checks_columns_not_rows(rows):
    assert require_column_count(rows, 3) is rows
    with pytest.raises(ColumnCountError, match="needs 1 columns but has 3"):
        require_column_count(rows, 1)


def test_conform_to_schema_casts_reorders_drops_and_adds_columns(spark):
    df = create_df(
        spark,
        "extra int, b double, a string",
        [(0, 3.0, str(2**63 - 1)), (0, None, None)],
    )
    conformed_df = conform_to_schema(df, StructType.fromDDL("a long, b int, c string"))
    assert collect_sorted(conformed_df) == [(None, None, None), (2**63 - 1, 3, None)]


@pytest.mark.parametrize(
    "kind, value", [("double", 3.5), ("string", "three"), ("long", 2**31)]
)
def test_conform_to_schema_raises_on_lossy_cast(spark, kind, value):
    with pytest.raises(PySparkException, match=f"a can't hold {value}"):
        conform_to_schema(
            create_df(spark, f"a {kind}", [(value,)]), StructType.fromDDL("a int")
        ).collect()


def test_nullifies_nan_and_preserves_infinity(spark):
    df = create_df(
        spark, "x double, text string", [(float("nan"), "NaN"), (float("inf"), None)]
    )
    assert collect_sorted(nullify_nans(df)) == [(None, "NaN"), (float("inf"), None)]


def test_missing_value_markers_are_configurable(spark):
    df = create_df(
        spark,
        "a string, b string, n int",
        [(" ? ", "?", 1), ("NA", None, 2), (" ?? ", "?", 3)],
    )
    cleaned_df = nullify_missing_markers(df, ["?"], count_as="cleared")
    assert collect_sorted(cleaned_df) == [
        (None, None, 1, 2),
        (" ?? ", None, 3, 1),
        ("NA", None, 2, 0),
    ]
