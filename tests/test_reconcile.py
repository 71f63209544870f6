import pytest
from pyspark.errors import PySparkException

from starloom.operators.columns import MissingColumnError
from starloom.operators.reconcile import ConflictError, reconcile
from starloom.plans.matching.systems import reconciled_country
from starloom.warehouse.store import conflicts_table_name
from tests.support import create_df, collect_sorted


def test_nulls_are_coalesced_from_either_side(spark):
    left = create_df(
        spark,
        "a string, k int, x int",
        [("p", 1, 10), (None, 2, 20), ("r", 3, 30), ("r", 3, 30)],
    )
    right = create_df(
        spark,
        "k int, z int, a string, y int",
        [(1, 0, "p", 7), (2, 0, "q", 8), (4, 0, "s", 9)],
    )
    merged_df = reconcile(left, right, "k").merged(strict=True)
    assert merged_df.columns == ["k", "a", "x", "y", "z"]
    assert collect_sorted(merged_df) == [
        (1, "p", 10, 7, 0),
        (2, "q", 20, 8, 0),
        (3, "r", 30, None, None),
        (4, "s", None, 9, 0),
    ]
    assert collect_sorted(
        reconcile(right, left, "k").merged().select(merged_df.columns)
    ) == collect_sorted(merged_df)


def test_conflicts_are_reported_separately_or_fail_strict_merge(spark):
    schema = "k int, b string, a int"
    left = create_df(spark, schema, [(1, "p", 1), (2, "", None), (3, "r", 3)])
    right = create_df(spark, schema, [(1, "P", 2), (2, " ", 5), (3, "r", None)])
    result = reconcile(left, right, "k", ("sales", "crm"))
    assert collect_sorted(result.merged()) == [(3, "r", 3)]
    assert collect_sorted(result.conflicts()) == [
        (1, "a", "1", "2"),
        (1, "b", "p", "P"),
        (2, "b", "", " "),
    ]
    assert collect_sorted(result.flagged().drop("sales", "crm")) == [
        (1, "conflict", 2, None, None),
        (2, "conflict", 1, None, 5),
        (3, "merged", 0, "r", 3),
    ]
    with pytest.raises(ConflictError, match="disagree on b for 2"):
        result.merged(strict=True)


def test_nan_is_treated_as_missing_and_null_keys_match(spark):
    left = create_df(spark, "k int, x double", [(1, float("nan")), (None, 1.0)])
    right = create_df(spark, "k int, x int", [(1, 2), (None, 1)])
    assert collect_sorted(reconcile(left, right, "k").merged(strict=True)) == [
        (None, 1.0),
        (1, 2.0),
    ]


def test_inputs_without_shared_columns_cannot_conflict(spark):
    result = reconcile(
        create_df(spark, "k int, a int", [(1, 2)]),
        create_df(spark, "k int, b int", [(1, 3)]),
        "k",
    )
    assert collect_sorted(result.merged(strict=True)) == [(1, 2, 3)]


def test_missing_key_or_incompatible_types_fail_before_execution(spark):
    numeric_df = create_df(spark, "k int, a int", [])
    with pytest.raises(MissingColumnError, match="right side lacks k"):
        reconcile(numeric_df, create_df(spark, "a int", []), "k")
    with pytest.raises(TypeError, match="a is int"):
        reconcile(numeric_df, create_df(spark, "k int, a string", []), "k")


def test_duplicate_key_with_different_values_raises(spark):
    left = create_df(spark, "k int, a int", [(1, 1), (1, 2)])
    right = create_df(spark, "k int, a int", [(1, 1)])
    with pytest.raises(PySparkException, match="left side has differing rows for k 1"):
        reconcile(left, right, "k").merged().collect()


def test_country_job_stores_both_conflicting_values(spark, awkward_extracts, warehouse):
    reconciled_country(spark, awkward_extracts, warehouse.root)
    assert collect_sorted(warehouse.read(conflicts_table_name("country"))) == [
        (6, "country_en", "F", "f")
    ]
    with pytest.raises(ConflictError, match="country_en"):
        reconciled_country(spark, awkward_extracts, strict=True)
