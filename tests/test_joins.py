import pytest
from pyspark.sql import functions as F

from starloom.operators.columns import DuplicateColumnError, MissingColumnError
from starloom.operators.joins import (
    LookupStep,
    balanced_join,
    flatten,
    count_flatten_losses,
    join_with_suffixes,
)
from starloom.operators.links import (
    get_latest_surrogate_keys,
    unresolved_link,
    resolve_link,
)
from tests.support import create_df, collect_sorted


def test_join_with_suffixes_is_null_safe_by_default(spark):
    left_df = create_df(spark, "k int, v string", [(1, "a"), (None, "b")])
    right_df = create_df(
        spark, "k int, v string", [(1, "c"), (None, "d"), (None, "e"), (0, "f")]
    )
    joined_df = join_with_suffixes(left_df, right_df, ["k"])
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert collect_sorted(joined_df) == [
        (None, "b", "d"),
        (None, "b", "e"),
        (1, "a", "c"),
    ]
    assert collect_sorted(
        join_with_suffixes(left_df, right_df, ["k"], nulls_match=False)
    ) == [(1, "a", "c")]


def test_joins_raise_on_ambiguous_or_missing_columns(spark):
    left_df = create_df(spark, "k int, v int, v_x int", [])
    right_df = create_df(spark, "k int, v int", [])
    with pytest.raises(DuplicateColumnError):
        join_with_suffixes(left_df, right_df, ["k"])
    with pytest.raises(DuplicateColumnError):
        balanced_join(left_df, right_df, "k")
    with pytest.raises(MissingColumnError):
        balanced_join(left_df, right_df, "v_x")


def test_rows_dropped_by_flatten_match_audit_counts(spark):
    df = create_df(spark, "a int", [(1,), (1,), (2,), (3,), (9,), (None,)])
    steps = [
        LookupStep(
            "first",
            create_df(spark, "a int, b int", [(1, 10), (2, None), (3, 99), (None, 10)]),
            "a",
        ),
        LookupStep(
            "second", create_df(spark, "b int, name string", [(10, "ten")]), "b"
        ),
    ]
    assert collect_sorted(flatten(df, steps)) == [(1, 10, "ten")] * 2
    assert collect_sorted(count_flatten_losses(df, steps)) == [
        (1, "first", 6, 1, 1, 4),
        (2, "second", 4, 1, 1, 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_balanced_join_splits_skewed_partition_with_aggregated_dimension(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 8, id % 1000) AS k", "xxhash64(id) AS v"
    )
    dim_df = get_latest_surrogate_keys(
        spark.range(2000).selectExpr("id % 1000 AS k", "id AS key"), "k", "key"
    )
    by_partition = balanced_join(fact_df, dim_df, "k", how).groupBy(
        F.spark_partition_id()
    )
    hot_key_counts = [
        row.hot
        for row in by_partition.agg(
            F.count_if(fact_df.k == 8).alias("hot"), F.max("v")
        ).collect()
    ]
    assert sum(hot_key_counts) == fact_df.filter("k = 8").count()
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


def test_resolve_link_uses_latest_surrogate_key_and_preserves_resolved_links(spark):
    keys_df = get_latest_surrogate_keys(
        create_df(spark, "key long, id long", [(1, 10), (3, 10), (2, 10), (4, 0)]),
        "id",
        "key",
    )
    new_df = create_df(
        spark, "fk long", [(10,), (10,), (0,), (99,), (None,)]
    ).withColumn("link", unresolved_link("fk"))
    fact_df = new_df.unionByName(create_df(spark, "fk long, link long", [(10, 1)]))

    resolved_df = resolve_link(fact_df, "fk", "link", keys_df)
    assert collect_sorted(resolved_df) == [
        (None, None),
        (0, 4),
        (10, 1),
        (10, 3),
        (10, 3),
        (99, 0),
    ]
    assert collect_sorted(
        resolve_link(resolved_df, "fk", "link", keys_df)
    ) == collect_sorted(resolved_df)
