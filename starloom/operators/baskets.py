"""Market basket analysis: exact co-occurrence counts for frequent item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import total
from starloom.operators.joins import balanced_join
from starloom.operators.spread import (
    PartitionPlan,
    is_hot_key_count,
    null_safe_isin,
    plan_partitions,
    get_task_count,
)
from starloom.scratch import materialize

# Maximum number of items from one basket that are collected into a single row.
BLOCK_SIZE = 500

_PAIR_KEY = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the item pairs that co-occur in at least ``min_baskets`` baskets, given ``basket, item`` rows.

    Returns ``item_a, item_b, pair_baskets, baskets_a, baskets_b, lift``, where ``item_a < item_b``. Rows
    with nulls are dropped and the rest are deduplicated. Items below the minimum support are pruned before
    pairing. Baskets larger than ``block_size`` use a separate code path, which is also exact.
    """
    non_null = materialize(basket_items.select("basket", "item").dropna())
    basket_plan = plan_partitions(non_null, "basket")
    basket_items = materialize(basket_plan.reduce(non_null, lambda df: df.distinct()))
    sizes = basket_plan.reduce(
        basket_items, lambda df: df.groupBy("basket").agg(F.count("*").alias("size"))
    )
    is_large = F.col("size") > block_size
    small_pair_total = total(F.when(~is_large, F.col("size") * (F.col("size") - 1) / 2))
    basket_count, large_count, pair_count = sizes.agg(
        F.count("*"), F.count_if(is_large), small_pair_total
    ).first()
    support = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    frequent = balanced_join(basket_items, support, "item", "semi")

    if large_count:
        large_baskets = materialize(sizes.filter(is_large))
        pairs = _count_with_large_baskets(
            frequent,
            large_baskets,
            basket_plan,
            support,
            pair_count,
            min_baskets,
            block_size,
        )
    else:
        pairs = _count_pairs(
            _pairs_in_small_baskets(frequent, basket_plan), pair_count, support
        )
    pairs = pairs.filter(F.col("pair_baskets") >= min_baskets)
    for side in "ab":
        pairs = balanced_join(
            pairs, support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("pair_baskets") * float(basket_count) / support_product
    )


def _count_pairs(pairs: DataFrame, max_pairs: float, support: DataFrame) -> DataFrame:
    """Count up to ``max_pairs`` pairs in tasks of bounded size. A pair can only be a hot key if both items are."""
    num_tasks = get_task_count(pairs.sparkSession, max_pairs)
    hot_items = (
        [row.item for row in support.filter(is_hot_key_count("count")).collect()]
        if num_tasks
        else []
    )
    pair_plan = PartitionPlan(
        _PAIR_KEY,
        num_tasks,
        (
            null_safe_isin("item_a", hot_items) & null_safe_isin("item_b", hot_items)
            if len(hot_items) > 1
            else None
        ),
    )
    return pair_plan.reduce(
        pairs, lambda df: df.groupBy(*_PAIR_KEY).agg(F.count("*").alias("pair_baskets"))
    )


def _pairs_in_small_baskets(
    basket_items: DataFrame, basket_plan: PartitionPlan
) -> DataFrame:
    items = F.sort_array(F.collect_list("item")).alias("items")
    baskets = basket_plan.reduce(
        basket_items, lambda df: df.groupBy("basket").agg(items)
    )
    exploded = baskets.select("items", F.posexplode("items").alias("place", "item_a"))
    return exploded.select(
        "item_a",
        F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias(
            "item_b"
        ),
    )


def _count_with_large_baskets(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    basket_plan: PartitionPlan,
    support: DataFrame,
    small_pair_count: float,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    """Count pairs, using prefix filtering to avoid enumerating the pairs in the largest baskets.

    For each item, the top ``min_baskets - 1`` large baskets by size are deferred. The smallest basket that
    contains a frequent pair can't be deferred for either item, so the pair still becomes a candidate. Deferred
    baskets are then probed only for candidates, so a basket that contains every item generates no new pairs.
    """
    large_basket_items = materialize(
        balanced_join(basket_items, large_baskets, "basket")
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    deferred = materialize(
        large_basket_items.withColumn("rank", rank).filter(F.col("rank") < min_baskets)
    )
    remaining = materialize(
        large_basket_items.join(deferred, ["basket", "item"], "anti")
    )
    (tiled_pair_count,) = (
        remaining.groupBy("basket").count().agg(total(F.pow("count", 2) / 2)).first()
    )
    small_basket_items = balanced_join(basket_items, large_baskets, "basket", "anti")
    pairs = _pairs_in_small_baskets(small_basket_items, basket_plan).unionByName(
        _pairs_in_tiles(remaining, block_size)
    )
    counts = _count_pairs(pairs, small_pair_count + tiled_pair_count, support)

    deferred_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    for side in "ab":
        counts = balanced_join(
            counts,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
            "left",
        )
    baskets_to_probe = F.coalesce(
        F.array_union("aside_a", "aside_b"), "aside_a", "aside_b", F.array()
    )
    candidates = counts.select(
        *_PAIR_KEY, "pair_baskets", baskets_to_probe.alias("unseen")
    )
    candidates = materialize(
        candidates.filter(F.col("pair_baskets") + F.size("unseen") >= min_baskets)
    )

    matches = candidates.select(*_PAIR_KEY, F.explode("unseen").alias("basket"))
    for item_col in _PAIR_KEY:
        matches = balanced_join(
            matches,
            large_basket_items.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "semi",
        )
    partial_counts = candidates.drop("unseen").unionByName(
        matches.select(*_PAIR_KEY, F.lit(1).alias("pair_baskets"))
    )
    return partial_counts.groupBy(*_PAIR_KEY).agg(
        F.sum("pair_baskets").alias("pair_baskets")
    )


def _pairs_in_tiles(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs for large baskets with a blocked self-join that distributes block pairs (tiles) across tasks."""
    num_blocks = F.ceil(F.col("size") / block_size)
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    other_block = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    replicated = basket_items.select(
        "basket", "item", item_block.alias("own"), other_block.alias("other")
    )
    tile_key = ["basket", "block_a", "block_b"]
    # Pin the partition count and join strategy. Spark would base them on the small input, not the much larger output.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = replicated.toDF("basket", "item_a", "block_a", "block_b").repartition(
        num_partitions, *tile_key
    )
    right = replicated.toDF("basket", "item_b", "block_b", "block_a").repartition(
        num_partitions, *tile_key
    )
    return (
        left.join(right.hint("merge"), tile_key)
        .filter(F.col("item_a") < F.col("item_b"))
        .select(*_PAIR_KEY)
    )
