"""Operators for hierarchies stored as an adjacency list, with one row per ``node`` and its ``parent``.

A parent may be null or reference a missing node, and cycles are allowed. Both operators double the distance
covered in each iteration, so a hierarchy of depth d takes about log2(d) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.scratch import materialize


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with every ``ancestor`` at its shortest ``distance``, including itself at distance 0."""
    nodes = materialize(nodes.select("node", "parent"))
    edges = nodes.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    valid_edges = balanced_join(
        edges, nodes.select(F.col("node").alias("ancestor")), "ancestor", "semi"
    )
    paths = frontier = materialize(
        valid_edges.filter(F.col("node") != F.col("ancestor"))
    )
    max_distance = 1
    while not frontier.isEmpty():
        joined = balanced_join(
            frontier.toDF("node", "via", "so_far"),
            paths.withColumnRenamed("node", "via"),
            "via",
        )
        extended = joined.select(
            "node", "ancestor", (F.col("so_far") + F.col("distance")).alias("distance")
        )
        unvisited = extended.filter(F.col("node") != F.col("ancestor")).join(
            paths, ["node", "ancestor"], "anti"
        )
        new_paths = materialize(unvisited)
        max_distance *= 2
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(F.col("distance") == max_distance)
    return nodes.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    ).unionByName(paths)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum the non-null ``amount`` over each node and its descendants, counting each node once.

    Returns ``node, amount, size, total, in_loop``. This keeps one row per node throughout, whereas using
    ``find_ancestors`` would require one row per node and level.
    """
    nodes = materialize(nodes.select("node", "parent", "amount"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("node").alias("jump"))
    state = balanced_join(nodes, parents, "parent", "left").select(
        "node",
        "amount",
        "jump",
        F.col("node").alias("least"),
        F.lit(1).cast("bigint").alias("size"),
        F.col("amount").alias("total"),
    )

    # The set of jump targets shrinks each iteration until only nodes in cycles remain. By then all other
    # totals are final. Once a cycle's members converge on their minimum node, it serves as the cycle ID.
    prev_target_count = None
    while True:
        state = materialize(_pointer_jump(state))
        target_count, unconverged_count = state.agg(
            F.count_if("landed_on"), F.count_if("unsettled")
        ).first()
        if target_count in (0, prev_target_count) and not unconverged_count:
            return _with_cycle_totals(state.withColumnRenamed("landed_on", "in_loop"))
        prev_target_count = target_count


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the jump distance from r to 2r.

    ``jump`` is the ancestor exactly r levels up, and ``least`` is the minimum node on the path before it.
    ``size`` and ``total`` aggregate the nodes fewer than r levels down.
    """
    next_pointers = state.select(
        F.col("node").alias("jump"),
        F.col("jump").alias("next_jump"),
        F.col("least").alias("next_least"),
    )
    descendant_totals = state.groupBy(F.col("jump").alias("node")).agg(
        F.sum("size").alias("more_size"), F.sum("total").alias("more_total")
    )
    is_jump_target = F.col("more_size").isNotNull()
    return (
        balanced_join(state, next_pointers, "jump", "left")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "amount",
            F.col("next_jump").alias("jump"),
            F.least("least", "next_least").alias("least"),
            (F.col("size") + F.coalesce("more_size", F.lit(0))).alias("size"),
            (F.col("total") + F.coalesce("more_total", F.lit(0))).alias("total"),
            is_jump_target.alias("landed_on"),
            (is_jump_target & (F.col("least") != F.col("next_least"))).alias(
                "unsettled"
            ),
        )
    )


def _with_cycle_totals(state: DataFrame) -> DataFrame:
    """Assign each member of a cycle the totals of all nodes whose parent chain ends in that cycle."""
    cycle_members = state.filter("in_loop").select(F.col("node").alias("jump"), "least")
    cycle_totals = (
        balanced_join(state.select("jump", "amount"), cycle_members, "jump")
        .groupBy("least")
        .agg(F.count("*").alias("loop_size"), F.sum("amount").alias("loop_total"))
    )
    in_cycle = F.col("in_loop")
    return balanced_join(state, cycle_totals, "least", "left").select(
        "node",
        "amount",
        F.when(in_cycle, F.col("loop_size")).otherwise(F.col("size")).alias("size"),
        F.when(in_cycle, F.col("loop_total")).otherwise(F.col("total")).alias("total"),
        in_cycle,
    )
