"""Group records into connected components, linking them transitively by shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import balanced_join
from starloom.scratch import materialize


def group_by_shared_identifiers(
    records: DataFrame, key: str, identifiers: DataFrame
) -> DataFrame:
    """Add ``group_code``, the minimum key in each record's connected component (possibly its own).

    ``identifiers`` has the columns ``key`` and ``identifier``; nulls are ignored. Records that share an
    identifier are linked to their minimum key rather than pairwise, so a common one adds just one edge per record.
    """
    node_identifiers = materialize(
        identifiers.select(F.col(key).alias("high"), "identifier").dropna()
    )
    min_keys = node_identifiers.groupBy("identifier").agg(F.min("high").alias("low"))
    edges = (
        balanced_join(node_identifiers, min_keys, "identifier")
        .filter(F.col("high") != F.col("low"))
        .select("high", "low")
    )
    grouped = records.join(
        connected_components(edges).toDF(key, "group_code"), key, "left"
    )
    return grouped.withColumn("group_code", F.coalesce("group_code", key))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``high`` -> ``low`` edges until each points to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path of n nodes takes about log2(n) iterations.
    """
    edges = materialize(edges.distinct())
    while not _find_unconverged_nodes(edges).isEmpty():
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if it has one."""
    joined = balanced_join(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = balanced_join(edges, _min_neighbours(edges), "high")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star graph."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.sum("points_down").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("edges") > 1))
