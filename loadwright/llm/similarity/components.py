"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node's minimum
neighbour is computed by aggregation, so no task has to collect all edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given `edges` (node, root) with root < node.

    Returns exactly one row per node, excluding the minimum node of each component.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return skew_aware_lookup(edges, min_neighbours, {"node": col(join_key)})


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges, "node")
        .select(new_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )
