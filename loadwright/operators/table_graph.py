"""The foreign key graph of the target tables in a catalog (see `catalog`).

All schemas are processed together with iterative joins, so no schema has to fit in a single task.
References to tables missing from the catalog are ignored.

The joins use a sort-merge hint. A catalog compresses so well that Spark would otherwise broadcast
one side, sending the tables of all schemas through the driver at every step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from loadwright.operators.relations import lookup, union_with_label, union_all
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import IterationCheckpointer, stage, stage_with_metrics

_TABLE_KEY = ["schema_name", "table_name"]
# Number of graph traversal steps chained in one query plan before the result is staged.
_STEPS_PER_ITERATION = 5


def find_cascade_pairs(catalog: DataFrame) -> DataFrame:
    """For each start table, return every table a cascading truncate empties and its distance."""
    paths = _compute_shortest_paths(_get_references(catalog)).filter(
        "table_name != parent"
    )
    return (
        paths.select("schema_name", "parent", "table_name", "distance")
        .union(_get_target_tables(catalog).select(*_TABLE_KEY, "table_name", lit(0)))
        .toDF("schema_name", "start_table", "emptied_table", "distance")
    )


def compute_load_levels(catalog: DataFrame) -> DataFrame:
    """Compute each table's `parent_count` and `load_level` (its highest parent level plus one).

    The level is null for tables in or downstream of a cycle. Self-references are ignored.
    """
    edges = stage(
        union_all(
            [
                _get_references(catalog)
                .filter("table_name != parent")
                .withColumn("rise", lit(1)),
                _get_target_tables(catalog).withColumns(
                    {"parent": col("table_name"), "rise": lit(0)}
                ),
            ]
        )
    )
    pending = edges.groupBy(*_TABLE_KEY).agg(F.max("rise").alias("load_level"))
    resolved = []
    level = col("load_level")
    active_edges = edges
    checkpointer = IterationCheckpointer()
    # After n steps a table's value is min(its level, n). Levels are contiguous, so once no table
    # is at n - 1, those at n will never converge.
    for steps in count(1 + _STEPS_PER_ITERATION, _STEPS_PER_ITERATION):
        for _ in range(_STEPS_PER_ITERATION):
            max_level = F.max(level + col("rise")).alias("load_level")
            pending = (
                _with_parent(active_edges, pending).groupBy(*_TABLE_KEY).agg(max_level)
            )
        levels, metrics = stage_with_metrics(
            pending, just_settled=count_if(level == steps - 1)
        )
        resolved.append(levels.filter(level < steps))
        if not metrics["just_settled"]:
            break
        pending = levels.filter(level == steps)
        # Edges to resolved tables can no longer raise a level, so avoid shuffling them again.
        active_edges, _ = checkpointer.stage(
            _with_parent(active_edges, pending.select(*_TABLE_KEY))
        )
    parent_counts = edges.groupBy(*_TABLE_KEY).agg(F.sum("rise").alias("parent_count"))
    return parent_counts.join(union_all(resolved).hint("merge"), _TABLE_KEY, "left")


def find_cyclic_components(
    catalog: DataFrame, max_paths_per_reference: int = 100
) -> DataFrame:
    """Return the tables in cycles, with the name and size of their strongly connected component.

    A component is named after its smallest table name. Tables usually reach few others, so the
    components can be derived from their paths in a few iterations. If an iteration would exceed
    `max_paths_per_reference`, label propagation is used instead, which takes more iterations but
    only one row per table. Both methods are exact.
    """
    references, metrics = stage_with_metrics(
        _get_references(catalog), size=F.count("*")
    )
    paths = _compute_shortest_paths(
        references, limit=max_paths_per_reference * metrics["size"]
    )
    components = (
        _find_components_by_label_propagation(references)
        if paths is None
        else _find_components_by_paths(paths)
    )
    sizes = components.groupBy("schema_name", "group_name").agg(
        F.count("*").alias("group_size")
    )
    return lookup(components, sizes.hint("merge"), ["schema_name", "group_name"])


def _get_target_tables(catalog: DataFrame) -> DataFrame:
    return catalog.filter("side = 'target'").select(*_TABLE_KEY).distinct()


def _get_references(catalog: DataFrame) -> DataFrame:
    references = catalog.filter("side = 'target'").select(
        *_TABLE_KEY, col("ref_table").alias("parent")
    )
    return _with_parent(references.distinct(), _get_target_tables(catalog))


def _with_parent(
    edges: DataFrame, tables: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Inner join each edge to its parent's row in `tables`."""
    on = {name: col(name) for name in ("schema_name", *extra_join_keys)}
    return lookup(
        edges, tables.hint("merge"), {**on, "table_name": col("parent")}, "inner"
    )


def _compute_shortest_paths(
    references: DataFrame, limit: int | None = None
) -> DataFrame | None:
    """Return the shortest distance from each table to every reachable `parent`.

    Returns None if an iteration would exceed `limit` rows. Given all distances up to n, those up to
    2n are found by extending the paths of length exactly n, so the number of iterations is
    logarithmic in the graph depth.
    """
    paths = references.withColumn("distance", lit(1))
    max_distance = 1
    join_keys = ["schema_name", "via"]
    checkpointer = IterationCheckpointer()
    while True:
        paths, metrics = checkpointer.stage(paths, farthest=F.max("distance"))
        if metrics["farthest"] != max_distance:
            return paths
        prefixes = paths.filter(col("distance") == max_distance).selectExpr(
            *_TABLE_KEY, "parent AS via"
        )
        suffixes = paths.withColumnRenamed("table_name", "via")
        if (
            limit is not None
            and _count_join_rows(prefixes, suffixes, join_keys) > limit
        ):
            return None
        # The join may be skewed: most paths can pass through one hub table, such as a registry.
        joined_paths = skew_aware_lookup(
            prefixes, suffixes, {c: col(c) for c in join_keys}, "inner"
        )
        new_paths = joined_paths.select(
            *_TABLE_KEY, "parent", col("distance") + max_distance
        )
        shortest = F.min("distance").alias("distance")
        paths = paths.union(new_paths).groupBy(*_TABLE_KEY, "parent").agg(shortest)
        max_distance = 2 * max_distance


def _count_join_rows(left: DataFrame, right: DataFrame, on: list[str]) -> int:
    """Compute the row count of an inner join without running the join."""
    is_left = col("side") == "left"
    all_keys = union_with_label(
        {"left": left.select(on), "right": right.select(on)}, "side"
    )
    pair_counts = all_keys.groupBy(on).agg(
        (count_if(is_left) * count_if(~is_left)).alias("pairs")
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _find_components_by_paths(paths: DataFrame) -> DataFrame:
    mutual_paths = paths.join(
        _reverse_edges(paths).hint("merge"), [*_TABLE_KEY, "parent"]
    )
    return mutual_paths.groupBy(*_TABLE_KEY).agg(F.min("parent").alias("group_name"))


def _find_components_by_label_propagation(references: DataFrame) -> DataFrame:
    """Find cyclic components by propagating the minimum table name in both directions.

    If a table's two labels are equal, they name its component. Tables in one component get the same
    pair of labels, so an edge between tables with different pairs cannot be in a cycle and is
    dropped before the next iteration.
    """
    self_references = references.filter("table_name = parent")
    members = [
        self_references.select(*_TABLE_KEY, col("table_name").alias("group_name"))
    ]
    edges = references.filter("table_name != parent")
    while True:
        labels = _propagate_min_labels(edges).hint("merge")
        labeled_edges = _with_parent(
            lookup(edges, labels, _TABLE_KEY), labels.toDF(*_TABLE_KEY, "parent_names")
        )
        is_resolved = col("names.reached") == col("names.reaching")
        candidate_edges, metrics = stage_with_metrics(
            labeled_edges.filter("names = parent_names"), open=count_if(~is_resolved)
        )
        members.append(
            candidate_edges.filter(is_resolved).selectExpr(
                *_TABLE_KEY, "names.reached AS group_name"
            )
        )
        if not metrics["open"]:
            return (
                union_all(members)
                .groupBy(*_TABLE_KEY)
                .agg(F.min("group_name").alias("group_name"))
            )
        edges = candidate_edges.filter(~is_resolved).select(*_TABLE_KEY, "parent")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("schema_name", "parent", "table_name").toDF(
        *_TABLE_KEY, "parent"
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return a `names` struct of labels for each table in `edges`.

    `reached` is the minimum name among the tables it can reach, and `reaching` is the minimum among
    those that can reach it. Both include the table itself.
    """
    reversed_edges = _reverse_edges(edges)
    self_loops = (
        edges.union(reversed_edges).withColumn("parent", col("table_name")).distinct()
    )
    bidirectional_edges = stage(
        union_with_label(
            {
                "reached": edges.union(self_loops),
                "reaching": reversed_edges.union(self_loops),
            },
            "direction",
        )
    )
    is_self_loop = col("table_name") == col("parent")
    labels = bidirectional_edges.groupBy("direction", *_TABLE_KEY).agg(
        F.min("parent").alias("name")
    )
    has_changes = True
    checkpointer = IterationCheckpointer()
    while has_changes:
        for _ in range(_STEPS_PER_ITERATION):
            labels = (
                _with_parent(bidirectional_edges, labels.drop("before"), "direction")
                .groupBy("direction", *_TABLE_KEY)
                .agg(
                    F.min("name").alias("name"),
                    F.min(when(is_self_loop, col("name"))).alias("before"),
                )
            )
        labels, metrics = checkpointer.stage(
            labels, changed=count_if(col("name") != col("before"))
        )
        has_changes = metrics["changed"] > 0
    direction_labels = (
        F.min(when(col("direction") == direction, col("name"))).alias(direction)
        for direction in ("reached", "reaching")
    )
    return labels.groupBy(*_TABLE_KEY).agg(struct(*direction_labels).alias("names"))
