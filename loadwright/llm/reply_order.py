"""Compute the depth-first order of reply trees of any size or depth.

Nearly all trees are small. Each small tree is aggregated into one row and ordered by sorting its
root-to-node paths. Large trees stay distributed and get the same order from Euler tour ranking.

An Euler tour enters a message, visits its replies in order, and exits. Each step points to its
predecessor, and pointer jumping computes prefix sums in a logarithmic number of joins. Join keys
are unique per step, so neither conversation size nor reply fan-out causes skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from loadwright.operators.numbering import with_previous_value
from loadwright.operators.relations import union_all
from loadwright.sources.scratch import stage

SMALL_TREE_THRESHOLD = 128


def depth_first_order(
    nodes: DataFrame, small_tree_threshold: int = SMALL_TREE_THRESHOLD
) -> DataFrame:
    """Add zero-based position and depth to materialised `nodes` (node, parent, root, tree_size).

    A tree's node IDs must be consecutive positive integers starting at its root, each greater than
    its parent's. Siblings are visited in ascending order. At most `small_tree_threshold` nodes are
    aggregated into one row.
    """
    is_small = col("tree_size") <= small_tree_threshold
    ordered = _order_by_sorted_paths(nodes.filter(is_small))
    large_trees = nodes.filter(~is_small)
    (max_tree_size,) = large_trees.agg(F.max("tree_size")).first()
    if max_tree_size is None:
        return ordered
    return ordered.unionByName(
        large_trees.join(_order_by_euler_tour(large_trees, max_tree_size), "node")
    )


def _order_by_sorted_paths(nodes: DataFrame) -> DataFrame:
    """Order nodes by their root-to-node paths, stored as arrays of indices within the tree."""

    def append_path(paths: Column, member: Column) -> Column:
        parent_path = get(paths, (member["parent"] - member["root"]).cast("int"))
        suffix = array(size(paths))
        return array_append(paths, coalesce(concat(parent_path, suffix), suffix))

    columns = ["node", *(name for name in nodes.columns if name != "node")]
    paths = aggregate("members", array().cast("array<array<int>>"), append_path)
    visits = transform(
        sort_array(paths),
        lambda path: get("members", element_at(path, -1)).withField(
            "depth", size(path) - 1
        ),
    )
    return (
        nodes.groupBy("root")
        .agg(sort_array(collect_list(struct(*columns))).alias("members"))
        .select(posexplode(visits).alias("position", "visit"))
        .select("visit.*", "position")
        .withColumns({name: col(name).cast("long") for name in ("position", "depth")})
    )


def _order_by_euler_tour(nodes: DataFrame, max_tree_size: int) -> DataFrame:
    """Return node, position and depth for trees of up to `max_tree_size` nodes."""
    steps = stage(_build_euler_tour(nodes))
    finished, jump_distance = [], 1
    while jump_distance < 2 * max_tree_size:
        steps = stage(
            _jump_pointers(steps.filter(2 * col("tree_size") > jump_distance))
        )
        jump_distance *= 2
        finished.append(steps.filter(2 * col("tree_size") <= jump_distance))
    return (
        union_all(finished)
        .filter(col("step") % 2 == 0)
        .select(
            shiftright("step", 1).alias("node"),
            (col("entered") - 1).alias("position"),
            (col("entered") - col("left") - 1).alias("depth"),
        )
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build steps 2n (enter node n) and 2n + 1 (exit). A root's predecessor is negative."""

    def make_step(step_id: Column, predecessor: Column, enter_count: int) -> Column:
        counts = {"entered": enter_count, "left": 1 - enter_count}
        counts = (lit(count).cast("long").alias(name) for name, count in counts.items())
        return struct(step_id.alias("step"), predecessor.alias("before"), *counts)

    node, parent = col("node"), col("parent")
    sibling_key = coalesce(parent, -node).alias("family")
    keyed_nodes = nodes.select("node", "parent", "tree_size", sibling_key)
    last_children = nodes.groupBy(parent.alias("node")).agg(
        F.max("node").alias("youngest")
    )
    with_prev_sibling = with_previous_value(
        keyed_nodes, ["family"], ["node"], "node", "elder"
    )
    enter_step = make_step(
        2 * node, coalesce(2 * col("elder") + 1, 2 * parent, -node), 1
    )
    exit_step = make_step(2 * node + 1, coalesce(2 * col("youngest") + 1, 2 * node), 0)
    steps = inline(array(enter_step, exit_step))
    return with_prev_sibling.join(last_children, "node", "left").select(
        "tree_size", steps
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Double each step's jump distance. Steps that reach their root get a negative pointer."""
    current = steps.alias("own")
    previous = steps.alias("earlier")
    predecessor = when(col("earlier.before") > 0, col("earlier.before"))
    return current.join(
        previous, col("own.before") == col("earlier.step"), "left"
    ).select(
        "own.tree_size",
        "own.step",
        coalesce(predecessor, -col("own.step")).alias("before"),
        *(
            (col(f"own.{c}") + zeroifnull(f"earlier.{c}")).alias(c)
            for c in ("entered", "left")
        ),
    )
