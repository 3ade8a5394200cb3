from __future__ import annotations

from itertools import product

import pytest

from loadwright.llm.reply_order import SMALL_TREE_THRESHOLD, depth_first_order
from loadwright.sources.scratch import stage
from tests.support import multiset, make_df, collect_rows

NODE_SCHEMA = "label string, node long, parent long, root long, tree_size long"


def walk_depth_first(parents: dict, node: int, depth: int = 0):
    yield node, depth
    for child in sorted(child for child, parent in parents.items() if parent == node):
        yield from walk_depth_first(parents, child, depth + 1)


@pytest.mark.parametrize("small_tree", [0, 4, SMALL_TREE_THRESHOLD])
def test_both_strategies_match_reference_order_for_all_trees_up_to_six_nodes(
    spark, small_tree
):
    rows, expected = [], []
    for size in range(1, 7):
        for parent_offsets in product(*map(range, range(1, size))):
            root = len(rows) + 1
            parents = dict(
                enumerate(
                    [None, *(root + offset for offset in parent_offsets)], start=root
                )
            )
            rows += [
                (f"n{-node}", node, parent, root, size)
                for node, parent in parents.items()
            ]
            traversal = enumerate(walk_depth_first(parents, root))
            expected += [
                (f"n{-node}", position, depth) for position, (node, depth) in traversal
            ]
    ordered_df = depth_first_order(
        stage(make_df(spark, NODE_SCHEMA, *reversed(rows))), small_tree
    )
    assert collect_rows(ordered_df, "label position depth") == multiset(*expected)
