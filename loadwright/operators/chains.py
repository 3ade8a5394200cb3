"""Operators for self-referencing tables, in which each row has at most one parent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadwright.operators.relations import deduplicate_with_counts, union_all
from loadwright.operators.sizing import is_small
from loadwright.operators.skew import flag_membership, skew_aware_lookup
from loadwright.sources.scratch import stage, stage_with_metrics


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each row's `root` ancestor and its `depth` below that root.

    `edges` has a unique `key`, a `parent` that is null or an existing key, and a `mark`. Each
    result row inherits the `mark` of its root. Rows whose parent chain reaches a cycle are omitted.

    Uses pointer jumping: each row points to its farthest known ancestor and adopts that ancestor's
    pointer on every iteration. This doubles the distance covered, so a chain of a million rows
    takes twenty iterations. Only unresolved rows are staged again, and once few remain they make
    several jumps per iteration.
    """
    is_root = isnull("parent")
    state = edges.select(
        "key",
        coalesce("parent", "key").alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        "mark",
        is_root.alias("done"),
    )
    resolved_dfs, depth_bound = [], 1
    while True:
        state, metrics = stage_with_metrics(
            state,
            unfinished=count_if(~col("done")),
            deepest=F.max(when(col("done"), col("depth")).otherwise(-1)),
        )
        pointers = union_all([*resolved_dfs, state]).select(
            "key", struct("*").alias("ahead")
        )
        resolved_dfs.append(state.filter("done"))
        # All rows with depth < `depth_bound` are resolved. If the last of those levels is empty,
        # no deeper rows exist.
        if not metrics["unfinished"] or metrics["deepest"] < depth_bound - 1:
            return union_all(resolved_dfs).drop("done")
        num_jumps = 3 if is_small(state) else 1
        state = state.filter("NOT done")
        depth_bound = depth_bound * (num_jumps + 1)
        for _ in range(num_jumps):
            state = skew_aware_lookup(
                state, pointers, {"key": col("root")}, "inner"
            ).selectExpr(
                "key",
                "ahead.root",
                "depth + ahead.depth AS depth",
                "ahead.mark",
                "ahead.done",
            )


def assign_load_waves(df: DataFrame, key: str, parent_column: str) -> DataFrame:
    """Assign each row a load `wave` (its parent's wave plus one) and the `root_key` of its chain.

    Rows with a null, missing or self-referencing parent are in wave 0. Both columns are null for
    rows that are in a cycle or lead to one. Keys must be unique.
    """
    flagged = flag_membership(
        df.select(key, parent_column), col(parent_column), df.select(key), "_found"
    )
    has_parent = col("_found") & (col(parent_column) != col(key))
    edges = flagged.select(key, when(has_parent, col(parent_column)), lit(True))
    waves = resolve_roots(edges.toDF("key", "parent", "mark")).select(
        col("key").alias(key),
        col("depth").cast("int").alias("wave"),
        col("root").alias("root_key"),
    )
    return df.select(key).join(waves, key, "left")


def find_rejected_keys(df: DataFrame, key: str, parent_column: str) -> DataFrame:
    """Find duplicate ('repeated') and orphaned ('dangling') keys, and all their descendants.

    Each key is returned with the invalid `root_key`, its `depth` below that root and the root's
    `cause`. Cycles among otherwise valid rows are accepted.
    """
    keys = stage(
        deduplicate_with_counts(df.select(key, parent_column), [key], "_holders")
    )
    flagged = flag_membership(keys, col(parent_column), keys.select(key), "_found")
    cause = when(col("_holders") > 1, "repeated").when(
        isnotnull(parent_column) & ~col("_found"), "dangling"
    )
    edges = flagged.select(key, when(cause.isNull(), col(parent_column)), cause)
    return (
        resolve_roots(edges.toDF("key", "parent", "mark"))
        .filter(isnotnull("mark"))
        .select(
            col("key").alias(key),
            col("depth").cast("int"),
            col("root").alias("root_key"),
            col("mark").alias("cause"),
        )
    )


def get_keys_with_valid_parents(
    df: DataFrame, key: str, parent_columns: Sequence[str], stored_keys: DataFrame
) -> DataFrame:
    """Return the keys of the largest subset of rows with referential integrity on `parent_columns`.

    A parent must exist in that subset or in `stored_keys`. Keys must be unique and not yet stored.
    """
    df, previous_metrics = stage_with_metrics(
        df.select(key, *parent_columns), rows=count("*")
    )
    pending_columns = list(parent_columns)
    while pending_columns:
        parent_column = pending_columns.pop()
        flagged = flag_membership(df, col(parent_column), df.select(key), "_incoming")
        flagged = flag_membership(flagged, col(parent_column), stored_keys, "_stored")
        is_orphan = isnotnull(parent_column) & ~col("_incoming") & ~col("_stored")
        edges = flagged.select(
            key, when(col("_incoming"), col(parent_column)), is_orphan
        )
        invalid_keys = (
            resolve_roots(edges.toDF("key", "parent", "mark"))
            .filter("mark")
            .select("key")
        )
        df, metrics = stage_with_metrics(
            df.join(invalid_keys.toDF(key), key, "left_anti"), rows=count("*")
        )
        if metrics != previous_metrics:
            previous_metrics = metrics
            pending_columns = [name for name in parent_columns if name != parent_column]
    return df.select(key)
