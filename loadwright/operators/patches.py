"""Operators for logs of partial updates (patches), in which null means "unchanged".

Patches are applied in the order of their `sequence` column. Rows with the same key and sequence
number are duplicates and are applied once. Every patch must have a sequence number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    raise_error,
    when,
)

from loadwright.functions.predicates import has_null
from loadwright.operators.binding import names_except
from loadwright.operators.numbering import with_previous_value
from loadwright.operators.relations import distinct_keys, lookup, union_all


def compact(
    patches: DataFrame,
    on: Sequence[str],
    sequence: str,
    protect: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
    identity: str | None = None,
) -> DataFrame:
    """Compact patches into one row per key, whose upsert is equivalent to applying them in order.

    Each column takes its latest non-null value. Protected columns are insert-only, so they take
    the value from the first patch, even if null. Patches with a null in the key remain separate
    rows, distinguished by the `identity` column if given and by sequence number otherwise. `extra`
    adds per-key aggregates. Partial aggregation runs before the shuffle, so hot keys do not cause
    skew.

    `identity` must be an integer column. It is retained as computed by `identity_if_null_key`, so
    a subsequent join on the key and that column needs no additional shuffle.
    """
    columns = names_except(patches.columns, [*on, sequence, identity or sequence])
    writable_columns = names_except(columns, protect)
    agg_exprs = [
        (
            max_by(name, sequence_if_not_null(name, sequence))
            if name in writable_columns
            else min_by(name, sequence)
        ).alias(name)
        for name in columns
    ]
    validated_sequence = coalesce(sequence, raise_error(f"a patch has no {sequence}"))
    null_key_sequence = when(has_null(on), col(sequence)).alias("_alone")
    return (
        patches.withColumn(sequence, validated_sequence)
        .groupBy(
            *on,
            (
                identity_if_null_key(on, col(identity)).alias(identity)
                if identity
                else null_key_sequence
            ),
        )
        .agg(*agg_exprs, *(expr.alias(name) for name, expr in (extra or {}).items()))
        .drop("_alone")
    )


def identity_if_null_key(on: Sequence[str], identity: Column) -> Column:
    """Return the row's identity if any key column is null, otherwise 0."""
    return when(has_null(on), identity).otherwise(0).cast("bigint")


def sequence_if_not_null(column: str, sequence: str) -> Column:
    """Return the patch's sequence number if `column` is not null, otherwise null."""
    return when(isnotnull(column), col(sequence))


def build_change_log(
    stored: DataFrame,
    patches: DataFrame,
    on: Sequence[str],
    sequence: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per patch and changed column, with the old and new values as strings.

    The initial values for a key come from `stored`, or are null if the key is new.
    """

    def unpivot_values(df: DataFrame, *id_columns: Column | str) -> DataFrame:
        string_columns = (col(name).cast("string").alias(name) for name in columns)
        projected = df.select(*on, *id_columns, *string_columns)
        return projected.unpivot(
            names_except(projected.columns, columns),
            list(columns),
            "column_name",
            "new_value",
        ).filter(isnotnull("new_value"))

    baseline = lookup(stored, distinct_keys(patches, on), on, "left_semi")
    history = union_all(
        [
            unpivot_values(
                patches.filter(~has_null(on)), lit(True).alias("_is_patch"), sequence
            ),
            unpivot_values(baseline, lit(False).alias("_is_patch")),
        ]
    )
    # Duplicate patches sort together with the same value, so repeats are filtered out as unchanged.
    return (
        with_previous_value(
            history,
            [*on, "column_name"],
            ["_is_patch", sequence],
            "new_value",
            "old_value",
        )
        .filter(col("_is_patch") & ~col("old_value").eqNullSafe(col("new_value")))
        .select(sequence, "column_name", *on, "old_value", "new_value")
    )
