"""Read-only comparisons between source and stored rows.

Both sides must use the same column names. Source rows with a null in any key column are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadwright.functions.predicates import all_labels, differs, first_label
from loadwright.operators.binding import names_except
from loadwright.operators.relations import (
    deduplicate_with_counts,
    distinct_keys,
    lookup,
    filter_unique_key_rows,
)

_UPSERT_EFFECTS = ("same", "kept", "blocked", "filled", "overwritten")


def compare_rows(
    stored: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    ignore_source_nulls: bool = False,
) -> DataFrame:
    """Compare both sides and return one row per key in either. Keys must be unique in `stored`.

    `outcome` is the first match among 'repeated' (duplicate source key), 'only_source',
    'only_target', 'differs' and 'same'. `differing_columns` lists the mismatched columns. The
    `stored` and `source` structs hold each side's values, and are null unless that side has
    exactly one row for the key.
    """
    values = struct(*columns)
    deduplicated = deduplicate_with_counts(
        source.select(*on, *columns), on, "_rows"
    ).select(*on, "_rows", when(col("_rows") == 1, values).alias("source"))
    joined = stored.select(*on, values.alias("stored")).join(
        deduplicated, list(on), "full"
    )

    differences = {}
    for name in columns:
        new = col("source")[name]
        old = col("stored")[name]
        is_different = differs(new, old, stored.schema[name].dataType)
        differences[name] = (
            is_different & new.isNotNull() if ignore_source_nulls else is_different
        )
    outcomes = {
        "repeated": col("_rows") > 1,
        "only_source": isnull("stored"),
        "only_target": isnull("source"),
        "differs": col("differing_columns") != "",
    }
    is_matched = isnotnull("stored") & isnotnull("source")
    return (
        joined.withColumn(
            "differing_columns", when(is_matched, all_labels(differences)).otherwise("")
        )
        .withColumn("outcome", first_label(outcomes, "same"))
        .select(*on, "outcome", "differing_columns", "stored", "source")
    )


def rename_outcome(label_mapping: Mapping[str, str]) -> Column:
    """Map the `outcome` values from `compare_rows` to report-specific labels."""
    renamed = (when(col("outcome") == old, new) for old, new in label_mapping.items())
    return coalesce(*renamed, "outcome").alias("outcome")


def reconcile(
    stored: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys on which the two sides differ, with the outcome and mismatched columns."""
    return (
        compare_rows(stored, source, on, columns)
        .filter("outcome != 'same'")
        .select(*on, "outcome", "differing_columns")
    )


def preview_upsert(
    stored: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Dry-run an upsert of `columns`, returning the outcome and changed columns for each key."""
    outcome = rename_outcome(
        {
            "repeated": "conflict",
            "only_source": "insert",
            "only_target": "untouched",
            "differs": "update",
            "same": "unchanged",
        }
    )
    return compare_rows(stored, source, on, columns, ignore_source_nulls=True).select(
        *on, outcome, col("differing_columns").alias("changed_columns")
    )


def flag_missing_from_source(
    stored: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `is_lost` to flag stored rows that a reload would drop, as the source lacks their key."""
    source_keys = distinct_keys(source, on).withColumn("is_lost", lit(False))
    return lookup(stored, source_keys, on).fillna(True, "is_lost")


def count_column_effects(
    stored: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    protect: Sequence[str] = (),
) -> DataFrame:
    """Count matched rows by the effect an upsert would have on each column.

    The effects are `same` (values are equal), `kept` (source is null), `blocked` (column is
    protected), `filled` (stored value is null) and `overwritten`. Source rows with duplicate keys
    are excluded.
    """
    updates = filter_unique_key_rows(source.select(*on, *columns), on).select(
        *on, struct(*columns).alias("_new")
    )
    writable_columns = names_except(columns, protect)
    effects = {}
    for name in columns:
        new, old = col("_new")[name], col(name)
        conditions = (
            ~differs(new, old, stored.schema[name].dataType),
            new.isNull(),
            lit(name not in writable_columns),
            old.isNull(),
        )
        effects[name] = first_label(
            dict(zip(_UPSERT_EFFECTS, conditions)), _UPSERT_EFFECTS[-1]
        )
    counts = (
        struct(
            lit(name).alias("column_name"),
            *(
                count_if(col(name) == effect).alias(f"{effect}_rows")
                for effect in _UPSERT_EFFECTS
            ),
        )
        for name in columns
    )
    return (
        lookup(stored, updates, on, "inner")
        .withColumns(effects)
        .agg(array(*counts).alias("columns"))
        .select(inline("columns"))
    )
