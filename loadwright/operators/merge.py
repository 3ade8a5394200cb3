"""Merge source rows into stored rows without overwriting existing values with nulls.

Arrays, maps and structs are replaced whole, not deep-merged. Keys containing a null never match.
All other keys must be unique in the source; see `relations.filter_unique_key_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from loadwright.definitions import Table
from loadwright.errors import BindingError
from loadwright.functions.predicates import any_of, differs, has_null
from loadwright.operators.binding import align, bind_names, names_except
from loadwright.operators.relations import distinct_keys, lookup, union_all
from loadwright.operators.sizing import prefilter_stored_rows, is_lopsided

CHANGED = "_changed"


def update_rows(
    stored: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    protect: Sequence[str] = (),
    unprotected_if: Column | None = None,
) -> DataFrame:
    """Return all stored rows, updated with matching non-null source values, plus a `CHANGED` flag.

    The source must use the stored column names and types. Protected columns and columns missing
    from the source are left unchanged, even if null. The exception is a source row that satisfies
    `unprotected_if`: it writes its protected values, including nulls, as an insert would.
    """
    update_columns = [
        name for name in names_except(source.columns, on) if name in stored.columns
    ]
    is_unprotected = lit(False) if unprotected_if is None else unprotected_if
    if unprotected_if is None:
        update_columns = names_except(update_columns, protect)
    merge_exprs = _build_merge_expressions(update_columns, protect, col("_unprotected"))
    is_changed = any_of(
        differs(value, col(name), stored.schema[name].dataType)
        for name, value in merge_exprs.items()
    )
    updates = source.select(
        *on, *_alias_as_new(update_columns), is_unprotected.alias("_unprotected")
    )
    return (
        lookup(stored, updates, on)
        .withColumns({**merge_exprs, CHANGED: is_changed})
        .select(*stored.columns, CHANGED)
    )


def merge_rows(
    stored: DataFrame, source: DataFrame, on: Sequence[str], protect: Sequence[str] = ()
) -> DataFrame:
    """Return the result of an upsert: update matched rows and insert unmatched source rows."""
    table = Table.from_schema("stored", stored.schema)
    source_columns = list(bind_names(source, table))
    on = resolve_conflict_columns(table, source_columns, on)
    aligned = align(source, table)

    if is_lopsided(stored, source):
        # A full outer join would shuffle the stored table no matter how small the source is.
        updated = update_rows(stored, aligned.select(source_columns), on, protect).drop(
            CHANGED
        )
        stored_keys = distinct_keys(prefilter_stored_rows(stored, aligned, on), on)
        return updated.unionByName(lookup(aligned, stored_keys, on, "left_anti"))

    # Rows with null keys bypass the join, where they would land in one partition and cause skew.
    has_null_key = has_null(on)
    value_columns = names_except(source_columns, on)
    joined = (
        stored.filter(~has_null_key)
        .withColumn("_stored", lit(True))
        .join(
            aligned.filter(~has_null_key).select(*on, *_alias_as_new(value_columns)),
            on,
            "full",
        )
    )
    merged = joined.withColumns(
        _build_merge_expressions(value_columns, protect, isnull("_stored"))
    )
    return union_all(
        [
            merged.select(stored.columns),
            stored.filter(has_null_key),
            aligned.filter(has_null_key),
        ]
    )


def resolve_conflict_columns(
    table: Table, source_columns: Sequence[str], on: Sequence[str]
) -> list[str]:
    """Resolve the merge keys to the table's column names. All must be present in the source."""
    columns = [table[name].name for name in on]
    if not columns:
        raise BindingError("an upsert needs at least one column to match on")
    if missing := [name for name in columns if name not in source_columns]:
        raise BindingError(f"the source lacks the columns to match on: {missing}")
    return columns


def _alias_as_new(columns: Sequence[str]) -> list[Column]:
    return [col(name).alias(f"_new_{name}") for name in columns]


def _build_merge_expressions(
    columns: Sequence[str], protect: Sequence[str], is_unprotected: Column
) -> dict[str, Column]:
    writable_columns = names_except(columns, protect)
    return {
        name: (
            coalesce(f"_new_{name}", name)
            if name in writable_columns
            else when(is_unprotected, col(f"_new_{name}")).otherwise(col(name))
        )
        for name in columns
    }
