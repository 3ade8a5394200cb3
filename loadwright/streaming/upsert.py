"""Streaming upsert of patches that may be late, out of order or duplicated.

The table always matches the result of applying all patches received so far in sequence order.
To guarantee this, a state table tracks, per key, which patch last set each column, which patch was
first, and whether this stream inserted the row. A late patch only updates columns that no later
patch has set. If it precedes the patch that inserted its row, it also sets the protected columns,
because it would have been the insert had the patches arrived in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.predicates import has_null
from loadwright.operators.binding import as_names, names_except
from loadwright.operators.patches import sequence_if_not_null
from loadwright.operators.relations import union_all
from loadwright.operators.sizing import stage_for_join
from loadwright.plans.intake import (
    BY_NAME,
    Binding,
    ValidatedSource,
    insert_new_rows,
    update_stored_rows,
)
from loadwright.plans.upsert import FIRST_PATCH, SEQUENCE, validate_patches
from loadwright.sources.target import TargetSchema
from loadwright.streaming.copies import filter_unseen_rows
from loadwright.streaming.ledger import Ledger
from loadwright.streaming.runner import StreamOptions, start_load

_INSERTED = "_inserted"


def upsert_stream(
    target: TargetSchema,
    table: str,
    patches: DataFrame,
    on: str | Sequence[str],
    sequence: str,
    options: StreamOptions,
    protect: str | Sequence[str] = (),
    *,
    binding: Binding = BY_NAME,
) -> StreamingQuery:
    """Streaming version of `upsert_patches`. A row's key never changes once assigned."""
    protect = as_names(protect)

    def upsert_batch(batch_df: DataFrame) -> None:
        unseen_df, duplicates = filter_unseen_rows(
            target, options.name, batch_df, sequence
        )
        batch_binding = replace(binding, repeated=duplicates)
        validated = validate_patches(
            target, table, unseen_df, on, sequence, protect, batch_binding
        )
        writable_columns = validated.intake.writable(validated.on, protect)
        sequence_aggs = {
            _sequence_column_name(name): F.max(sequence_if_not_null(name, SEQUENCE))
            for name in writable_columns
        }
        source = validated.match(target, **sequence_aggs)

        state_aggs = {
            FIRST_PATCH: F.min,
            **dict.fromkeys(sequence_aggs, F.max),
            _INSERTED: bool_or,
        }
        ledger = Ledger(
            target, f"{table}.patched.{options.name}", validated.on, state_aggs
        )
        entries_df = union_all(
            subset.rows.withColumn(_INSERTED, lit(subset is source.new))
            for subset in (source.new, source.matched)
        )
        previous_entries, _ = ledger.add(entries_df.filter(~has_null(validated.on)))
        if source.matched.count:
            updates_df = _mask_superseded_values(
                source,
                ledger.fold(previous_entries, source.matched.rows),
                validated.on,
                writable_columns,
            )
            updates_df = stage_for_join(target.read(table), updates_df)
            update_stored_rows(
                target,
                source,
                updates_df,
                validated.on,
                protect,
                col("_precedes_insert"),
            )
        insert_new_rows(target, source)

    return start_load(target, patches, upsert_batch, options)


def _mask_superseded_values(
    source: ValidatedSource,
    history_df: DataFrame,
    on: Sequence[str],
    writable_columns: Sequence[str],
) -> DataFrame:
    """Return the matched rows, nulling out values already superseded by a later patch."""
    state_df = history_df.select(
        *on, struct(*names_except(history_df.columns, on)).alias("_before")
    )
    previous_state = col("_before")
    masked_columns = {
        name: when(
            previous_state[_sequence_column_name(name)]
            > col(_sequence_column_name(name)),
            None,
        ).otherwise(col(name))
        for name in writable_columns
    }
    precedes_insert = previous_state[_INSERTED] & (
        col(FIRST_PATCH) < previous_state[FIRST_PATCH]
    )
    # Protected unique columns keep their inserted values, as other rows may already reference them.
    unique_columns = set().union(*source.table.unique_keys.values())
    columns = names_except(
        source.supplied, unique_columns.difference(on, writable_columns)
    )
    return (
        source.matched.rows.join(state_df, list(on), "left")
        .withColumns(masked_columns)
        .select(*columns, precedes_insert.alias("_precedes_insert"))
    )


def _sequence_column_name(column: str) -> str:
    return f"_set_by_{column}"
