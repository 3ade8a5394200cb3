"""Table constraints, implemented as checks on the rows of a `SourceValidator`.

Each rule is evaluated independently against the whole source, so a rejected row lists all its
rejection reasons, and all rows that share a duplicate key are rejected:

    null_required       a required column is null
    null_sequence       a message or a patch has no sequence number
    repeated_<key>      another source row has this unique key, or a non-identical one has this
                        sequence number
    stored_<key>        the unique key already exists in the table
    referenced_<key>    an update would change a surrogate key that child rows reference
    misfit_<column>     the value does not fit the column's type or length
    unknown_<column>    the foreign key has no matching parent
    failed_batch        the row is valid, but another row in its batch is not

Keys are counted with an aggregation and joined back rather than with a window function, so a hot
key does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from loadwright.functions.predicates import any_of, has_null
from loadwright.operators.binding import names_except
from loadwright.operators.chains import get_keys_with_valid_parents
from loadwright.operators.key_filter import likely_rows
from loadwright.operators.merge import resolve_conflict_columns
from loadwright.operators.patches import identity_if_null_key
from loadwright.operators.screening import SourceValidator
from loadwright.operators.sizing import (
    prefilter_stored_rows,
    is_lopsided,
    stage_for_join,
)
from loadwright.operators.skew import HotKeyProvider, hottest
from loadwright.sources.parquet import build_partition_column

FAILED_BATCH = "failed_batch"
NULL_SEQUENCE = "null_sequence"

# An aggregate function and the expression over stored rows that it is applied to.
KeyAggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class KeyConflicts:
    """Conflicting key values (`contested`) and the statistics for each source row's key (`found`)."""

    contested: DataFrame
    found: Column

    @property
    def repeats(self) -> Column:
        return (self.found["_sent"] > 1).eqNullSafe(True)

    @property
    def is_stored(self) -> Column:
        return (self.found["_stored"] > 0).eqNullSafe(True)


@dataclass(frozen=True)
class UpsertMatch:
    """Describes how an upsert matches source rows to stored rows.

    Rows match on the unique key `on`, whose conflicts are in `holders`, and may change the `updated`
    columns. Rows with a `sequence` column are patches, and multiple patches may share a key.
    """

    on: Sequence[str] = ()
    updated: Sequence[str] = ()
    holders: KeyConflicts | None = None
    sequence: str | None = None

    @property
    def held(self) -> Column:
        """The matched row's stored values for other unique keys that include an updated column."""
        return self.holders.found["_held"]


NO_MATCH = UpsertMatch()


@dataclass(frozen=True)
class Compaction:
    """The staged `log` that a source was compacted from, and the retained `identity` column."""

    log: DataFrame
    identity: str


def match_rows(
    validator: SourceValidator,
    stored_df: DataFrame,
    on: Sequence[str],
    protected_columns: Sequence[str],
    sequence: str | None = None,
    compaction: Compaction | None = None,
) -> UpsertMatch:
    """Mark rows whose unique key `on` already exists as updates. Call this before checking keys.

    The same pass collects everything else needed from the matched rows, avoiding a second lookup.
    """
    table = validator.table
    on = resolve_conflict_columns(table, validator.supplied, on)
    table.check_unique_key(on)
    updated_columns = names_except(validator.supplied, [*on, *protected_columns])

    partition = build_partition_column(table.partition_by or "0")
    location_aggs = {
        "first_partition": (F.min, partition),
        "last_partition": (F.max, partition),
    }
    if table.key:
        location_aggs["key"] = F.min, col(table.key)
    aggs = {f"_{name}": agg for name, agg in location_aggs.items()}
    if affected_columns := {
        c
        for k in table.unique_keys.values()
        if set(k) & set(updated_columns)
        for c in k
    }:
        aggs["_held"] = F.min, struct(*sorted(affected_columns))

    if compaction:
        conflicts = _find_stored_key_conflicts(
            validator, on, stored_df, aggs, compaction
        )
    else:
        conflicts = _find_key_conflicts(
            validator, _get_insert_values(validator, on), stored_df, aggs
        )
    if affected_columns:
        validator.settle(conflicts.contested)
    validator.is_matched = conflicts.is_stored
    validator.stored = struct(
        *(conflicts.found[f"_{name}"].alias(name) for name in location_aggs)
    )
    return UpsertMatch(on, updated_columns, conflicts, sequence)


def check_required(validator: SourceValidator, match: UpsertMatch = NO_MATCH) -> None:
    """Reject nulls in required columns. An upsert missing such a column can update but not insert."""
    required_columns = (
        validator.sent[c] for c in validator.table.required if c in validator.sent
    )
    validator.refuse("null_required", has_null(required_columns))
    if match.on and validator.lacking:
        validator.refuse("null_required", ~validator.is_matched)


def check_unique(
    validator: SourceValidator,
    stored_df: DataFrame | None = None,
    match: UpsertMatch = NO_MATCH,
) -> None:
    """Reject rows that would write a unique key found in another source row or in `stored_df`."""
    table = validator.table
    for name, columns in table.unique_keys.items():
        if set(columns) == set(match.on):
            if not match.sequence:
                validator.refuse(f"repeated_{name}", match.holders.repeats)
            continue
        if set(columns) & set(match.updated):
            key = _get_upsert_values(validator, columns, match)
            writes_key = any_of(
                ~value.eqNullSafe(match.held[c]) for c, value in key.items()
            )
            validator.refuse(
                f"repeated_{name}", writes_key & (match.holders.found["_stored"] > 1)
            )
        elif all(c in validator.values or table[c].has_default for c in columns):
            key, writes_key = (
                _get_insert_values(validator, columns),
                ~validator.is_matched,
            )
        else:
            # The key will be generated, or contains a null in every new row.
            continue
        conflicts = _find_key_conflicts(validator, key, stored_df)
        is_duplicate = conflicts.repeats
        if match.sequence:
            is_duplicate = _conflicts_with_earlier_patch(
                validator, key, writes_key, match
            )
        validator.refuse(f"repeated_{name}", writes_key & is_duplicate)
        validator.refuse(f"stored_{name}", writes_key & conflicts.is_stored)


def check_no_duplicates(
    validator: SourceValidator,
    name: str,
    key: Mapping[str, Column],
    among: DataFrame | None = None,
) -> None:
    """Reject source rows that are duplicates on a key the table does not declare.

    If all duplicates are known to be in a subset of the source, pass it as `among` to count only it.
    """
    validator.refuse(
        f"repeated_{name}",
        _find_key_conflicts(validator, key, None, among=among).repeats,
    )


def check_key_changes(
    validator: SourceValidator, match: UpsertMatch, referenced_keys: DataFrame
) -> None:
    """Reject updates that would change a surrogate key referenced by child rows."""
    key = validator.table.key
    replaced_key = when(validator.values[key] != match.held[key], match.held[key])
    get_hot_keys = partial(
        hottest, match.holders.contested, [col("_held")[key]], "_sent"
    )
    validator.refuse(
        f"referenced_{key}",
        _is_in_keys(validator, replaced_key, referenced_keys, get_hot_keys),
    )


def check_types(validator: SourceValidator) -> None:
    for column, is_invalid in validator.misfits.items():
        validator.refuse(f"misfit_{column}", is_invalid)


def check_reference(
    validator: SourceValidator, column: str, parent_keys: DataFrame
) -> None:
    """Reject rows whose foreign key is not in `parent_keys`, which must have no duplicates."""
    value = validator.values[column]
    has_parent = value.isNotNull()
    if column not in validator.resolved:
        has_parent = _is_in_keys(
            validator, value, parent_keys, validator.hot_parents(column)
        )
    validator.refuse(
        f"unknown_{column}", isnotnull(validator.sent[column]) & ~has_parent
    )


def check_self_references(
    validator: SourceValidator,
    columns: Sequence[str],
    incoming_key: Column,
    stored_keys: DataFrame,
) -> None:
    """Check that self-references point to a stored key or an accepted row's `incoming_key`.

    Run this last, because whether a row is accepted depends on all other checks.
    """
    valid_df = validator.rows.filter(~validator.is_refused & incoming_key.isNotNull())
    edges = valid_df.select(incoming_key, *(validator.values[c] for c in columns)).toDF(
        "_key", *columns
    )
    parent_keys = stored_keys.union(
        get_keys_with_valid_parents(edges, "_key", columns, stored_keys)
    )
    for column in columns:
        check_reference(validator, column, parent_keys)


def reject_failed_batches(validator: SourceValidator, batch: str) -> None:
    """Reject a whole batch if any of its rows has been rejected so far. Null counts as a batch."""
    is_rejected = validator.is_refused
    on = {"_batch": col(batch)}
    batch_stats = validator.rows.groupBy(col(batch).alias("_batch")).agg(
        count("*").alias("_rows"), bool_or(is_rejected).alias("_failed")
    )
    batch_stats = stage_for_join(validator.rows, batch_stats)
    get_hot_keys = partial(hottest, batch_stats, on, "_rows")
    has_failed = validator.fetch(
        batch_stats.filter("_failed"), on, get_hot_keys, null_safe=True
    )
    validator.refuse(FAILED_BATCH, has_failed & ~is_rejected)
    validator.is_strict = True


def _is_in_keys(
    validator: SourceValidator,
    value: Column,
    keys: DataFrame,
    get_hot_keys: HotKeyProvider,
) -> Column:
    on = {"key": value}
    candidate_keys = prefilter_stored_rows(
        keys.toDF("key"), validator.select(on), ["key"]
    )
    return validator.fetch(candidate_keys, on, get_hot_keys).isNotNull()


def _find_key_conflicts(
    validator: SourceValidator,
    key: Mapping[str, Column],
    stored_df: DataFrame | None,
    aggs: Mapping[str, KeyAggregate] | None = None,
    among: DataFrame | None = None,
) -> KeyConflicts:
    """Count source and stored rows for each source key, and compute `aggs` over the stored rows.

    Only conflicting keys are joined back, so they can be broadcast when the source is mostly valid.
    Otherwise, their counts identify the hot keys.
    """
    key_columns, source_keys, aggs = list(key), validator.select(key), aggs or {}
    all_keys = (
        source_keys if among is None else among.withColumns(key).select(key_columns)
    )
    all_keys = all_keys.filter(~has_null(key_columns)).withColumn("_sent", lit(True))
    if stored_df is not None:
        stored_keys = stored_df.select(
            *key_columns, *(value.alias(name) for name, (_, value) in aggs.items())
        )
        stored_keys = prefilter_stored_rows(
            stored_keys, source_keys, key_columns
        ).withColumn("_sent", lit(False))
        all_keys = all_keys.unionByName(stored_keys, allowMissingColumns=True)
    key_counts = all_keys.groupBy(*key_columns).agg(
        count_if("_sent").alias("_sent"),
        count_if(~col("_sent")).alias("_stored"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggs.items()),
    )
    conflicting_keys = stage_for_join(
        source_keys, key_counts.filter("_sent > 0 AND _sent + _stored > 1")
    )
    get_hot_keys = partial(hottest, conflicting_keys, key_columns, "_sent")
    key_stats = validator.fetch(
        conflicting_keys, key, get_hot_keys, struct("_sent", "_stored", *aggs)
    )
    return KeyConflicts(conflicting_keys, key_stats)


def _find_stored_key_conflicts(
    validator: SourceValidator,
    on: Sequence[str],
    stored_df: DataFrame,
    aggs: Mapping[str, KeyAggregate],
    compaction: Compaction,
) -> KeyConflicts:
    """Find key conflicts for compacted patches, which are already unique and partitioned by key.

    The join reuses that partitioning, so only the candidate stored keys are shuffled.
    """
    source_keys = compaction.log.select(*on)
    stored_keys = stored_df.select(
        *on, *(value.alias(name) for name, (_, value) in aggs.items())
    )
    stored_keys = (
        prefilter_stored_rows(stored_keys, source_keys, on)
        if is_lopsided(stored_keys, source_keys)
        else likely_rows(stored_keys, source_keys)
    )
    key_counts = (
        stored_keys.filter(~has_null(on))
        .groupBy(*on, identity_if_null_key(on, lit(None)).alias(compaction.identity))
        .agg(
            lit(1).alias("_sent"),
            count("*").alias("_stored"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggs.items()),
        )
    )
    join_keys = [*on, compaction.identity]
    stats_df = key_counts.select(
        *join_keys, struct("_sent", "_stored", *aggs).alias("_holders")
    )
    validator.rows = validator.rows.join(stats_df.hint("merge"), join_keys, "left")
    return KeyConflicts(key_counts, col("_holders"))


def _conflicts_with_earlier_patch(
    validator: SourceValidator,
    key: Mapping[str, Column],
    writes_key: Column,
    match: UpsertMatch,
) -> Column:
    """Return whether an earlier patch, not rejected so far, assigns the key to a different row."""
    sequence = col(match.sequence)
    match_key = _get_insert_values(validator, match.on).values()
    id_parts = [*match_key, when(has_null(match_key), sequence)]
    row_id = struct(
        *(part.alias(f"part_{index}") for index, part in enumerate(id_parts))
    )
    first_patch = F.min(struct(sequence, row_id.alias("_row")))
    key_owners = (
        validator.rows.filter(
            writes_key & ~validator.is_refused & ~has_null(key.values())
        )
        .groupBy(*(value.alias(name) for name, value in key.items()))
        .agg(first_patch.alias("_first"), count("*").alias("_sent"))
    )
    key_owners = stage_for_join(validator.rows, key_owners)
    get_hot_keys = partial(hottest, key_owners, key, "_sent")
    return validator.fetch(key_owners, key, get_hot_keys, col("_first._row")) != row_id


def _get_insert_values(
    validator: SourceValidator, columns: Sequence[str]
) -> dict[str, Column]:
    return {column: validator.inserted(column) for column in columns}


def _get_upsert_values(
    validator: SourceValidator, columns: Sequence[str], match: UpsertMatch
) -> dict[str, Column]:
    upsert_values = {}
    for column, insert_value in _get_insert_values(validator, columns).items():
        stored_value = match.held[column]
        merged_value = (
            coalesce(insert_value, stored_value)
            if column in match.updated
            else stored_value
        )
        upsert_values[column] = when(match.held.isNull(), insert_value).otherwise(
            merged_value
        )
    return upsert_values
