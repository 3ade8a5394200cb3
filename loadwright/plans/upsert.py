"""Upsert a source into a table. Nulls never overwrite existing values, and no rows are deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    split,
    when,
)

from loadwright.definitions import Table
from loadwright.functions.predicates import any_of, has_null
from loadwright.operators.binding import as_names, names_except
from loadwright.operators.merge import resolve_conflict_columns
from loadwright.operators.patches import compact
from loadwright.operators.relations import union_all
from loadwright.operators.rules import (
    FAILED_BATCH,
    NULL_SEQUENCE,
    Compaction,
    check_key_changes,
    check_no_duplicates,
    check_required,
    check_unique,
    reject_failed_batches,
    match_rows,
)
from loadwright.operators.screening import REASONS, SourceValidator
from loadwright.operators.skew import flag_membership, skew_aware_lookup
from loadwright.plans.intake import (
    BY_NAME,
    Binding,
    ValidatedSource,
    LoadResult,
    insert_new_rows,
    check_against_stored,
    check_against_stored_and_new,
    loading,
    validate_and_quarantine,
    create_validator,
    update_stored_rows,
)
from loadwright.plans.quarantine import quarantine_rows, flatten_rejections
from loadwright.sources.scratch import stage
from loadwright.sources.target import TargetSchema

SEQUENCE = "_sequence"
FIRST_PATCH = "_first_patch"
# The patch ID, and a copy set only if the key contains a null, as such patches are never merged.
_PATCH, _ALONE = "_patch", "_alone_patch"
# Whether a patch sets a column of another unique key, and the patch's original source row.
_CLAIMS, _SENT = "_claims", "_as_sent"


@dataclass(frozen=True)
class ValidPatches:
    """Patches that passed validation individually, with their sequence numbers in `SEQUENCE`."""

    intake: ValidatedSource
    on: Sequence[str]
    protect: Sequence[str]

    def match(
        self, target: TargetSchema, key_order: Sequence[str] = (), **aggregates: Column
    ) -> ValidatedSource:
        """Compact the patches to one row per key, and split the result into new and matched rows.

        Each row includes its lowest sequence number as `FIRST_PATCH`, plus any `aggregates` over
        its patches. Patches that each set part of a unique key can also violate it in combination.
        These are quarantined with their original values, and the rest are compacted again.
        """
        table = self.intake.table
        supplied = self.intake.supplied
        strict = self.intake.is_strict
        sets_unique_column = any_of(
            map(
                isnotnull,
                set(_get_other_unique_key_columns(table, self.on)) & set(supplied),
            )
        )
        marker_columns = {
            _ALONE: when(has_null(self.on), col(_PATCH)),
            _CLAIMS: sets_unique_column,
        }
        aggregates = {
            FIRST_PATCH: F.min(SEQUENCE),
            **{k: F.max(v) for k, v in marker_columns.items()},
            **aggregates,
        }
        patches = union_all(
            part.rows for part in (self.intake.new, self.intake.matched)
        )
        rejected_parts = list(self.intake.refusals)
        while True:
            patch_log = patches.select(*supplied, SEQUENCE, _PATCH)
            compacted_df = compact(
                patch_log, self.on, SEQUENCE, self.protect, aggregates, _PATCH
            )
            validator = SourceValidator(
                compacted_df, table, unstored=[*aggregates, _PATCH]
            )
            compaction = Compaction(patch_log, _PATCH)
            check_keys(target, validator, self.on, self.protect, compaction=compaction)
            validated = validate_and_quarantine(
                target, validator, *aggregates, key_order=key_order, keeps_refused=False
            )
            if not validated.refusals[0].count:
                return replace(validated, refusals=rejected_parts, is_strict=strict)
            flagged_df = self._blame(
                patches.withColumns(marker_columns),
                flatten_rejections(validated.refusals[0].rows),
            )
            rejected_df = flagged_df.filter(isnotnull(REASONS)).select(
                f"{_SENT}.*", REASONS
            )
            rejected_parts.append(
                quarantine_rows(target, table.name, rejected_df, strict)
            )
            patches = flagged_df.filter(isnull(REASONS)).drop(REASONS)

    def _blame(self, patches: DataFrame, rejected_df: DataFrame) -> DataFrame:
        """Copy a rejected row's reasons to its patches that set a unique column, or to all if none do."""
        join_keys = {name: col(name) for name in (*self.on, _ALONE, _CLAIMS)}
        reasons_df = rejected_df.select(*join_keys, REASONS)
        flagged_df = stage(
            skew_aware_lookup(patches, reasons_df, join_keys, null_safe=True)
        )
        failed_sequences = (
            flagged_df.filter(isnotnull(REASONS)).select(SEQUENCE).distinct()
        )
        flagged_df = flag_membership(
            flagged_df, col(SEQUENCE), failed_sequences, "_failed"
        )
        reasons = coalesce(REASONS, when(col("_failed"), FAILED_BATCH))
        return stage(flagged_df.withColumn(REASONS, reasons).drop("_failed"))


def upsert(
    target: TargetSchema,
    table: str,
    source: DataFrame,
    on: str | Sequence[str],
    protect: str | Sequence[str] = (),
    *,
    binding: Binding = BY_NAME,
) -> LoadResult:
    """Update the rows that match on the unique key `on`, and insert the others.

    Matched rows take each non-null source value. Columns in `protect` are only written on insert.
    A key containing a null never matches. Rows that violate a table constraint are quarantined.
    """
    protect = as_names(protect)
    with loading(target):
        validator = create_validator(target, table, source, binding)
        on = check_keys(target, validator, as_names(on), protect)
        check_against_stored_and_new(target, validator)
        passthrough_columns = binding.carried(validator.table)
        validated = validate_and_quarantine(
            target, validator, *passthrough_columns, key_order=binding.key_order
        )
        return _apply_upsert(target, validated, on, protect)


def upsert_patches(
    target: TargetSchema,
    table: str,
    patches: DataFrame,
    on: str | Sequence[str],
    sequence: str,
    protect: str | Sequence[str] = (),
    *,
    binding: Binding = BY_NAME,
    strict_batches: bool = False,
) -> LoadResult:
    """Upsert a log of patches as if they were applied one at a time in `sequence` order.

    Identical rows are deduplicated, and differing rows with the same sequence number are rejected.
    With `strict_batches` they form a batch instead, which fails entirely if a row violates a
    constraint or two rows share a key. Rows with a null sequence number are always rejected.

    The log is compacted to one row per key, so the table is written once however long the log is.
    Before compaction, each patch is checked against the other unique keys. A value conflicts if it
    existed when the load began, or an earlier patch assigns it to another row. New rows get
    surrogate keys in the order of their first patches. `inserted` and `matched` count keys.
    """
    with loading(target):
        valid_patches = validate_patches(
            target, table, patches, on, sequence, protect, binding, strict_batches
        )
        validated = valid_patches.match(
            target, key_order=[FIRST_PATCH, *valid_patches.on]
        )
        return _apply_upsert(target, validated, valid_patches.on, valid_patches.protect)


def failed_batches(rejected_df: DataFrame, batch: str) -> DataFrame:
    """Count the invalid rows from strict loads by failed batch and rejection reason."""
    return (
        rejected_df.select(batch, explode(split(REASONS, ",")).alias("reason"))
        .filter(col("reason") != FAILED_BATCH)
        .groupBy(batch, "reason")
        .agg(count("*").alias("bad_rows"))
    )


def validate_patches(
    target: TargetSchema,
    table: str,
    patches: DataFrame,
    on: str | Sequence[str],
    sequence: str,
    protect: str | Sequence[str],
    binding: Binding,
    strict_batches: bool = False,
) -> ValidPatches:
    """Validate each patch or batch before compaction, and quarantine those that fail."""
    protect = as_names(protect)
    binding = replace(binding, sequence=None if strict_batches else sequence)
    validator = create_validator(target, table, patches, binding, settles=False)
    on = resolve_conflict_columns(validator.table, validator.supplied, as_names(on))
    unique_fields = map(
        validator.table.__getitem__, _get_other_unique_key_columns(validator.table, on)
    )
    sets_unique_column = any(
        f.name in validator.values or f.has_default for f in unique_fields
    )
    if validator.lacking or sets_unique_column or strict_batches:
        validator.settle()
    validator.refuse(NULL_SEQUENCE, isnull(sequence))
    check_required(validator)
    check_against_stored(target, validator)
    passthrough_columns = [
        col(sequence).alias(SEQUENCE),
        monotonically_increasing_id().alias(_PATCH),
    ]

    if validator.lacking or sets_unique_column:
        check_keys(target, validator, on, protect, sequence)
        passthrough_columns.append(validator.as_sent().alias(_SENT))
    if strict_batches:
        key_columns = {name: validator.values[name] for name in on}
        check_no_duplicates(
            validator, "_".join(on), {SEQUENCE: col(sequence), **key_columns}
        )
        reject_failed_batches(validator, sequence)
    return ValidPatches(
        validate_and_quarantine(
            target, validator, *passthrough_columns, keeps_new=False
        ),
        on,
        protect,
    )


def check_keys(
    target: TargetSchema,
    validator: SourceValidator,
    on: Sequence[str],
    protect: Sequence[str],
    sequence: str | None = None,
    compaction: Compaction | None = None,
) -> list[str]:
    """Match rows to the table, check the constraints that depend on the match, and return the join keys."""
    table = validator.table
    existing_df = target.read(table.name)
    match = match_rows(validator, existing_df, on, protect, sequence, compaction)
    check_required(validator, match)
    check_unique(validator, existing_df, match)
    if table.key in match.updated and (
        referrers := target.definition.referrers(table.name)
    ):
        referenced_keys = [
            target.read(child).select(column).toDF("key") for child, column in referrers
        ]
        referenced_keys += [
            validator.select({"key": validator.values[column]})
            for child, column in referrers
            if child == table.name and column in validator.values
        ]
        check_key_changes(validator, match, union_all(referenced_keys).distinct())
    return list(match.on)


def _get_other_unique_key_columns(table: Table, on: Sequence[str]) -> list[str]:
    """Return the columns whose values can violate a unique key other than `on`."""
    other_keys = [key for key in table.unique_keys.values() if set(key) != set(on)]
    return [column for key in other_keys for column in names_except(key, on) or key]


def _apply_upsert(
    target: TargetSchema,
    validated: ValidatedSource,
    on: Sequence[str],
    protect: Sequence[str],
) -> LoadResult:
    changed_count = 0
    if validated.matched.count and validated.writable(on, protect):
        updates = validated.matched.rows.select(validated.supplied)
        changed_count = update_stored_rows(target, validated, updates, on, protect)
    return validated.result(insert_new_rows(target, validated), changed_count)
