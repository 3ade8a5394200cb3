"""Append source rows to a table, or overwrite the table with them."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, forall, split

from loadwright.errors import BindingError, OrphanError
from loadwright.operators.relations import union_all
from loadwright.operators.rules import (
    check_required,
    check_unique,
    reject_failed_batches,
)
from loadwright.operators.screening import REASONS, SourceValidator
from loadwright.plans.intake import (
    BY_NAME,
    Binding,
    LoadResult,
    insert_new_rows,
    check_against_stored,
    check_against_stored_and_new,
    loading,
    validate_and_quarantine,
    create_validator,
)
from loadwright.plans.quarantine import (
    STRICT_SUFFIX,
    quarantine_rows,
    list_quarantine_tables,
    flatten_rejections,
)
from loadwright.sources.scratch import stage_with_metrics
from loadwright.sources.target import TargetSchema


@dataclass(frozen=True)
class Replacement:
    """The outcome of an attempt to overwrite a table that other tables reference.

    `offered` is the proposed table content. `lost` holds the existing rows whose keys are missing
    from it, each with an `orphans` count of the child rows that would lose their parent.
    """

    result: LoadResult
    offered: DataFrame
    lost: DataFrame
    orphans: int

    @property
    def is_replaced(self) -> bool:
        return self.orphans == 0


def insert(
    target: TargetSchema,
    table: str,
    source: DataFrame,
    truncate_target: bool = False,
    *,
    binding: Binding = BY_NAME,
    batch: str | None = None,
) -> LoadResult:
    """Append source rows by column name, and quarantine those that violate a table constraint.

    Omitted columns take their defaults, and an omitted surrogate key comes from the key counter.
    `truncate_target` overwrites the existing rows instead, raising `OrphanError` if a child row
    would be orphaned. With `batch`, rows that share a value in that column form a strict batch: one
    invalid row fails its whole batch, but no other. Batched rows can only reference existing rows.
    """
    with loading(target):
        if truncate_target and _get_child_references(target, table):
            replacement = try_replace(
                target, table, source, binding=binding, batch=batch
            )
            if not replacement.is_replaced:
                raise OrphanError(
                    f"replacing {table} would orphan {replacement.orphans} rows"
                )
            return replacement.result
        if truncate_target:
            target.clear(table)
        validator = _build_validator(target, table, source, binding, batch)
        passthrough_columns = binding.carried(validator.table)
        validated = validate_and_quarantine(
            target, validator, *passthrough_columns, key_order=binding.key_order
        )
        return validated.result(insert_new_rows(target, validated))


def try_replace(
    target: TargetSchema,
    table: str,
    source: DataFrame,
    *,
    binding: Binding = BY_NAME,
    batch: str | None = None,
) -> Replacement:
    """Overwrite a table, or leave the target unchanged if that would orphan any child rows."""
    key = target.definition[table].key
    snapshot = target.snapshot()
    snapshot.clear(table)
    result = insert(snapshot, table, source, binding=binding, batch=batch)

    references = union_all(
        _get_child_references(target, table) or [target.read_keys(table).limit(0)]
    )
    child_counts = references.groupBy(key).agg(count("*").alias("orphans"))
    removed_df, metrics = stage_with_metrics(
        target.read(table)
        .join(snapshot.read_keys(table), key, "left_anti")
        .join(child_counts, key, "left")
        .fillna(0, "orphans"),
        orphans=F.sum("orphans"),
    )
    replacement = Replacement(
        result, snapshot.read(table), removed_df, metrics["orphans"] or 0
    )
    if replacement.is_replaced:
        target.accept(snapshot)
    return replacement


def report_violations(
    target: TargetSchema, table: str, source: DataFrame, *, binding: Binding = BY_NAME
) -> DataFrame:
    """Quarantine and return the rows that an append would reject, without loading valid rows."""
    with loading(target):
        validator = _build_validator(target, table, source, binding)
        return flatten_rejections(
            quarantine_rows(target, table, validator.violations()).rows
        )


def retry_refused(
    target: TargetSchema, table: str, load: Callable[[DataFrame], LoadResult]
) -> list[LoadResult]:
    """Retry the quarantined rows that were rejected only because of a missing parent.

    `load` is the insert or upsert that rejected them; rows it rejects again stay quarantined. It
    is called once per source schema in the quarantine. Failed batches are retried in full,
    whatever their rejection reasons, and stay quarantined unless `load` is also strict.
    """
    only_missing_parents = forall(
        split(REASONS, ","), lambda r: r.startswith("unknown_")
    )
    results = []
    with loading(target):
        for name in list_quarantine_tables(target, table):
            with suppress(_StrictBatchRollback), target.publishing():
                quarantined_df = flatten_rejections(target.read(name))
                target.clear(name)
                if not name.endswith(STRICT_SUFFIX):
                    quarantine_rows(
                        target, table, quarantined_df.filter(~only_missing_parents)
                    )
                    quarantined_df = quarantined_df.filter(only_missing_parents)
                result = load(quarantined_df.drop(REASONS))
                if name.endswith(STRICT_SUFFIX) and not result.is_strict:
                    raise _StrictBatchRollback
                results.append(result)
    return results


class _StrictBatchRollback(Exception):
    """Raised to roll back a retry that passed failed batches to a non-strict load."""


def _build_validator(
    target: TargetSchema,
    table: str,
    source: DataFrame,
    binding: Binding,
    batch: str | None = None,
) -> SourceValidator:
    validator = create_validator(target, table, source, binding)
    if validator.lacking:
        raise BindingError(
            f"the source lacks required columns of {table}: {validator.lacking}"
        )
    check_required(validator)
    check_unique(validator, target.read(table))
    if batch:
        check_against_stored(target, validator)
        validator.settle()
        reject_failed_batches(validator, batch)
    else:
        check_against_stored_and_new(target, validator)
    return validator


def _get_child_references(target: TargetSchema, table: str) -> list[DataFrame]:
    """Return one DataFrame per foreign key from another table, aliased to this table's key."""
    return [
        target.read(child).select(col(column).alias(target.definition[table].key))
        for child, column in target.definition.referrers(table)
        if child != table
    ]
