"""Steps shared by all loads: validate the source, route its rows, insert and update.

A single Spark job validates a source and writes it to three directories: new, matched and rejected
rows. The rejected directory is attached to the quarantine as is. If the new rows already have keys,
their directory is attached to the table, so such an append writes each row only once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from loadwright.definitions import Table
from loadwright.operators.binding import names_except
from loadwright.operators.key_filter import join_with_bloom_filter
from loadwright.operators.merge import CHANGED, update_rows
from loadwright.operators.numbering import (
    assign_keys_in_file_order,
    sort_into_range_partitions,
)
from loadwright.operators.relations import union_all
from loadwright.operators.rules import (
    NULL_SEQUENCE,
    check_no_duplicates,
    check_reference,
    check_self_references,
    check_types,
)
from loadwright.operators.screening import ROUTES, STORED, SourceValidator
from loadwright.plans.quarantine import quarantine_part, flatten_rejections
from loadwright.sources.parquet import ROUTE, Part, observe_flag_count, write_routed
from loadwright.sources.scratch import register_for_cleanup, scratch_scope
from loadwright.sources.target import TargetSchema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Binding:
    """Mapping options for a source whose columns differ from those of the target table.

    `unstored` lists metadata columns, such as a message number, that are kept only in quarantine.
    `parents_by` resolves foreign keys from natural keys: `{"spring": "spring_no"}` looks up the
    source's `spring_no` in the table that `spring` references. `key_order` makes generated keys
    deterministic; without it they are assigned in arbitrary order, which avoids a sort.

    `sequence` names the message sequence number column. When set, identical rows are deduplicated.
    Rows with a null sequence number are rejected, as are differing rows that share one. A caller
    that has already counted the sequence numbers passes all duplicated values, including null, in
    `repeated` as a materialized DataFrame.
    """

    unstored: Sequence[str] = ()
    parents_by: Mapping[str, str] = field(default_factory=dict)
    key_order: Sequence[str] = ()
    sequence: str | None = None
    repeated: DataFrame | None = field(default=None, repr=False, compare=False)

    def carried(self, table: Table) -> list[str]:
        """Return the extra source columns that must be retained until keys are assigned."""
        return names_except(self.key_order, table.columns)


BY_NAME = Binding()


@dataclass(frozen=True)
class LoadResult:
    """Source row counts by outcome, plus the number of existing rows in which a value `changed`."""

    inserted: int
    matched: int
    changed: int
    refused: int
    is_strict: bool = field(repr=False, compare=False)
    _refusals: Sequence[Part] = field(repr=False, compare=False)
    _added: Part = field(repr=False, compare=False)
    _columns: Sequence[str] = field(repr=False, compare=False)

    def __str__(self) -> str:
        count_fields = ("inserted", "matched", "changed", "refused")
        return ", ".join(f"{getattr(self, name)} {name}" for name in count_fields)

    @property
    def refused_rows(self) -> DataFrame:
        """The rows quarantined by this load."""
        return union_all(flatten_rejections(part.rows) for part in self._refusals)

    @property
    def added_rows(self) -> DataFrame:
        """The rows inserted by this load, as originally written."""
        return self._added.rows.select(*self._columns)

    def appended_to(self, existing_df: DataFrame) -> DataFrame:
        """Union the table's previous rows with the inserted rows, which are flagged `is_new`."""
        inserted_df = self.added_rows.withColumn("is_new", lit(True))
        return existing_df.withColumn("is_new", lit(False)).union(inserted_df)


@dataclass(frozen=True)
class ValidatedSource:
    """A validated source, conformed to the target table's schema and written to storage."""

    table: Table
    supplied: list[str]
    new: Part
    matched: Part
    refusals: Sequence[Part]
    is_strict: bool

    @property
    def needs_keys(self) -> bool:
        return self.new.count > 0 and self.table.key not in (None, *self.supplied)

    def writable(self, on: Sequence[str], protect: Sequence[str]) -> list[str]:
        """Return the columns that an upsert of this source may update in a matched row."""
        return names_except(self.supplied, [*on, *protect])

    def result(self, inserted_part: Part, changed_count: int = 0) -> LoadResult:
        counts = (
            self.new.count,
            self.matched.count,
            changed_count,
            sum(p.count for p in self.refusals),
        )
        result = LoadResult(
            *counts, self.is_strict, self.refusals, inserted_part, self.table.columns
        )
        log.info("%s: %s", self.table.name, result)
        return result


@contextmanager
def loading(target: TargetSchema) -> Iterator[None]:
    """Scope a load so that its changes are published together and its staged data is cleaned up."""
    with scratch_scope(target.spark), target.publishing():
        yield


def create_validator(
    target: TargetSchema,
    table: str,
    source: DataFrame,
    binding: Binding,
    settles: bool = True,
) -> SourceValidator:
    """Bind the source to the table and resolve the foreign keys given as natural keys."""
    definition = target.definition[table]
    lookup_columns = [
        name for name in binding.parents_by.values() if name not in definition.columns
    ]
    unstored = [*binding.unstored, *lookup_columns]
    validator = SourceValidator(
        source, definition, unstored, binding.sequence, binding.repeated
    )
    parent_lookups = {}
    for column, natural_key in binding.parents_by.items():
        parent = target.definition[definition[column].references]
        parent.check_unique_key([natural_key])
        key_map = target.read(parent.name).select(natural_key, parent.key)
        parent_lookups[definition[column].name] = natural_key, key_map
    validator.resolve_parents(parent_lookups, settles)
    if sequence := binding.sequence:
        validator.refuse(NULL_SEQUENCE, isnull(sequence))
        check_no_duplicates(
            validator, sequence, {sequence: col(sequence)}, validator.compared
        )
    return validator


def check_types_and_references(
    target: TargetSchema, validator: SourceValidator
) -> list[str]:
    """Validate types and foreign keys, and return the self-referencing columns left to check."""
    check_types(validator)
    table, self_references = validator.table, []
    for column, parent in table.references.items():
        if column not in validator.values:
            continue
        if parent == table.name and column not in validator.resolved:
            self_references.append(column)
        else:
            check_reference(validator, column, target.read_keys(parent))
    return self_references


def check_against_stored(target: TargetSchema, validator: SourceValidator) -> None:
    """Validate types and foreign keys, allowing references to existing rows only."""
    for column in check_types_and_references(target, validator):
        check_reference(validator, column, target.read_keys(validator.table.name))


def check_against_stored_and_new(
    target: TargetSchema, validator: SourceValidator
) -> None:
    """Validate types and foreign keys, also allowing references to new rows in the same source."""
    table = validator.table
    if table.key not in validator.values:
        check_against_stored(target, validator)
    elif self_references := check_types_and_references(target, validator):
        new_key = when(~validator.is_matched, validator.values[table.key])
        check_self_references(
            validator, self_references, new_key, target.read_keys(table.name)
        )


def validate_and_quarantine(
    target: TargetSchema,
    validator: SourceValidator,
    *passthrough_columns: Column | str,
    key_order: Sequence[str] = (),
    keeps_new: bool = True,
    keeps_refused: bool = True,
) -> ValidatedSource:
    """Run validation and quarantine rejected rows. Output not kept is cleaned up after the load.

    Rows that need keys assigned in `key_order` are sorted in the same pass, which saves a write.
    """
    table = validator.table
    routed_df = validator.routed(*passthrough_columns)
    has_keys = table.key in (None, *validator.supplied)
    if key_order and not has_keys:
        routed_df = sort_into_range_partitions(routed_df, [ROUTE, *key_order])
    is_final = has_keys and keeps_new
    partition = target.partition_of(table.name) if is_final else None
    output_dir = target.new_folder(table.name)
    new, matched, rejected = write_routed(
        routed_df, output_dir, ROUTES, table.key, partition
    )
    for part, is_retained in (
        (new, is_final),
        (matched, False),
        (rejected, keeps_refused),
    ):
        if not is_retained:
            register_for_cleanup(part)
    if keeps_refused:
        quarantine_part(target, table.name, rejected, validator.is_strict)
    return ValidatedSource(
        table, validator.supplied, new, matched, [rejected], validator.is_strict
    )


def get_new_rows_with_keys(
    target: TargetSchema, validated: ValidatedSource
) -> DataFrame:
    """Return the new rows, with surrogate keys from the schema's counter if the source has none."""
    df = validated.new.rows
    if validated.needs_keys:
        df = assign_keys_in_file_order(df, target.keys, validated.table.key)
    return df


def insert_new_rows(target: TargetSchema, validated: ValidatedSource) -> Part:
    if validated.needs_keys:
        return target.append(
            validated.table.name, get_new_rows_with_keys(target, validated)
        )
    target.attach(validated.table.name, validated.new)
    return validated.new


def update_stored_rows(
    target: TargetSchema,
    validated: ValidatedSource,
    updates: DataFrame,
    on: Sequence[str],
    protect: Sequence[str] = (),
    unprotected_if: Column | None = None,
) -> int:
    """Rewrite partitions with matched rows (see `update_rows`) and return the changed row count."""
    partition_bounds = (f"{STORED}.first_partition", f"{STORED}.last_partition")
    name = validated.table.name
    affected_df = target.withdraw_partitions(
        name, lambda: validated.matched.rows.select(*partition_bounds)
    )
    merged_df = join_with_bloom_filter(
        affected_df,
        updates,
        on,
        lambda df: update_rows(df, updates, on, protect, unprotected_if),
    )
    updated_df, get_changed_count = observe_flag_count(merged_df, CHANGED)
    target.append(name, updated_df)
    return get_changed_count()
