"""Transfer models whose keys are independent of the target's surrogate keys.

The models reference each other by source-side working keys, so their rows are matched on natural
keys instead. Existing rows keep their surrogate keys, new rows get theirs from the key counter,
and foreign keys between the models are remapped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadwright.definitions import Table
from loadwright.operators.rekeying import WORKING_KEY, translate
from loadwright.operators.rules import check_no_duplicates, check_self_references
from loadwright.operators.screening import STORED, SourceValidator
from loadwright.plans.intake import (
    ValidatedSource,
    LoadResult,
    check_types_and_references,
    get_new_rows_with_keys,
    loading,
    validate_and_quarantine,
    update_stored_rows,
)
from loadwright.plans.upsert import check_keys
from loadwright.sources.scratch import stage
from loadwright.sources.target import TargetSchema


def transfer_by_natural_keys(
    target: TargetSchema,
    models: Mapping[str, DataFrame],
    on: Mapping[str, Sequence[str]],
) -> dict[str, LoadResult]:
    """Upsert each model on its natural key in `on`, parents first. Working keys are never stored.

    A foreign key to a table that has a model must match a valid row of that model. Foreign keys to
    other tables, such as registries and code lists, already hold target keys.
    """
    definition = target.definition
    parents = {field.references for name in models for field in definition[name].fields}
    results, key_maps = {}, {}
    with loading(target):
        for name in definition.parents_first(models):
            validator = _bind_model(models[name], definition[name], key_maps)
            natural_key = check_keys(target, validator, on[name], protect=())
            validated = _validate_model(target, validator, is_parent=name in parents)

            new_df, matched_df = (
                get_new_rows_with_keys(target, validated),
                validated.matched.rows,
            )
            if name in parents:
                key_maps[name] = _build_key_map(validated, new_df)
            changed_count = 0
            if validated.matched.count:
                updates = _remap_references(matched_df, validator, key_maps).select(
                    validated.supplied
                )
                changed_count = update_stored_rows(
                    target, validated, updates, natural_key
                )
            inserted_part = target.append(
                name, _remap_references(new_df, validator, key_maps)
            )
            results[name] = validated.result(inserted_part, changed_count)
    return results


def _bind_model(
    model: DataFrame, table: Table, key_maps: Mapping[str, DataFrame]
) -> SourceValidator:
    """Bind a model without its key, and resolve its foreign keys to previously loaded models."""
    validator = SourceValidator(model, table, unstored=[table.key] if table.key else [])
    references = (
        (c, p) for c, p in table.references.items() if c in validator.supplied
    )
    validator.resolve_parents(
        {c: (c, key_maps[p]) for c, p in references if p in key_maps}
    )
    return validator


def _validate_model(
    target: TargetSchema, validator: SourceValidator, is_parent: bool
) -> ValidatedSource:
    """Validate a model. Parents need unique, non-null working keys, as children reference them."""
    self_references = check_types_and_references(target, validator)
    if not is_parent:
        return validate_and_quarantine(target, validator)
    table = validator.table
    working_key = col(table.key)
    validator.refuse("null_required", working_key.isNull())
    check_no_duplicates(validator, table.key, {table.key: working_key})
    if self_references:
        empty_keys_df = target.read_keys(table.name).limit(0)
        check_self_references(validator, self_references, working_key, empty_keys_df)
    return validate_and_quarantine(target, validator, working_key.alias(WORKING_KEY))


def _build_key_map(validated: ValidatedSource, new_df: DataFrame) -> DataFrame:
    """Build the mapping from working key to target key for all valid rows."""
    matched_df = validated.matched.rows.select(WORKING_KEY, f"{STORED}.key")
    return stage(new_df.select(WORKING_KEY, validated.table.key).union(matched_df))


def _remap_references(
    df: DataFrame, validator: SourceValidator, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap the unenforced and self-referencing foreign keys that `_bind_model` left unresolved."""
    table = validator.table
    for field in (table[column] for column in validator.supplied):
        if field.references in key_maps and (
            field.references == table.name or not field.enforced
        ):
            hot_keys = validator.hot_parents(field.name)
            df = translate(df, field.name, key_maps[field.references], hot_keys)
    return df
