"""Seed the dataset and basket registries, and report rejected entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, uuid

from loadwright.operators.registry_config import LABEL, RegistryConfig
from loadwright.operators.relations import union_with_label
from loadwright.operators.screening import REASONS
from loadwright.plans.insert import insert
from loadwright.plans.intake import Binding, LoadResult
from loadwright.plans.quarantine import read_quarantine
from loadwright.sources.target import TargetSchema

# The registry requires an attachment key, although nothing reads it.
NO_ATTACHMENT = "-"

_ENTRY_BINDING = Binding(unstored=[LABEL])


def register_datasets(target: TargetSchema, entries: DataFrame) -> LoadResult:
    """Append one dataset per entry. `refused_entries` reports those that fail validation."""
    return insert(target, target.definition.datasets, entries, binding=_ENTRY_BINDING)


def register_baskets(target: TargetSchema, entries: DataFrame) -> LoadResult:
    """Append one basket per entry, each with a new random transfer identifier."""
    baskets = entries.withColumnRenamed("dataset_t_id", "dataset").withColumns(
        {
            "t_ili_tid": uuid(),
            "attachmentkey": lit(NO_ATTACHMENT),
            "domains": lit(None).cast("string"),
        }
    )
    return insert(target, target.definition.baskets, baskets, binding=_ENTRY_BINDING)


def refused_entries(target: TargetSchema) -> DataFrame:
    """Return the registry, label and reasons for every entry rejected since the last reset."""
    registries = target.definition.datasets, target.definition.baskets
    rejected_df = union_with_label(
        {name: read_quarantine(target, name) for name in registries}, "registry"
    )
    label = col(LABEL) if LABEL in rejected_df.columns else lit(None).cast("string")
    return rejected_df.select("registry", label.alias(LABEL), REASONS).filter(
        isnotnull(LABEL)
    )
