"""Jobs for `dataset_config` and `basket_config`. Rejected entries are quarantined by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.cadastre.tables import (
    CADASTRE,
    next_key,
    read,
    read_config,
    row_label,
    working_copy,
)
from loadwright.definitions import BASKETS, DATASETS
from loadwright.operators.registry_config import detect_config_drift, find_config_errors
from loadwright.operators.relations import union_with_label
from loadwright.plans.registry import register_baskets, register_datasets, reset_schema


def seed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the configured datasets and return the registry with new rows flagged."""
    target = working_copy(spark, data_dir)
    existing = target.read(DATASETS)
    return register_datasets(
        target, read(spark, data_dir, "dataset_config")
    ).appended_to(existing)


def seed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register configured baskets with new UUIDs and return the registry with new rows flagged."""
    target = working_copy(spark, data_dir)
    existing = target.read(BASKETS)
    return register_baskets(target, read(spark, data_dir, "basket_config")).appended_to(
        existing
    )


def reset_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate all but the lookup table, reseed the registries, and list the resulting rows."""
    target = working_copy(spark, data_dir)
    reset_schema(target, read_config(spark, data_dir))
    extra_columns = {BASKETS: ["dataset", "attachmentkey", "t_ili_tid"]}
    rows_by_table = {
        name: target.read(name).select(
            "t_id", row_label(name), *extra_columns.get(name, [])
        )
        for name in CADASTRE.names
    }
    return union_with_label(rows_by_table).select("*", next_key(target))


def check_registry_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all dataset and basket config errors so they can be fixed before a reset."""
    return find_config_errors(read_config(spark, data_dir))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the configured and registered datasets and baskets, by key."""
    datasets = read(spark, data_dir, DATASETS)
    baskets = read(spark, data_dir, BASKETS)
    return detect_config_drift(read_config(spark, data_dir), datasets, baskets)
