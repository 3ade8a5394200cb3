"""Maintenance jobs that cascade from a registry or lookup table to springs and their readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from loadwright.cadastre.tables import (
    CADASTRE,
    READING_KEY,
    SPRING_KEY,
    parent_id,
    read,
    read_config,
    working_copy,
)
from loadwright.definitions import BASKETS, DATASETS
from loadwright.operators.comparison import flag_missing_from_source
from loadwright.operators.relations import union_with_label, union_all
from loadwright.plans.quarantine import read_quarantine
from loadwright.plans.removal import purge, replace_groups, truncate
from loadwright.plans.split import OLD_DATASET, OLD_KEY, split_schema
from loadwright.sources.scratch import new_scratch_path


def truncate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate `spring_kinds` and its dependents; return per-table row counts before and after."""
    target = working_copy(spark, data_dir)
    initial_snapshot = target.snapshot()
    truncated_tables = truncate(target, "spring_kinds", cascade=True)
    counts_df = union_all(
        schema.read(name).agg(
            lit(name).alias("table_name"), count("*").alias(count_column)
        )
        for count_column, schema in {
            "rows_before": initial_snapshot,
            "rows_after": target,
        }.items()
        for name in CADASTRE.names
    )
    return counts_df.groupBy("table_name").agg(
        col("table_name").isin(truncated_tables).alias("is_emptied"),
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
    )


def replace_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the baskets present in the spring model and quarantine orphaned readings.

    Returns one row per spring after the reload, with its remaining reading count.
    """
    target = working_copy(spark, data_dir)
    model_df = read(spark, data_dir, "spring_mirror")
    reloaded_df = replace_groups(target, "springs", model_df, by="t_basket")
    reading_counts_df = (
        target.read("readings").groupBy(col("spring").alias("t_id")).count()
    )
    return reloaded_df.join(reading_counts_df, "t_id", "left").select(
        "t_id",
        "t_basket",
        "spring_no",
        "spring_name",
        "review",
        col("is_new").alias("is_reloaded"),
        zeroifnull("count").alias("reading_count"),
    )


def purge_retired_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge datasets and baskets that are no longer configured and return all removed rows."""
    target = working_copy(spark, data_dir)
    config = read_config(spark, data_dir)
    configured_keys = {
        DATASETS: config.datasets.select("t_id"),
        BASKETS: config.baskets.select("t_id"),
    }
    purge(target, keep=configured_keys)
    return union_with_label(
        {
            name: read_quarantine(target, name).select("t_id", parent_id(name))
            for name in CADASTRE.with_dependents([DATASETS])
        }
    )


def reset_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the springs and readings per basket that would be lost in a reset and reload."""

    def flag_lost_rows(table: str, model: str, join_keys: list[str]) -> DataFrame:
        return flag_missing_from_source(
            read(spark, data_dir, table), read(spark, data_dir, model), join_keys
        )

    per_spring_df = (
        flag_lost_rows("readings", "reading_mirror", READING_KEY)
        .groupBy(col("spring").alias("t_id"))
        .agg(
            count("*").alias("reading_count"),
            count_if("is_lost").alias("readings_lost"),
        )
    )
    per_basket_df = (
        flag_lost_rows("springs", "spring_mirror", SPRING_KEY)
        .join(per_spring_df, "t_id", "left")
        .groupBy("t_basket")
        .agg(
            count("*").alias("spring_count"),
            count_if("is_lost").alias("springs_lost"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("readings_lost").alias("readings_lost"),
        )
    )
    datasets_df = read(spark, data_dir, DATASETS).withColumnRenamed("t_id", "dataset")
    return (
        read(spark, data_dir, BASKETS)
        .join(datasets_df, "dataset", "left")
        .select(col("t_id").alias("t_basket"), "datasetname", "topic")
        .join(per_basket_df, "t_basket", "left")
        .fillna(0)
    )


def split_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset to its own schema and return the written rows with old and new keys."""
    written_dfs = split_schema(working_copy(spark, data_dir), new_scratch_path(spark))
    listing_df = union_with_label(
        {name: df.select("*", parent_id(name)) for name, df in written_dfs.items()}
    )
    foreign_key_columns = ["parent_id", "feeds", "old_feeds"]
    return listing_df.select(
        OLD_DATASET, "t_id", "table_name", OLD_KEY, *foreign_key_columns
    )
