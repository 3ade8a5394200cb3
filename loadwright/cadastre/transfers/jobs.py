"""Jobs that load `spring_mirror` and `reading_mirror` into `springs` and `readings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from loadwright.cadastre.tables import (
    CADASTRE,
    READING_KEY,
    SPRING_KEY,
    next_key,
    parent_id,
    read,
    read_config,
    row_label,
    working_copy,
)
from loadwright.operators.relations import union_with_label, union_all
from loadwright.operators.skew import skew_aware_lookup
from loadwright.plans.natural_transfer import transfer_by_natural_keys
from loadwright.plans.quarantine import read_quarantine
from loadwright.plans.transfer import transfer
from loadwright.sources.target import TargetSchema


def transfer_with_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the cadastre, seed its registries, load both models and return all resulting rows."""
    target = working_copy(spark, data_dir)
    transfer(
        target,
        _read_models(spark, data_dir),
        read_config(spark, data_dir),
        enable_transfer=True,
    )
    listings = {
        name: _select_listing_columns(target.read(name), name)
        for name in CADASTRE.names
    }
    return union_with_label(listings).select("*", next_key(target))


def transfer_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both models and return all springs and readings, with new rows flagged."""
    target = working_copy(spark, data_dir)
    models = _read_models(spark, data_dir)
    initial_snapshot = target.snapshot()
    listings = {
        name: _select_listing_columns(
            result.appended_to(initial_snapshot.read(name)), name, "is_new"
        )
        for name, result in transfer(target, models).items()
    }
    return union_with_label(listings).select("*", next_key(target))


def compare_reload_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transfer with and without a reset to show the impact of `enable_transfer`.

    Returns one row per setting and table, with the loaded, rejected and final row counts.
    Neither run is published.
    """
    target = working_copy(spark, data_dir)
    models = _read_models(spark, data_dir)
    summaries = []
    for enable_transfer in (False, True):
        snapshot = target.snapshot()
        results = transfer(
            snapshot, models, read_config(spark, data_dir), enable_transfer
        )
        summaries += [
            snapshot.read(name).agg(
                lit(enable_transfer).alias("enable_transfer"),
                lit(name).alias("table_name"),
                lit(results[name].inserted).cast("bigint").alias("rows_loaded"),
                lit(results[name].refused).cast("bigint").alias("rows_refused"),
                count("*").alias("rows_after"),
            )
            for name in models
        ]
    return union_all(summaries)


def transfer_by_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both models on their natural keys and return the readings with their spring numbers.

    `stored_t_id` holds the key of a pre-existing reading and is null for a new one.
    """
    target = working_copy(spark, data_dir)
    first_new_key = target.keys.next_key
    natural_keys = {"springs": SPRING_KEY, "readings": READING_KEY}
    transfer_by_natural_keys(target, _read_models(spark, data_dir), natural_keys)

    spring_numbers_df = target.read("springs").select("t_id", "spring_no")
    return skew_aware_lookup(
        target.read("readings"), spring_numbers_df, {"t_id": col("spring")}
    ).select(
        "t_id",
        when(col("t_id") < first_new_key, col("t_id")).alias("stored_t_id"),
        "spring_no",
        "metric",
        "measured_at",
        "amount",
        "verified",
    )


def transfer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a transfer after `springs`, resume it to completion, then rerun the completed transfer.

    Each attempt sees only the state published by the previous one. Returns one row per loaded
    table, with its row counts, quarantined row count and maximum key.
    """
    initial_target = working_copy(spark, data_dir)
    models = _read_models(spark, data_dir)
    for stop_after in ("springs", None, None):
        target = TargetSchema.open(spark, initial_target.root)
        transfer(target, models, run_id="mirrors", stop_after=stop_after)

    def build_summary(name: str) -> DataFrame:
        dfs_by_label = {
            "rows_before": initial_target.read(name),
            "rows_after": target.read(name),
            "rows_refused": read_quarantine(target, name),
        }
        return union_with_label(
            {label: df.select("t_id") for label, df in dfs_by_label.items()}, "place"
        ).agg(
            *(count_if(col("place") == label).alias(label) for label in dfs_by_label),
            F.max(when(col("place") == "rows_after", col("t_id"))).alias("max_t_id"),
        )

    return union_with_label({name: build_summary(name) for name in models})


def _read_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "springs": read(spark, data_dir, "spring_mirror"),
        "readings": read(spark, data_dir, "reading_mirror"),
    }


def _select_listing_columns(
    df: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    return df.select("t_id", parent_id(table), row_label(table), *extra_columns)
