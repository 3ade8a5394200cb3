"""Jobs that compute sketch-based estimates in a single pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.cadastre.tables import MESSAGE_KEY, READING_KEY, read
from loadwright.operators.profiling import (
    estimate_distinct,
    estimate_overlap,
    key_ranges,
)

RANGES = 16


def estimate_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows and estimate distinct measurements per origin.

    A large gap between the two indicates heavy duplication.
    """
    return estimate_distinct(
        read(spark, data_dir, "reading_feed"), MESSAGE_KEY, by=["origin"]
    )


def estimate_upsert_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate updates versus inserts per metric for an upsert of the reading model."""
    existing = read(spark, data_dir, "readings")
    model = read(spark, data_dir, "reading_mirror")
    return estimate_overlap(existing, model, READING_KEY, by=["metric"])


def estimate_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `RANGES` `t_id` ranges with similar reading counts, for parallel database access."""
    return key_ranges(read(spark, data_dir, "readings"), "t_id", RANGES)
