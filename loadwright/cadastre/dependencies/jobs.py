"""Jobs that resolve transitive foreign key dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.cadastre.tables import read
from loadwright.operators.chains import assign_load_waves, find_rejected_keys
from loadwright.operators.table_graph import (
    find_cascade_pairs,
    find_cyclic_components,
    compute_load_levels,
)


def cascade_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog table, list the tables that a cascading truncate would also empty."""
    return find_cascade_pairs(read(spark, data_dir, "catalog_columns"))


def load_order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog table's load level. Tables on the same level can load in parallel."""
    return compute_load_levels(read(spark, data_dir, "catalog_columns"))


def reference_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of catalogued tables that refer to each other, and so cannot load one by one."""
    return find_cyclic_components(read(spark, data_dir, "catalog_columns"))


def rejection_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spring model rows that would be rejected if the `feeds` foreign key were enforced."""
    return find_rejected_keys(read(spark, data_dir, "spring_mirror"), "t_id", "feeds")


def self_reference_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign load waves so that no spring loads before the one it references in `feeds`."""
    return assign_load_waves(read(spark, data_dir, "springs"), "t_id", "feeds")
