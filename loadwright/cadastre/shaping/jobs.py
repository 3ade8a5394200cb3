"""Scan, projection and cast steps that start every load. None of them shuffles or rejects rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.cadastre.tables import SPRINGS, read
from loadwright.definitions import Field, Table
from loadwright.operators.binding import align, select_except, try_align

NARROW_SPRINGS = Table(
    "narrow_springs",
    [
        Field("t_id", "bigint"),
        Field("altitude_m", "smallint"),
        Field("flow_lpm", "decimal(6,2)"),
        Field("spring_name", "string", max_length=60),
    ],
)


def scan_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full reading model with its declared schema."""
    return read(spark, data_dir, "reading_mirror")


def project_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the patch metadata columns. Names are case-insensitive; missing columns are ignored."""
    excluded = ["PATCH_NO", "Batch_No", "sent_at", "no_such_column"]
    return select_except(read(spark, data_dir, "spring_patches"), excluded)


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the spring model to the columns, column order, types and defaults of `springs`."""
    return align(read(spark, data_dir, "spring_mirror"), SPRINGS)


def convert_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the spring model to the `NARROW_SPRINGS` types and flag values that do not fit."""
    model = read(spark, data_dir, "spring_mirror").select(NARROW_SPRINGS.columns)
    return try_align(model, NARROW_SPRINGS)
