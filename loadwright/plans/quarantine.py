"""Quarantine tables, which store rejected rows with their original values and rejection reasons.

Sources for the same table can have different columns, so there is one side table per source schema.
Failed batches from strict loads are stored separately because they can only be retried in full.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from loadwright.operators.relations import union_all
from loadwright.operators.screening import REASONS, REJECTION
from loadwright.sources.parquet import Part
from loadwright.sources.target import TargetSchema

STRICT_SUFFIX = ".strict"


def read_quarantine(target: TargetSchema, table: str) -> DataFrame:
    """Return all quarantined rows for the table."""
    quarantined_dfs = [
        flatten_rejections(target.read(name))
        for name in list_quarantine_tables(target, table)
    ]
    return union_all(
        quarantined_dfs or [target.read(table).limit(0).withColumn(REASONS, lit(""))]
    )


def list_quarantine_tables(target: TargetSchema, table: str) -> list[str]:
    return target.side_tables(f"{table}.refused")


def quarantine_part(
    target: TargetSchema, table: str, part: Part, strict: bool = False
) -> None:
    """Attach an already written part with a `REJECTION` column to the quarantine."""
    target.attach(_side_table(target, table, part.schema, strict), part)


def quarantine_rows(
    target: TargetSchema, table: str, df: DataFrame, strict: bool = False
) -> Part:
    """Append rows with a `reasons` column to the quarantine."""
    nested_df = df.select(struct("*").alias(REJECTION))
    return target.append(
        _side_table(target, table, nested_df.schema, strict), nested_df
    )


def flatten_rejections(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.select(f"{REJECTION}.*")


def _side_table(
    target: TargetSchema, table: str, schema: StructType, strict: bool
) -> str:
    rejection_schema = StructType([schema[REJECTION]])
    name = f"{table}.refused.{sha256(rejection_schema.simpleString().encode()).hexdigest()[:12]}"
    name += STRICT_SUFFIX if strict else ""
    target.add_side_table(name, rejection_schema)
    return name
