"""Data quality checks for violations that would fail a load. Valid data yields empty results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from loadwright.functions.predicates import has_null
from loadwright.operators.relations import union_with_label


def find_duplicate_keys(
    stored: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Find keys that would be duplicated after an append, with the row count on each side."""
    return (
        union_with_label(
            {"stored": stored.select(*on), "source": source.select(*on)}, "_side"
        )
        .filter(~has_null(on))
        .groupBy(*on)
        .agg(
            count_if(col("_side") == "stored").alias("stored_rows"),
            count_if(col("_side") == "source").alias("source_rows"),
        )
        .filter("stored_rows + source_rows > 1")
    )


def count_required_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count nulls per required column in a single scan, omitting columns that have none."""
    null_counts = (
        count_if(isnull(column)).alias(column) for column in required_columns
    )
    return (
        df.agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", list(required_columns), "column_name", "null_rows")
        .filter("null_rows > 0")
        .select("column_name", "null_rows", col("_rows").alias("table_rows"))
    )


def find_missing_parents(
    children: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Find foreign key values with no matching parent, with the child row count for each.

    Children are aggregated before the join, so a heavily referenced key cannot skew it.
    """
    return (
        children.filter(isnotnull(foreign_key))
        .groupBy(col(foreign_key).alias("missing_key"))
        .agg(count("*").alias("child_rows"))
        .join(parent_keys.toDF("missing_key").distinct(), "missing_key", "left_anti")
        .select(lit(foreign_key).alias("column_name"), "missing_key", "child_rows")
    )
