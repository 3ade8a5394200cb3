"""Validate the column catalog of multiple schemas at once.

A catalog has one row per column: `schema_name`, `side` ('target' or 'mirror'), `table_name`,
`column_name`, `data_type`, `is_required`, `default_value` and `ref_table`. A mirror model loads
into the target table with the same schema and name.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, translate, when

from loadwright.functions.predicates import first_label
from loadwright.operators.relations import lookup

_TABLE_KEY = ["schema_name", "table_name"]


def find_binding_problems(catalog: DataFrame) -> DataFrame:
    """Find the problems that prevent a mirror's columns from binding to its target by name.

    The problems are 'no_target', 'unknown_column', 'type_differs' and 'missing_required'. Name
    matching is case-insensitive for A-Z only, as with unquoted SQL identifiers.
    """
    is_target = col("side") == "target"
    is_mirror = col("side") == "mirror"
    normalized = catalog.withColumn(
        "folded", translate("column_name", ascii_uppercase, ascii_lowercase)
    )
    target_type = when(is_target, col("data_type"))
    column_summary = normalized.groupBy(*_TABLE_KEY, "folded").agg(
        F.min(target_type).alias("first_type"),
        F.max(target_type).alias("last_type"),
        bool_or(is_mirror).alias("is_supplied"),
    )
    table_summary = catalog.groupBy(*_TABLE_KEY).agg(
        bool_or(is_target).alias("has_target"), bool_or(is_mirror).alias("has_mirror")
    )
    # Force sort-merge joins: both summaries grow with the catalog, whose files compress so well
    # that Spark would otherwise broadcast them.
    mirrored = lookup(
        normalized,
        table_summary.filter("has_mirror").hint("merge"),
        _TABLE_KEY,
        "inner",
    )

    same_type = expr("data_type = first_type AND data_type = last_type")
    needs_value = col("is_required") & isnull("default_value")
    problems = {
        "no_target": ~col("has_target"),
        "unknown_column": is_mirror & isnull("first_type"),
        "type_differs": is_mirror & ~same_type,
        "missing_required": is_target & needs_value & ~col("is_supplied"),
    }
    return (
        lookup(mirrored, column_summary.hint("merge"), [*_TABLE_KEY, "folded"])
        .select(
            *_TABLE_KEY,
            when(col("has_target"), col("column_name"))
            .otherwise("")
            .alias("column_name"),
            first_label(problems, "").alias("problem"),
        )
        .filter("problem != ''")
        .distinct()
    )
