"""Data quality reports to review before loading the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.cadastre.tables import (
    CADASTRE,
    READING_KEY,
    RELOAD_SOURCES,
    read,
    read_keys,
    working_copy,
)
from loadwright.operators.catalog import find_binding_problems
from loadwright.operators.checks import (
    find_missing_parents,
    count_required_nulls,
    find_duplicate_keys,
)
from loadwright.operators.comparison import reconcile
from loadwright.operators.key_space import find_key_collisions
from loadwright.operators.profiling import profile_keys
from loadwright.operators.relations import union_with_label, union_all
from loadwright.plans.insert import report_violations

_REQUIRED_COLUMNS = {
    "dataset_config": ["t_id"],
    "basket_config": ["t_id", "topic"],
    "spring_mirror": ["t_id", "t_basket", "spring_no"],
    "reading_mirror": ["t_id", "spring", "metric"],
    "spring_patches": ["spring_no", "t_basket"],
    "reading_feed": ["spring_no", "metric"],
}
# (child table, foreign key column, parent table) for the sources of a full reload.
_FOREIGN_KEYS = [
    ("basket_config", "dataset_t_id", "dataset_config"),
    ("spring_mirror", "t_basket", "basket_config"),
    ("spring_mirror", "kind", "spring_kinds"),
    ("spring_mirror", "feeds", "spring_mirror"),
    ("reading_mirror", "spring", "spring_mirror"),
]


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that would be duplicated by an unvalidated append of the reading model."""
    return find_duplicate_keys(*_read_readings_and_model(spark, data_dir), READING_KEY)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns that contain nulls in each source."""
    return union_with_label(
        {
            name: count_required_nulls(
                read(spark, data_dir, name), _REQUIRED_COLUMNS[name]
            )
            for name in _REQUIRED_COLUMNS
        }
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row in the sources of a full reload."""
    return union_all(
        find_missing_parents(
            read(spark, data_dir, child),
            column,
            read(spark, data_dir, parent).select("t_id"),
        ).select(lit(child).alias("table_name"), "*")
        for child, column, parent in _FOREIGN_KEYS
    )


def check_shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate keys that collide across tables, now or after their sources are loaded."""
    sources = read_keys(spark, data_dir, *RELOAD_SOURCES.values())
    incoming = {table: sources[source] for table, source in RELOAD_SOURCES.items()}
    return find_key_collisions(read_keys(spark, data_dir, *CADASTRE.names), incoming)


def load_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the reading model rows an append would reject and return them with all reasons."""
    model = read(spark, data_dir, "reading_mirror")
    report = report_violations(working_copy(spark, data_dir), "readings", model)
    return report.select(
        "t_id", *READING_KEY, "amount", "verified", "origin", "reasons"
    )


def check_column_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in any catalog schema that prevent a mirror from loading into its target."""
    return find_binding_problems(read(spark, data_dir, "catalog_columns"))


def conflict_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile candidate merge keys for upserting the reading model."""
    candidate_keys = [
        ["t_id"],
        ["spring", "metric"],
        ["spring", "measured_at"],
        READING_KEY,
    ]
    return profile_keys(*_read_readings_and_model(spark, data_dir), candidate_keys)


def reconcile_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the readings with their model by surrogate key, listing mismatched columns."""
    columns = [*READING_KEY, "amount", "verified", "origin"]
    return reconcile(*_read_readings_and_model(spark, data_dir), ["t_id"], columns)


def _read_readings_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "readings"), read(spark, data_dir, "reading_mirror")
