"""Jobs that compute upsert results and change history without modifying the cadastre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when, zeroifnull

from loadwright.cadastre.tables import READING_KEY, SPRING_KEY, SPRINGS, read
from loadwright.operators.binding import align
from loadwright.operators.comparison import count_column_effects, preview_upsert
from loadwright.operators.merge import merge_rows
from loadwright.operators.patches import build_change_log, compact
from loadwright.operators.relations import filter_unique_key_rows

_PATCHED_COLUMNS = ["t_basket", "spring_name", "flow_lpm", "in_use", "note"]


def upsert_whole_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the model's geometries, arrays and structs into `springs`, replacing whole values."""
    columns = ["t_id", "geom", "uses", "keeper"]
    model = filter_unique_key_rows(
        read(spark, data_dir, "spring_mirror").select(columns), ["t_id"]
    )
    return merge_rows(read(spark, data_dir, "springs").select(columns), model, ["t_id"])


def upsert_keep_on_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all patches into `springs` without validation. Nulls never overwrite values."""
    patches = _read_numbered_patches(spark, data_dir, *_PATCHED_COLUMNS)
    existing = read(spark, data_dir, "springs").select(*SPRING_KEY, *_PATCHED_COLUMNS)
    return merge_rows(existing, compact(patches, SPRING_KEY, "patch_no"), SPRING_KEY)


def upsert_protected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the model's names into `springs` without updating the identifying columns.

    Surrogate key, transfer identifier and origin are insert-only, even if currently null.
    """
    protected = ["t_id", "t_ili_tid", "origin"]
    columns = [*SPRING_KEY, *protected, "spring_name"]
    model = filter_unique_key_rows(
        read(spark, data_dir, "spring_mirror").select(columns), SPRING_KEY
    )
    return merge_rows(
        read(spark, data_dir, "springs").select(columns), model, SPRING_KEY, protected
    )


def upsert_unprotected_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on `spring_no` without protecting `t_id`, and count the resulting orphaned readings."""
    columns = [*SPRING_KEY, "t_id", "origin"]
    model = read(spark, data_dir, "spring_mirror").select(columns)
    model = filter_unique_key_rows(model, SPRING_KEY).union(
        model.filter(isnull("spring_no"))
    )
    existing = read(spark, data_dir, "springs").select(
        *columns, col("t_id").alias("old_t_id")
    )

    counts = (
        read(spark, data_dir, "readings")
        .groupBy(col("spring").alias("old_t_id"))
        .count()
    )
    orphan_count = zeroifnull(when(col("t_id") != col("old_t_id"), col("count")))
    merged = merge_rows(existing.join(counts, "old_t_id", "left"), model, SPRING_KEY)
    return merged.select(*existing.columns, orphan_count.alias("stranded_readings"))


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action and changed columns per `spring_no` for an upsert of the spring model."""
    columns = ["t_basket", "spring_name", "kind", "flow_lpm", "note"]
    model = align(read(spark, data_dir, "spring_mirror"), SPRINGS)
    return preview_upsert(read(spark, data_dir, "springs"), model, SPRING_KEY, columns)


def upsert_column_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that an upsert of the reading model would keep or overwrite."""
    return count_column_effects(
        read(spark, data_dir, "readings"),
        read(spark, data_dir, "reading_mirror"),
        READING_KEY,
        columns=["t_id", "origin", "amount", "verified"],
        protect=["t_id", "origin"],
    )


def compact_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the patch log to one row per spring, with its patch count and latest patch number."""
    patches = _read_numbered_patches(spark, data_dir, *_PATCHED_COLUMNS, "origin")
    aggregates = {"patch_count": count("*"), "last_patch_no": F.max("patch_no")}
    return compact(
        patches.distinct(), SPRING_KEY, "patch_no", protect=["origin"], extra=aggregates
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patch's changes to a spring's name, flow or `in_use`, with old and new values."""
    return build_change_log(
        read(spark, data_dir, "springs"),
        read(spark, data_dir, "spring_patches"),
        SPRING_KEY,
        sequence="patch_no",
        columns=["spring_name", "flow_lpm", "in_use"],
    )


def _read_numbered_patches(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    patches = read(spark, data_dir, "spring_patches").filter(isnotnull("spring_no"))
    return patches.select(*SPRING_KEY, "patch_no", *columns)
