"""Upsert jobs for `springs` and `readings`. Unless noted, each job returns the updated table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    input_file_name,
    isnull,
    lit,
    trunc,
    when,
    zeroifnull,
)

from loadwright.cadastre.tables import (
    PATCHES,
    READING_KEY,
    READINGS,
    SPRING_KEY,
    SPRINGS,
    next_key,
    read,
    working_copy,
)
from loadwright.definitions import LOAD_TIME, NEW_UUID, Field, SchemaDefinition, Table
from loadwright.operators.binding import names_except
from loadwright.operators.relations import filter_unique_key_rows, union_all
from loadwright.plans.insert import insert
from loadwright.plans.upsert import failed_batches, upsert, upsert_patches
from loadwright.sources.scratch import new_scratch_path
from loadwright.sources.target import TargetSchema

# Raw, unvalidated readings, each with a UUID and an ingestion timestamp.
STAMPED_READINGS = Table(
    "stamped_readings",
    [
        *(
            (
                Field(f.name, f.type, default_sql=LOAD_TIME)
                if f.name == "measured_at"
                else Field(f.name, f.type, default=f.default)
            )
            for f in READINGS.fields
        ),
        Field("t_ili_tid", "string", default_sql=NEW_UUID),
        Field("created_at", "timestamp_ntz", default_sql=LOAD_TIME),
    ],
)
MONTHLY_READINGS = Table(
    "monthly_readings",
    [replace(field, references=None) for field in READINGS.fields],
    partition_by="year(measured_at) * 100 + month(measured_at)",
)


def upsert_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reading model on `t_id`, with no protected columns.

    An update may change a reading's spring, metric or time unless the resulting natural key
    conflicts with another reading.
    """
    target = working_copy(spark, data_dir)
    upsert(target, "readings", read(spark, data_dir, "reading_mirror"), "t_id")
    return target.read("readings")


def upsert_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the spring model on cadastre number, preserving existing `t_id` and `origin` values.

    All columns are written, but the returned DataFrame omits the geometry and nested columns.
    """
    target = working_copy(spark, data_dir)
    model_df = read(spark, data_dir, "spring_mirror")
    upsert(target, "springs", model_df, SPRING_KEY, protect=["t_id", "origin"])
    scalar_columns = names_except(
        SPRINGS.columns, [*SPRING_KEY, "geom", "uses", "keeper"]
    )
    return target.read("springs").select(*SPRING_KEY, *scalar_columns)


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reading model on spring, metric and time; always insert rows with a null time."""
    target = working_copy(spark, data_dir)
    model_df = read(spark, data_dir, "reading_mirror")
    upsert(target, "readings", model_df, READING_KEY, protect=["t_id", "origin"])
    return target.read("readings")


def upsert_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reading model twice without its surrogate keys and return row counts per pass.

    The second pass changes no existing rows and only reinserts readings with a null timestamp.
    """
    target = working_copy(spark, data_dir)
    model_df = read(spark, data_dir, "reading_mirror").drop("t_id")
    summaries = []
    for pass_no in (1, 2):
        result = upsert(target, "readings", model_df, READING_KEY)
        counts = {
            "rows_refused": result.refused,
            "rows_matched": result.matched,
            "rows_inserted": result.inserted,
            "rows_changed": result.changed,
        }
        summary_df = target.read("readings").agg(
            lit(pass_no).alias("pass_no"),
            *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
            F.count("*").alias("rows_after"),
            next_key(target),
        )
        summaries.append(summary_df)
    return union_all(summaries)


def upsert_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending patch batches in order, rejecting any batch that contains an invalid row.

    Failed batches and their rejection reasons are written to a side table of `springs`.
    """
    target = working_copy(spark, data_dir)
    first_new_key = target.keys.next_key
    with target.publishing():
        result = upsert_patches(
            target,
            "springs",
            read(spark, data_dir, "spring_patches"),
            SPRING_KEY,
            sequence="batch_no",
            protect="origin",
            binding=PATCHES,
            strict_batches=True,
        )
        report_df = failed_batches(result.refused_rows, "batch_no")
        target.add_side_table("springs.failed_batches", report_df.schema)
        target.append("springs.failed_batches", report_df)
    return patched_springs(target, first_new_key)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each missing spring from its first valid patch, leaving existing springs unchanged."""
    target = working_copy(spark, data_dir)
    first_new_key = target.keys.next_key
    upsert_patches(
        target,
        "springs",
        read(spark, data_dir, "spring_patches"),
        SPRING_KEY,
        sequence="patch_no",
        protect=SPRINGS.columns,
        binding=PATCHES,
    )
    return patched_springs(target, first_new_key)


def load_with_computed_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings into `STAMPED_READINGS` and upsert the model; defaults apply only on insert.

    `first_tid` is the row's `t_ili_tid` after the initial insert and before the upsert.
    """
    target = _create_empty_target(spark, STAMPED_READINGS)
    name = STAMPED_READINGS.name
    insert(target, name, read(spark, data_dir, "readings"))
    initial_ids_df = target.read(name).select(
        "t_id", col("t_ili_tid").alias("first_tid")
    )
    upsert(target, name, read(spark, data_dir, "reading_mirror"), "t_id")
    joined_df = target.read(name).join(initial_ids_df, "t_id", "left")
    is_new = isnull("first_tid").alias("is_new")
    return joined_df.select(*STAMPED_READINGS.columns, is_new, "first_tid")


def upsert_small_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert manual corrections into readings, rewriting only the affected monthly partitions.

    Returns one row per month, with row counts before and after and the number of rewritten files.
    """
    target = _create_empty_target(spark, MONTHLY_READINGS)
    name = MONTHLY_READINGS.name
    with target.publishing():
        target.append(name, read(spark, data_dir, "readings"))
    before_df = target.read(name)
    fixes_df = read(spark, data_dir, "reading_fixes")
    upsert(target, name, fixes_df, "t_id")

    applied_df = filter_unique_key_rows(fixes_df, ["t_id"]).dropna(
        subset=MONTHLY_READINGS.required
    )
    snapshots_df = union_all(
        df.withColumns({"is_after": lit(is_after), "file": input_file_name()})
        for df, is_after in ((before_df, False), (target.read(name), True))
    ).join(applied_df.select("t_id", lit(True).alias("is_fixed")), "t_id", "left")
    is_after = col("is_after")
    month = trunc(col("measured_at").cast("date"), "month")
    file_stats_df = snapshots_df.groupBy(month.alias("month_start"), "file").agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        count_if(is_after & col("verified")).alias("verified_rows"),
        F.sum(when(is_after, col("amount"))).alias("amount"),
        F.count("is_fixed").alias("fixed"),
    )
    return file_stats_df.groupBy("month_start").agg(
        *(
            F.sum(column).alias(column)
            for column in ("rows_before", "rows_after", "verified_rows")
        ),
        zeroifnull(F.sum("amount")).cast("decimal(22,3)").alias("amount_sum"),
        (F.sum("fixed") > 0).alias("is_touched"),
        count_if(col("rows_before") > 0).alias("files_before"),
        count_if(col("rows_after") == 0).alias("files_rewritten"),
    )


def patched_springs(target: TargetSchema, first_new_key: int) -> DataFrame:
    """Return the `springs` columns affected by patches, with newly inserted rows flagged."""
    return target.read("springs").select(
        "spring_no",
        "t_id",
        "t_basket",
        "spring_name",
        "flow_lpm",
        "in_use",
        "origin",
        "review",
        "note",
        (col("t_id") >= first_new_key).alias("is_new"),
    )


def _create_empty_target(spark: SparkSession, table: Table) -> TargetSchema:
    return TargetSchema.create(
        spark, new_scratch_path(spark), SchemaDefinition([table])
    )
