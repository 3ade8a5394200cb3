"""Insert jobs for `springs` and `readings`. Each returns the resulting table unless noted."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from loadwright.cadastre.tables import (
    MESSAGES,
    SPRING_BY_NUMBER,
    SPRINGS,
    read,
    working_copy,
)
from loadwright.definitions import BASKETS, Field, Table
from loadwright.operators.relations import union_with_label, union_all
from loadwright.operators.rules import FAILED_BATCH
from loadwright.operators.screening import REASONS
from loadwright.operators.skew import skew_aware_lookup
from loadwright.plans.insert import (
    insert,
    report_violations,
    retry_refused,
    try_replace,
)
from loadwright.plans.intake import Binding
from loadwright.plans.quarantine import read_quarantine


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reading model to `readings`, preserving its surrogate keys."""
    target = working_copy(spark, data_dir)
    insert(target, "readings", read(spark, data_dir, "reading_mirror"))
    return target.read("readings")


def insert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `readings` with the reading model."""
    target = working_copy(spark, data_dir)
    insert(
        target,
        "readings",
        read(spark, data_dir, "reading_mirror"),
        truncate_target=True,
    )
    return target.read("readings")


def insert_with_generated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated feed messages with generated keys, looking up springs by `spring_no`."""
    target = working_copy(spark, data_dir)
    insert(target, "readings", read(spark, data_dir, "reading_feed"), binding=MESSAGES)
    return target.read("readings")


def insert_self_referencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the spring model with the self-referencing `feeds` foreign key enforced.

    Rejections cascade to any depth: a spring that references a rejected one is also rejected.
    Return one row per model row with its `reasons`, which is '' for loaded rows.
    """
    strict_table = replace(
        SPRINGS, fields=[replace(f, enforced=True) for f in SPRINGS.fields]
    )
    target = working_copy(spark, data_dir, strict_table)
    result = insert(target, "springs", read(spark, data_dir, "spring_mirror"))

    columns = ["t_id", "spring_no", "feeds", REASONS]
    loaded = result.added_rows.withColumn(REASONS, lit(""))
    return loaded.select(columns).union(result.refused_rows.select(columns))


def insert_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reading model as one atomic batch per origin and return per-batch statistics."""
    target = working_copy(spark, data_dir)
    result = insert(
        target, "readings", read(spark, data_dir, "reading_mirror"), batch="origin"
    )

    inserted = result.added_rows.select("origin", "t_id")
    return (
        union_all([inserted, result.refused_rows.select("origin", REASONS)])
        .groupBy("origin")
        .agg(
            count("*").alias("source_rows"),
            count_if(col(REASONS) != FAILED_BATCH).alias("bad_rows"),
            (count(REASONS) == 0).alias("is_loaded"),
            count("t_id").alias("rows_added"),
            F.max("t_id").alias("max_added_key"),
        )
    )


def insert_replace_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite `springs` unless a reading would be orphaned, and report the impact per basket."""
    target = working_copy(spark, data_dir)
    existing = target.read("springs")
    attempt = try_replace(target, "springs", read(spark, data_dir, "spring_mirror"))

    row_counts = union_all(
        [
            existing.selectExpr("t_basket", "1 AS rows_before"),
            attempt.offered.selectExpr("t_basket", "1 AS rows_offered"),
            attempt.lost.selectExpr(
                "t_basket", "1 AS lost_springs", "orphans AS orphaned_readings"
            ),
            target.read("springs").selectExpr("t_basket", "1 AS rows_after"),
        ]
    )
    count_columns = row_counts.columns[1:]
    totals = row_counts.groupBy("t_basket").agg(
        *(F.sum(c).alias(c) for c in count_columns)
    )
    return (
        target.read_keys(BASKETS)
        .toDF("t_basket")
        .join(totals, "t_basket", "left")
        .fillna(0, count_columns)
        .withColumn("is_replaced", lit(attempt.is_replaced))
    )


def retry_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with no matching spring, load new springs, then retry the messages.

    Return one row per quarantined message, with its spring key if the retry succeeded.
    """
    feed = read(spark, data_dir, "reading_feed")
    spring = Field("spring", "bigint", required=True, references="springs")
    messages = Table(
        "messages", [*Table.from_schema("feed", feed.schema).fields, spring], key=None
    )
    binding = Binding(parents_by=SPRING_BY_NUMBER)

    target = working_copy(spark, data_dir, messages)
    spring_nos = target.read("springs").select("spring_no")
    unmatched = skew_aware_lookup(
        feed, spring_nos, {"spring_no": col("spring_no")}, "left_anti"
    )
    report_violations(target, "messages", unmatched.distinct(), binding=binding)
    insert(target, "springs", read(spark, data_dir, "spring_mirror"))
    retry_refused(
        target, "messages", partial(insert, target, "messages", binding=binding)
    )

    by_status = {
        "released": target.read("messages"),
        "held": read_quarantine(target, "messages"),
    }
    return union_with_label(by_status, "place").select(
        "message_no",
        "spring_no",
        (col("place") == "released").alias("is_released"),
        "spring",
    )
