"""Streaming jobs over `reading_feed` and `spring_patches`.

Each job replays its sources in full over several increments, restarting the query between them,
and returns the output after the last increment has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from loadwright.cadastre.tables import (
    MESSAGE_KEY,
    MESSAGES,
    PATCHES,
    READING_KEY,
    READINGS,
    SPRING_BY_NUMBER,
    SPRING_KEY,
    read,
    working_copy,
)
from loadwright.cadastre.upserts.jobs import patched_springs
from loadwright.definitions import BASKETS, Field, Table
from loadwright.functions.predicates import first_label
from loadwright.operators.relations import union_with_label
from loadwright.plans.intake import Binding
from loadwright.sources.target import TargetSchema
from loadwright.streaming.append import append_stream
from loadwright.streaming.parents_first import ParentGate
from loadwright.streaming.replay import replay
from loadwright.streaming.reports import (
    read_report,
    watch_repeated_keys,
    watch_violations,
)
from loadwright.streaming.runner import StreamOptions
from loadwright.streaming.upsert import upsert_stream

# Stores every measurement as reported, including corrections, so it has no natural key.
REPORTED_READINGS = Table(
    "reported_readings",
    [Field("message_no", "bigint"), *(f for f in READINGS.fields if f.name != "note")],
)


def stream_append_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid message to `REPORTED_READINGS` exactly once, with a generated key."""
    table = REPORTED_READINGS.name
    options = StreamOptions("append_feed")
    binding = Binding(unstored=["sent_at"], parents_by=SPRING_BY_NUMBER)

    def start(target: TargetSchema, feed: DataFrame) -> StreamingQuery:
        return append_stream(
            target, table, feed, "message_no", options, binding=binding
        )

    initial_target = working_copy(spark, data_dir, REPORTED_READINGS)
    return replay(initial_target, start, read(spark, data_dir, "reading_feed")).read(
        table
    )


def stream_upsert_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patch stream into `springs`, treating `origin` as insert-only."""
    options = StreamOptions("upsert_patches")

    def start(target: TargetSchema, patches: DataFrame) -> StreamingQuery:
        return upsert_stream(
            target,
            "springs",
            patches,
            SPRING_KEY,
            "patch_no",
            options,
            "origin",
            binding=PATCHES,
        )

    initial_target = working_copy(spark, data_dir)
    first_new_key = initial_target.keys.next_key
    final_target = replay(
        initial_target, start, read(spark, data_dir, "spring_patches")
    )
    return patched_springs(final_target, first_new_key)


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert measurements and corrections into `readings`. `stored_t_id` is null for new rows."""
    options = StreamOptions("upsert_feed")

    def start(target: TargetSchema, feed: DataFrame) -> StreamingQuery:
        return upsert_stream(
            target,
            "readings",
            feed,
            READING_KEY,
            "message_no",
            options,
            "origin",
            binding=MESSAGES,
        )

    initial_target = working_copy(spark, data_dir)
    existing_key = when(col("t_id") < initial_target.keys.next_key, col("t_id"))
    final_target = replay(initial_target, start, read(spark, data_dir, "reading_feed"))
    return final_target.read("readings").withColumn("stored_t_id", existing_key)


def stream_parents_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each message until its spring exists or arrives in a patch with a registered basket.

    Return one row per `spring_no` in the feed, with its released and waiting message counts.
    """

    def create_gate(target: TargetSchema) -> ParentGate:
        return ParentGate(target, "springs", "spring_no", StreamOptions("feed_gate"))

    def start(
        target: TargetSchema, patches: DataFrame, feed: DataFrame
    ) -> StreamingQuery:
        matched = patches.join(
            target.read_keys(BASKETS).toDF("t_basket"), "t_basket", "left_semi"
        )
        return create_gate(target).start(matched, feed, "message_no")

    sources = read(spark, data_dir, "spring_patches"), read(
        spark, data_dir, "reading_feed"
    )
    gate = create_gate(replay(working_copy(spark, data_dir), start, *sources))

    by_status = {
        "released": gate.released,
        "waiting": gate.waiting,
        "arrived": gate.arrived,
    }
    source_conditions = {"patch": col("arrived") > 0, "stored": col("released") > 0}
    return (
        union_with_label(
            {status: df.select("spring_no") for status, df in by_status.items()},
            "place",
        )
        .groupBy("spring_no")
        .agg(*(count_if(col("place") == status).alias(status) for status in by_status))
        .filter("released + waiting > 0")
        .select(
            "spring_no",
            first_label(source_conditions, "unknown").alias("known_from"),
            col("released").alias("released_messages"),
            col("waiting").alias("waiting_messages"),
        )
    )


def stream_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measurements that appear in more than one message, ignoring redeliveries."""
    options = StreamOptions("repeated_measurements")

    def start(target: TargetSchema, feed: DataFrame) -> StreamingQuery:
        return watch_repeated_keys(target, feed, MESSAGE_KEY, "message_no", options)

    final_target = replay(
        working_copy(spark, data_dir), start, read(spark, data_dir, "reading_feed")
    )
    return read_report(final_target, options)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all feed rows, and those with a missing value or unknown spring, per day and origin."""
    options = StreamOptions("feed_monitor")
    group_by = ["sent_on", "origin"]

    def start(target: TargetSchema, feed: DataFrame) -> StreamingQuery:
        dated = feed.withColumn("sent_on", col("sent_at").cast("date"))
        return watch_violations(
            target,
            "readings",
            dated,
            group_by,
            "message_no",
            options,
            parents_by=SPRING_BY_NUMBER,
        )

    final_target = replay(
        working_copy(spark, data_dir), start, read(spark, data_dir, "reading_feed")
    )
    return read_report(final_target, options)
