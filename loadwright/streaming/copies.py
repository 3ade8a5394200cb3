"""Deduplicate streaming messages by sequence number.

Previously seen sequence numbers are stored in a side table that is committed with the data.
Streaming `dropDuplicates` would send every duplicate of a message to a single task. This module
uses batch aggregation instead, so heavily duplicated messages are combined before the shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from loadwright.functions.predicates import first_label
from loadwright.operators.key_filter import join_with_bloom_filter
from loadwright.operators.relations import distinct_rows
from loadwright.operators.rules import NULL_SEQUENCE
from loadwright.operators.screening import REASONS
from loadwright.operators.sizing import is_broadcast, stage_if_large, filter_by_keys
from loadwright.operators.skew import hottest, skew_aware_lookup
from loadwright.plans.quarantine import quarantine_rows
from loadwright.sources.parquet import (
    ROUTE,
    observe_flag_count,
    read_parquet,
    write_routed,
)
from loadwright.sources.scratch import stage
from loadwright.sources.target import TargetSchema


def filter_unseen_rows(
    target: TargetSchema, stream_name: str, batch_df: DataFrame, sequence_col: str
) -> tuple[DataFrame, DataFrame]:
    """Record the micro-batch's sequence numbers and return rows whose number is new or null.

    Also return the sequence numbers duplicated within the micro-batch, for `Binding.repeated`.
    """
    return _filter_unseen_rows(target, stream_name, batch_df, sequence_col)[:2]


def deduplicate_increment(
    target: TargetSchema, stream_name: str, batch_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Return distinct unseen rows. Rows without a sequence number go to the stream's quarantine."""
    unseen_df, _, has_null_sequence = _filter_unseen_rows(
        target, stream_name, batch_df, sequence_col
    )
    if has_null_sequence:
        null_sequence_df = batch_df.filter(isnull(sequence_col))
        quarantine_rows(
            target,
            stream_name,
            null_sequence_df.withColumn(REASONS, lit(NULL_SEQUENCE)),
        )
    return distinct_rows(unseen_df.filter(isnotnull(sequence_col)))


def _filter_unseen_rows(
    target: TargetSchema, stream_name: str, batch_df: DataFrame, sequence_col: str
) -> tuple[DataFrame, DataFrame, bool]:
    seen_table = f"{stream_name}.seen"
    counts_df = batch_df.groupBy(sequence_col).agg(count("*").alias("_copies"))
    target.add_side_table(seen_table, counts_df.schema)
    is_first_batch = not target.folders(seen_table)
    seen_df = target.read(seen_table).select(sequence_col)
    counts_df, get_null_count = observe_flag_count(
        counts_df.withColumn("_null", isnull(sequence_col)), "_null"
    )
    route = first_label({"several": col("_copies") > 1}, "one")
    routed_df = counts_df.select(sequence_col, "_copies", route.alias(ROUTE))
    unique_part, duplicate_part = parts = write_routed(
        routed_df, target.new_folder(seen_table), ["one", "several"]
    )
    for part in parts:
        target.attach(seen_table, part)
    duplicate_sequences_df = duplicate_part.rows.select(sequence_col)
    if is_first_batch:
        return batch_df, duplicate_sequences_df, bool(get_null_count())

    counts_df = read_parquet(
        target.spark, [part.path for part in parts if part.count], unique_part.schema
    )
    redelivered_df = stage(filter_by_keys(seen_df, counts_df.select(sequence_col)))
    get_hot_keys = partial(hottest, duplicate_part.rows, [sequence_col], "_copies")

    def drop_seen_rows(df: DataFrame) -> DataFrame:
        df = skew_aware_lookup(
            df,
            redelivered_df,
            {sequence_col: col(sequence_col)},
            "left_anti",
            hot=get_hot_keys,
        )
        return df if is_broadcast(redelivered_df) else stage_if_large(df)

    unseen_df = join_with_bloom_filter(
        batch_df, redelivered_df, [sequence_col], drop_seen_rows
    )
    return unseen_df, duplicate_sequences_df, bool(get_null_count())
