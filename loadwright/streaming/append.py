"""Append a stream of messages to a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.plans.insert import insert
from loadwright.plans.intake import BY_NAME, Binding
from loadwright.sources.target import TargetSchema
from loadwright.streaming.copies import filter_unseen_rows
from loadwright.streaming.runner import StreamOptions, start_load


def append_stream(
    target: TargetSchema,
    table: str,
    stream_df: DataFrame,
    sequence_col: str,
    options: StreamOptions,
    *,
    binding: Binding = BY_NAME,
) -> StreamingQuery:
    """Insert each message once, deduplicating on `sequence_col` however late duplicates arrive.

    Messages with a null sequence number are rejected, as are conflicting messages that share a
    sequence number within a micro-batch.
    """
    binding = replace(binding, sequence=sequence_col)

    def load_batch(batch_df: DataFrame) -> None:
        unseen_df, duplicate_sequences_df = filter_unseen_rows(
            target, options.name, batch_df, sequence_col
        )
        insert(
            target,
            table,
            unseen_df,
            binding=replace(binding, repeated=duplicate_sequences_df),
        )

    return start_load(target, stream_df, load_batch, options)
