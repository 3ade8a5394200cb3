"""Replay stored tables as streams to backfill a streaming load or test its restart behavior."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery

from loadwright.sources.filesystem import move
from loadwright.sources.parquet import ROUTE, write_routed
from loadwright.sources.scratch import new_scratch_path, scratch_scope
from loadwright.sources.target import TargetSchema


class Replay:
    """Replays a Parquet table as a file stream, batching rows by their position in each file."""

    def __init__(self, table_df: DataFrame, num_batches: int):
        self._spark = table_df.sparkSession
        self._inbox = new_scratch_path(self._spark)
        row_index = col("_metadata.row_index")
        max_rows_per_file = (
            table_df.select(row_index).agg(F.max("row_index")).first()[0] or 0
        ) + 1
        batch_id = floor(row_index * num_batches / max_rows_per_file).cast("string")
        self._undelivered = write_routed(
            table_df.withColumn(ROUTE, batch_id),
            new_scratch_path(self._spark),
            [str(i) for i in range(num_batches)],
        )
        self.stream = self._spark.readStream.schema(table_df.schema).parquet(
            f"{self._inbox}/*"
        )

    def deliver_next(self) -> None:
        part = self._undelivered.pop(0)
        if part.count:
            move(self._spark, part.path, f"{self._inbox}/{len(self._undelivered)}")


def replay(
    target: TargetSchema,
    start_query: Callable[..., StreamingQuery],
    *table_dfs: DataFrame,
    num_batches: int = 3,
) -> TargetSchema:
    """Replay tables through a streaming load and return the updated target.

    `start_query` takes the target and one stream per table, and starts a query that stops after
    processing all available data. It is called again for each micro-batch, using only the state
    committed so far.
    """
    with scratch_scope(target.spark):
        sources = [Replay(table_df, num_batches) for table_df in table_dfs]
        for _ in range(num_batches):
            for source in sources:
                source.deliver_next()
            start_query(
                target, *(source.stream for source in sources)
            ).awaitTermination()
            target = target.open(target.spark, target.root)
    return target
