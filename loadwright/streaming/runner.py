"""Run streaming loads with exactly-once semantics.

Each micro-batch ID is committed atomically with the rows, keys and rejections that it produced.
If a micro-batch is redelivered after a restart, it is identified by its ID and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwright.errors import ConflictError
from loadwright.plans.intake import loading
from loadwright.sources.target import MAX_PARTITIONS, TargetSchema


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming load.

    `name` identifies the load across restarts; its checkpoint is stored under the target root.
    Without a trigger `interval` such as '1 minute', the load processes available data and stops.
    Keyed state is hash-partitioned into `state_partitions`, which defaults to the session's shuffle
    partition count and is fixed when the load first starts.
    """

    name: str
    interval: str | None = None
    state_partitions: int | None = None

    def partition_by(self, spark: SparkSession, key_cols: Sequence[str]) -> str:
        num_partitions = self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        quoted_cols = ", ".join(f"`{column}`" for column in key_cols)
        return f"pmod(xxhash64({quoted_cols}), {min(num_partitions, MAX_PARTITIONS)})"


def start_load(
    target: TargetSchema,
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls `load_batch` on each micro-batch. The stream must be stateless."""
    progress_key = f"stream.{options.name}"

    def load_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = target.progress.get(progress_key, -1)
        if batch_id < last_batch_id:
            raise ConflictError(
                f"the checkpoint of {options.name!r} is older than its target"
            )
        if batch_id > last_batch_id:
            with loading(target):
                load_batch(_rebind_to_session(batch_df, target.spark))
                target.progress[progress_key] = batch_id

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(load_batch_once)
        .option("checkpointLocation", f"{target.root}/_streams/{options.name}")
        .trigger(**trigger)
        .start()
    )


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to the caller's session, since the stream's has its own settings."""
    view_name = f"increment_{uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
