"""Assign consecutive surrogate keys without moving all rows to a single partition.

Rows are grouped into blocks: sorted range partitions or files. Each block is counted and allocated
a key range from the counter, then each task adds its block's offset to its local row positions.
Blocks are always read from materialized files, so a retried task produces the same keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from loadwright.counter import KeyCounter
from loadwright.definitions import KEY
from loadwright.sources.scratch import stage

# monotonically_increasing_id() stores the row position within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1
# `with_previous_value` limits each window partition to 2^12 rows plus one overlapping row.
_CHUNK_BITS = 12


def assign_keys(
    df: DataFrame, counter: KeyCounter, order_by: Sequence[str], key: str = KEY
) -> DataFrame:
    """Assign consecutive keys from the counter, sorting by `order_by` ascending with nulls last.

    The keys do not depend on input order or partitioning. Tied rows get adjacent keys.
    """
    return _assign_keys_from_offsets(
        _with_key_offsets(_stage_sorted_partitions(df, order_by), lambda: counter), key
    )


def assign_keys_in_file_order(
    df: DataFrame, counter: KeyCounter, key: str = KEY
) -> DataFrame:
    """Assign keys to rows read from Parquet files without a shuffle.

    Rows written from `sort_into_range_partitions` keep that sort order; others use file order.
    """
    position_columns = {
        "_block": col("_metadata.file_path"),
        "_position": col("_metadata.row_index"),
    }
    blocks = df if "_block" in df.columns else df.withColumns(position_columns)
    return _assign_keys_from_offsets(_with_key_offsets(blocks, lambda: counter), key)


def assign_keys_per_schema(
    df: DataFrame,
    schema_column: str,
    counters: Mapping[int, KeyCounter],
    order_by: Sequence[str],
    key: str = KEY,
) -> DataFrame:
    """Like `assign_keys`, but for multiple schemas: `schema_column` selects each row's counter.

    Unlike a window function, this distributes the rows of one large schema across many tasks.
    """
    blocks = _stage_sorted_partitions(df, [schema_column, *order_by])
    return _assign_keys_from_offsets(
        _with_key_offsets(blocks, counters.__getitem__, by=[schema_column]), key
    )


def fill_missing_keys(
    df: DataFrame, counter: KeyCounter, order_by: Sequence[str], key: str = KEY
) -> DataFrame:
    """Assign keys only to rows whose key is null."""
    numbered = assign_keys(df.filter(isnull(key)), counter, order_by, key)
    return df.filter(isnotnull(key)).unionByName(numbered)


def reserve_key_ranges(
    requests: DataFrame,
    counter: KeyCounter,
    order_by: Sequence[str],
    size: str = "key_count",
) -> DataFrame:
    """Reserve `size` consecutive keys for each row, from `first_key` to `last_key`, without gaps."""
    blocks = _with_key_offsets(
        _stage_sorted_partitions(requests, order_by), lambda: counter, size=size
    )
    running_total = F.sum(size).over(Window.partitionBy("_block").orderBy("_position"))
    return blocks.select(
        *requests.columns,
        (col("_offset") + (running_total - col(size))).alias("first_key"),
        (col("_offset") + (running_total - 1)).alias("last_key"),
    )


def with_previous_value(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the `value_column` of the previous row in the same group.

    Computes `lag` over fixed-size chunks so that it scales to groups of any size. The last row of
    each chunk is replicated into the next to carry its value across the boundary.
    """
    numbered = assign_keys(df, KeyCounter(), [*partition_by, *order_by], "_row")
    current_chunk = shiftright("_row", _CHUNK_BITS)
    next_row_chunk = shiftright(col("_row") + 1, _CHUNK_BITS)
    window = Window.partitionBy("_chunk", *partition_by).orderBy("_row")
    return (
        numbered.withColumn("_chunk", explode(sequence(current_chunk, next_row_chunk)))
        .withColumn(output_column, lag(value_column).over(window))
        .filter(col("_chunk") == current_chunk)
        .drop("_row", "_chunk")
    )


def sort_into_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows. Boundaries are sampled, so the result must be materialized."""
    sort_exprs = [asc_nulls_last(column) for column in order_by]
    # Break ties on the input partition ID, so that many equal rows can span multiple partitions.
    partitioned = (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*sort_exprs, "_input")
        .sortWithinPartitions(*sort_exprs)
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partition_id = spark_partition_id()
    return partitioned.select(
        *df.columns, partition_id.alias("_block"), position.alias("_position")
    )


def _stage_sorted_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return stage(sort_into_range_partitions(df, order_by))


def _with_key_offsets(
    blocks: DataFrame,
    get_counter: Callable[..., KeyCounter],
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Allocate a key range per block and add the `_offset` that converts row positions to keys.

    Only one row per block and counter is collected and broadcast.
    """
    group_columns = [*by, "_block"]
    key_count = (F.sum(size) if size else count("*")).alias("_size")
    block_stats = blocks.groupBy(group_columns).agg(
        key_count, F.min("_position").alias("_start")
    )
    block_records = [row.asDict() for row in block_stats.collect()]
    for block in sorted(block_records, key=lambda block: block["_block"]):
        counter = get_counter(*(block[name] for name in by))
        block["_offset"] = counter.take(block.pop("_size")) - block.pop("_start")
    offsets_schema = ArrayType(
        block_stats.select(*group_columns, col("_start").alias("_offset")).schema
    )
    offsets = inline(from_json(lit(json.dumps(block_records)), offsets_schema))
    return blocks.join(
        broadcast(blocks.sparkSession.range(0, 1, 1, 1).select(offsets)), group_columns
    )


def _assign_keys_from_offsets(blocks: DataFrame, key: str) -> DataFrame:
    numbered = blocks.withColumn(key, col("_offset") + col("_position"))
    return numbered.drop("_block", "_position", "_offset")
