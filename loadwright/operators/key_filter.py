"""Bloom filter pruning, to avoid shuffling rows that cannot match.

When a key set is too large to broadcast, it is aggregated into a Bloom filter of at most 32 MB,
which is broadcast instead. The filter has no false negatives, but its false positive rate rises as
it saturates. An exact operation always follows, so results are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from loadwright.operators.relations import union_all
from loadwright.operators.sizing import allows_broadcast, is_broadcast, is_small
from loadwright.sources.scratch import stage

Transform = Callable[[DataFrame], DataFrame]

# Each key sets three bits in one 64-bit word. Six keys per word yield about 2% false positives.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 6
_WORDS_PER_BLOCK = 128
_MOST_BLOCKS = 1 << 15
_PASSES_FILTER = "_passes_filter"


def likely_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows that match the materialized `keys`. Matching is null-safe."""
    if not _should_use_bloom_filter(rows, keys):
        return rows
    # Stage the result, or Spark would push a subsequent semi join below the Bloom filter.
    return stage(
        _flag_bloom_matches(rows, keys).filter(_PASSES_FILTER).drop(_PASSES_FILTER)
    )


def apply_with_bloom_filter(
    rows: DataFrame, keys: DataFrame, transform: Transform
) -> DataFrame:
    """Apply `transform` to the `likely_rows`. Other rows bypass it, with nulls in added columns."""
    if not _should_use_bloom_filter(rows, keys):
        return transform(rows)
    flagged = _flag_bloom_matches(rows, keys)
    might_match = col(_PASSES_FILTER)
    candidates, unmatched = (
        flagged.filter(cond).drop(_PASSES_FILTER)
        for cond in (might_match, ~might_match)
    )
    return union_all([transform(candidates), unmatched])


def join_with_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str], join: Transform
) -> DataFrame:
    """Run a left or anti join to a materialized table, using a Bloom filter if it would shuffle."""
    return (
        join(rows)
        if is_broadcast(table)
        else apply_with_bloom_filter(rows, table.select(*on), join)
    )


def _should_use_bloom_filter(rows: DataFrame, keys: DataFrame) -> bool:
    """Check whether a Bloom filter is both safe and worthwhile.

    Equal values are only guaranteed equal hashes if they have the same type and no collation.
    """
    row_schema, key_schema = (
        df.select(keys.columns).schema.simpleString() for df in (rows, keys)
    )
    is_hash_compatible = row_schema == key_schema and "collate" not in row_schema
    return is_hash_compatible and allows_broadcast(rows) and not is_small(rows)


def _flag_bloom_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    block_count = min(
        keys.count() // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1, _MOST_BLOCKS
    )
    word_count = block_count * _WORDS_PER_BLOCK
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), word_count)
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_position)
        )

    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
    blocks = stage(
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(rows.sparkSession.range(word_count).withColumn("bits", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _WORDS_PER_BLOCK).alias("_filter_block"))
        .agg(sorted_words.alias("_filter_words"))
    )
    bits = get("_filter_words", (word_index % _WORDS_PER_BLOCK).cast("int"))
    join_condition = floor(word_index / _WORDS_PER_BLOCK) == col("_filter_block")
    return (
        rows.join(broadcast(blocks), join_condition, "left")
        .withColumn(_PASSES_FILTER, bits.bitwiseAND(mask) == mask)
        .drop(*blocks.columns)
    )
