"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from loadwright.session import overridden
from loadwright.sources.parquet import read_parquet
from loadwright.sources.scratch import new_scratch_path, scratch_scope

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# A hash table with this many 64-bit keys takes about 100 MB.
_MAX_BROADCAST_KEYS = 2_000_000


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_columns(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols` without name collisions."""
    return rows.select(
        struct("*").alias("row"), *(v.alias(k) for k, v in temp_cols.items())
    )


def unpack_columns(rows: DataFrame, /, **output_cols: Column) -> DataFrame:
    """Reverse `pack_columns` and append `output_cols`, replacing columns of the same name."""
    names = {name.lower(): name for name in rows.schema["row"].dataType.names}
    columns = {
        lower_name: col("row")[name].alias(name) for lower_name, name in names.items()
    }
    columns |= {name: value.alias(name) for name, value in output_cols.items()}
    return rows.select(*columns.values())


def materialise_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise a multi-step job's result, then clean up its staged data and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), overridden(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = build()
        result_df.write.parquet(path)
    return read_parquet(spark, [path], result_df.schema)


def filter_by_key(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join on `key`, broadcasting up to two million keys to avoid shuffling text."""
    keys = keys.select("key")
    return rows.join(
        broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys, "key", how
    )


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to `size` distinct training rows, regardless of partitioning.

    A hash prefilter keeps about twice that many rows, so each task need not send `size` rows.
    """
    row_hash = xxhash64(*rows.columns)
    sampled_df = rows.filter(pmod(row_hash, max(rows.count() // (2 * size), 1)) == 0)
    return sampled_df.distinct().orderBy(row_hash, *rows.columns).limit(size)
