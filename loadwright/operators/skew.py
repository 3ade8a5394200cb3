"""Lookups on join keys that are likely to be skewed, such as a parent key with many children.

Adaptive query execution detects skew from compressed sizes, and sees only average sizes once there
are thousands of partitions. It can therefore miss a hot key, especially one with identical rows.
These lookups detect hot keys by row count and salt them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadwright.functions.predicates import has_null
from loadwright.operators.relations import cast_to_table_types, lookup
from loadwright.operators.sizing import is_broadcast, is_small

# Keys with at least this fraction of the rows are salted, so there are at most 200 of them.
_HOT_KEY_FRACTION = 0.005
_MIN_HOT_KEY_ROWS = 1000

# Returns the hashes of the hot keys. Only called if the join will shuffle.
HotKeyProvider = Callable[[], list[int]]


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    how: str = "left",
    null_safe: bool = False,
    hot: HotKeyProvider | None = None,
) -> DataFrame:
    """Run a `lookup` that salts hot keys by input partition to keep their rows distributed.

    Keys are compared and hashed in the lookup table's types. If the join will shuffle and `hot` is
    not given, `df` is first scanned for hot keys. This affects performance only, not the result.
    If the lookup table has several rows for a hot key, each is replicated to every salt.
    """
    on = cast_to_table_types(lookup_df, df, on)
    if is_small(df) or is_broadcast(lookup_df):
        return lookup(df, lookup_df, on, how, null_safe)
    if "collate" in lookup_df.select(*on).schema.simpleString():
        # Strings that are equal under a collation may have different hashes.
        return lookup(df, lookup_df, on, how, null_safe)
    hot_hashes = hot() if hot else find_hot_keys(df, {"key": on.values()})["key"]
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # A retried task reads the same partition, so it assigns its rows the same salt.
    is_unmatchable = has_null(() if null_safe else on.values())
    needs_salt = xxhash64(*on.values()).isin(hot_hashes) | is_unmatchable
    salt = when(needs_salt, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(
        lit(0), when(xxhash64(*on).isin(hot_hashes), num_salts - 1).otherwise(0)
    )
    return lookup(
        df.withColumn("_salt", salt),
        lookup_df.withColumn("_salt", explode(all_salts)),
        {**on, "_salt": col("_salt")},
        how,
        null_safe,
    ).drop("_salt")


def find_hot_keys(
    df: DataFrame, keys: Mapping[str, Iterable[Column]]
) -> dict[str, list[int]]:
    """Return the hashes of the hot values of each key, using a single scan."""
    hashes_df = df.select(*(xxhash64(*key).alias(name) for name, key in keys.items()))
    return dict(zip(keys, hashes_df.freqItems(list(keys), _HOT_KEY_FRACTION).first()))


def hottest(
    key_counts: DataFrame, key: Iterable[Column | str], count: str
) -> list[int]:
    """Return the hashes of the hot values of a key, using precomputed row counts."""
    hot_keys = key_counts.filter(col(count) >= _MIN_HOT_KEY_ROWS).select(
        xxhash64(*key), count
    )
    return [
        row[0]
        for row in hot_keys.orderBy(desc(count)).take(round(1 / _HOT_KEY_FRACTION))
    ]


def flag_membership(
    df: DataFrame,
    value: Column,
    members_df: DataFrame,
    flag_column: str,
    hot: HotKeyProvider | None = None,
) -> DataFrame:
    """Add a flag for whether `value` is in `members_df`, a single column without duplicates."""
    lookup_df = members_df.toDF("_member").withColumn(flag_column, lit(True))
    joined_df = skew_aware_lookup(df, lookup_df, {"_member": value}, hot=hot)
    return joined_df.withColumn(flag_column, isnotnull(flag_column))
