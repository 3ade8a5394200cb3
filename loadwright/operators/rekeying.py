"""Remap the working keys of models, including foreign keys, to the target's surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadwright.counter import KeyCounter
from loadwright.definitions import KEY
from loadwright.operators.numbering import assign_keys, fill_missing_keys
from loadwright.operators.relations import lookup
from loadwright.operators.sizing import prefilter_stored_rows
from loadwright.operators.skew import HotKeyProvider, skew_aware_lookup
from loadwright.sources.scratch import stage

WORKING_KEY = "_working_key"


def rekey(
    df: DataFrame,
    counter: KeyCounter,
    stored: DataFrame | None = None,
    on: Sequence[str] = (),
    key: str = KEY,
) -> DataFrame:
    """Rename the key column to `WORKING_KEY` and assign each row its target surrogate key.

    Rows that match a `stored` row on the natural key `on` reuse its key. Unmatched rows are
    assigned new keys in working key order.
    """
    df = df.withColumnRenamed(key, WORKING_KEY)
    if stored is None:
        return assign_keys(df, counter, [WORKING_KEY], key)
    return fill_missing_keys(
        stage(lookup_stored_keys(df, stored, on, key)), counter, [WORKING_KEY], key
    )


def lookup_stored_keys(
    df: DataFrame, stored: DataFrame, on: Sequence[str], key: str = KEY
) -> DataFrame:
    """Add the surrogate key of the stored row with the same natural key, or null if none matches."""
    stored_keys = (
        prefilter_stored_rows(stored, df, on).groupBy(*on).agg(F.min(key).alias(key))
    )
    return lookup(df, stored_keys, on)


def translate(
    df: DataFrame,
    foreign_key: str,
    key_map: DataFrame,
    hot_key_provider: HotKeyProvider | None = None,
) -> DataFrame:
    """Remap a foreign key using (working key, target key) pairs. Unmapped values become null."""
    return (
        skew_aware_lookup(
            df,
            key_map.toDF("_from", "_to"),
            {"_from": col(foreign_key)},
            hot=hot_key_provider,
        )
        .withColumn(foreign_key, col("_to"))
        .drop("_to")
    )
