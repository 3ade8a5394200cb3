"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, greatest, lit

from loadwright.functions.conversion import convert
from loadwright.functions.predicates import has_null


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    `on` lists the shared join keys, or maps the lookup table's keys to expressions over `df`.
    The result has the columns of `df` and the non-key columns of `lookup_df`.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits a hot key's partition across tasks, but only if no step before or after the join reuses
    its shuffle, as a groupBy on the same key would. Joining on `greatest(key, key)`, which Spark
    does not recognise as the key, forces dedicated shuffles for the join. If the key is unique on
    both sides, prefer a plain join, which can reuse shuffles.
    """
    left_keys = on.values() if isinstance(on, Mapping) else on
    right_keys = {f"_lookup_{name}": greatest(name, name) for name in on}
    value_columns = (column for column in lookup_df.columns if column not in on)
    right_df = lookup_df.select(
        *(key.alias(name) for name, key in right_keys.items()), *value_columns
    )
    key_pairs = (
        (greatest(key, key), col(name)) for key, name in zip(left_keys, right_keys)
    )
    condition = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return df.join(right_df, condition, how).drop(*right_keys)


def cast_to_table_types(
    table_df: DataFrame, df: DataFrame, on: Mapping[str, Column]
) -> dict[str, Column]:
    """Cast expressions over `df` to the table's column types, using the same rules as an insert."""
    source_schema = df.select(*on.values()).schema
    target_schema = table_df.select(*on).schema
    return {
        name: convert(value, source.dataType, target.dataType)
        for (name, value), source, target in zip(
            on.items(), source_schema, target_schema
        )
    }


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Unlike `distinct`, this supports map columns."""
    return df.groupBy(*df.columns).agg(count("*").alias("_copies")).drop("_copies")


def distinct_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct keys, excluding those that contain a null."""
    return df.select(*on).filter(~has_null(on)).distinct()


def deduplicate_with_counts(
    df: DataFrame, on: Sequence[str], count_column: str
) -> DataFrame:
    """Return an arbitrary row per non-null key, with the key's row count in `count_column`."""
    value_columns = [column for column in df.columns if column not in on]
    return (
        df.filter(~has_null(on))
        .groupBy(*on)
        .agg(
            count("*").alias(count_column),
            *(first(column).alias(column) for column in value_columns),
        )
        .select(*df.columns, count_column)
    )


def filter_unique_key_rows(df: DataFrame, *keys: Sequence[str]) -> DataFrame:
    """Return the rows for which every given key is unique and contains no nulls."""
    first_key, *other_keys = keys
    unique_df = (
        deduplicate_with_counts(df, first_key, "_holders")
        .filter("_holders = 1")
        .drop("_holders")
    )
    for key in other_keys:
        unique_df = unique_df.join(
            filter_unique_key_rows(df.select(*key), key), list(key), "left_semi"
        )
    return unique_df.select(df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that labels each row with the name of its input."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
