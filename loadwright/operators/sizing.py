"""Size-based optimizations that avoid shuffling the large side of a join.

Spark starts shuffling one side of a join before it knows that the other is small. Staging the small
side first gives the planner its actual size. Spark still picks the join strategy: it broadcasts
inputs below its threshold and shuffles the rest. None of these optimizations changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from loadwright.operators.relations import distinct_keys, cast_to_table_types, lookup
from loadwright.sources.scratch import stage

# Minimum table-to-source size ratio at which an extra pass over the source is worthwhile.
_MIN_SIZE_RATIO = 8
# Types that round-trip through a string unchanged, in any time zone.
_LOSSLESS_STRING_CAST_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    DateType,
    TimestampNTZType,
)


def stage_for_join(df: DataFrame, table: DataFrame) -> DataFrame:
    """Stage `table` before it is joined to `df`, unless `df` is small enough to shuffle cheaply."""
    return table if is_small(df) else stage(table)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that will be read several times, unless it is cheap to recompute."""
    return df if is_small(df) else stage(df)


def prefilter_stored_rows(
    stored_df: DataFrame, source_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter stored rows to the source's keys if the source is much smaller; otherwise keep all."""
    if not is_lopsided(stored_df, source_df):
        return stored_df
    return filter_by_keys(stored_df, stage(distinct_keys(source_df, on)))


def filter_by_keys(
    stored_df: DataFrame,
    keys: DataFrame,
    prefilter: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the stored rows that match one of the staged `keys`.

    The keys are cast to the stored types, and their range is pushed down to the Parquet scan to
    skip row groups outside it. If the join will shuffle, `prefilter` is first called with the rows
    and the keys to drop rows that cannot match.
    """
    keys = keys.withColumns(
        cast_to_table_types(stored_df, keys, {name: col(name) for name in keys.columns})
    )
    candidate_df = (
        stored_df if is_small(stored_df) else _filter_by_key_range(stored_df, keys)
    )
    if prefilter and not is_broadcast(keys):
        candidate_df = prefilter(candidate_df, keys)
    return lookup(candidate_df, keys, keys.columns, "left_semi")


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size is within the session's broadcast threshold."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def is_lopsided(stored_df: DataFrame, source_df: DataFrame) -> bool:
    """Return whether the stored table is both large and much larger than the source."""
    return not is_small(stored_df) and _estimate_input_bytes(
        stored_df
    ) >= _MIN_SIZE_RATIO * _estimate_input_bytes(source_df)


def is_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's initial plan will broadcast the table, based on its size estimate."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(table)


def allows_broadcast(df: DataFrame) -> bool:
    return _get_broadcast_threshold(df) > 0


def _get_broadcast_threshold(df: DataFrame) -> int:
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return max(conf.autoBroadcastJoinThreshold(), 0)


def _filter_by_key_range(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter by literal key bounds, because Spark does not push down min and max subqueries."""
    fields = [
        field
        for field in keys.schema
        if isinstance(field.dataType, _LOSSLESS_STRING_CAST_TYPES)
    ]
    ranges = (
        array(F.min(field.name), F.max(field.name))
        .cast("array<string>")
        .cast("array<binary>")
        for field in fields
    )
    for field, bounds in zip(fields, keys.select(*ranges).first() or ()):
        low, high = (lit(bound).cast("string").cast(field.dataType) for bound in bounds)
        stored_df = stored_df.filter(col(field.name).between(low, high))
    return stored_df


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size, counting all branches of a union but only the left side of a join."""
    total_bytes = 0
    plans = [df._jdf.queryExecution().analyzed()]
    while plans:
        plan = plans.pop()
        leaves = plan.collectLeaves()
        children = plan.children()
        if leaves.size() == 1:
            total_bytes += int(leaves.head().stats().sizeInBytes())
        else:
            num_branches = 1 if plan.nodeName() == "Join" else children.size()
            plans += map(children.apply, range(num_branches))
    return total_bytes
