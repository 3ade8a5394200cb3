"""Report on the used and available surrogate keys in a schema.

Functions that take a table's keys expect a DataFrame containing only the key column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_add,
    when,
)

from loadwright.counter import MIN_KEY
from loadwright.definitions import KEY
from loadwright.functions.predicates import all_labels
from loadwright.operators.numbering import with_previous_value
from loadwright.operators.relations import union_with_label, union_all


def get_max_key(key_dfs: Iterable[DataFrame]) -> int | None:
    """Return the maximum key across all tables, or None if there are no keys."""
    return _union_keys(key_dfs).agg(F.max(KEY)).first()[0]


def get_high_water_marks(
    keys_by_table: Mapping[str, DataFrame], total: str = "schema"
) -> DataFrame:
    """Return the row count, maximum key and next available key for each table and overall.

    `total` labels the overall row. `next_key` is null if the largest possible key is in use.
    """
    table_stats = union_with_label(
        {
            name: df.toDF(KEY).agg(
                count("*").alias("rows"), F.max(KEY).alias("highest")
            )
            for name, df in keys_by_table.items()
        }
    )
    return (
        table_stats.withColumn("table_name", explode(array("table_name", lit(total))))
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"), F.max("highest").alias("max_t_id"))
        .withColumn("next_key", try_add(greatest("max_t_id", lit(MIN_KEY - 1)), lit(1)))
    )


def find_key_gaps(key_dfs: Iterable[DataFrame]) -> DataFrame:
    """Find every maximal range of unused keys below the highest key in use."""
    used_ranges = _get_used_key_ranges(_union_keys(key_dfs).filter(col(KEY) >= MIN_KEY))
    previous_end = coalesce("below", lit(MIN_KEY - 1))
    current_start = col("first")
    return (
        with_previous_value(used_ranges, [], ["first"], "last", "below")
        .filter(current_start - previous_end > 1)
        .select(
            (previous_end + 1).alias("first_key"),
            (current_start - 1).alias("last_key"),
            (current_start - previous_end - 1).alias("key_count"),
        )
    )


def find_key_collisions(
    stored: Mapping[str, DataFrame], incoming: Mapping[str, DataFrame]
) -> DataFrame:
    """Find keys that multiple tables share, or would share once `incoming` is loaded."""
    table_names = sorted({*stored, *incoming})
    all_keys = union_all(
        df.toDF(KEY).select(
            KEY,
            lit(table_names.index(name)).alias("holder"),
            lit(is_stored).alias("is_stored"),
        )
        for is_stored, keys_by_table in ((True, stored), (False, incoming))
        for name, df in keys_by_table.items()
    )
    stored_table_index = when(col("is_stored"), col("holder"))
    table_flags = {
        name: bool_or(col("holder") == index) for index, name in enumerate(table_names)
    }
    return (
        all_keys.filter(isnotnull(KEY))
        .groupBy(KEY)
        .agg(
            all_labels(table_flags).alias("table_names"),
            count("*").alias("row_count"),
            (~F.min(stored_table_index).eqNullSafe(F.max(stored_table_index))).alias(
                "already_stored"
            ),
        )
        .filter(col("table_names").contains(","))
    )


def audit_counter_sync(
    kept: Iterable[DataFrame],
    seeded: Mapping[str, DataFrame],
    loaded: Mapping[str, DataFrame],
) -> DataFrame:
    """Simulate a naive key counter during a reload and count the keys it could allocate twice.

    The counter restarts at 1 and increments once per `seeded` entry, regardless of the entry's key.
    It is then reset to the maximum key plus one for each `loaded` source, even if that decreases
    it. `kept` holds the keys of tables that are not reloaded. Returns one row per source, in the
    given order.
    """
    sources = {**seeded, **loaded}
    high_water_marks = {
        row.table_name: row for row in get_high_water_marks(sources, total="").collect()
    }
    steps, next_key = [], MIN_KEY
    for step_no, name in enumerate(sources, start=1):
        previous_next_key = next_key
        if name in seeded:
            next_key += high_water_marks[name].row_count
        elif high_water_marks[name].max_t_id is not None:
            next_key = high_water_marks[name].max_t_id + 1
        used_key = when(col("used_from") <= step_no, col(KEY))
        last_allocated_key = lit(next_key - 1).cast("bigint")
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("source_name"),
                try_add(last_allocated_key, lit(1)).alias("next_key"),
                lit(next_key < previous_next_key).alias("moved_back"),
                try_add(coalesce(F.max(used_key), lit(0)), lit(1)).alias("safe_key"),
                count_if(used_key > last_allocated_key).alias("keys_at_risk"),
            )
        )
    keys_by_step = [*((0, df) for df in kept), *enumerate(sources.values(), start=1)]
    return (
        union_all(
            df.toDF(KEY).withColumn("step_no", lit(step)) for step, df in keys_by_step
        )
        .groupBy(KEY)
        .agg(F.min("step_no").alias("used_from"))
        .agg(array(*steps).alias("steps"))
        .select(inline("steps"))
    )


def _union_keys(key_dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.toDF(KEY) for df in key_dfs)


def _get_used_key_ranges(keys: DataFrame) -> DataFrame:
    """Collapse keys into contiguous ranges from `first` to `last`, split at multiples of 64.

    Counter-generated keys are dense, so packing them into 64-bit bitmaps greatly reduces the
    shuffle size.
    """
    bitmaps = keys.groupBy(col(KEY).bitwiseAND(~63).alias("base")).agg(
        expr(f"bit_or(shiftleft(1L, int({KEY} & 63)))").alias("bits")
    )

    def get_boundary_keys(neighbour_mask: Column) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(neighbour_mask))
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda bit: getbit(boundary_bits, bit) == 1
        )
        return transform(positions, lambda bit: col("base") + bit)

    range_starts = get_boundary_keys(shiftleft("bits", 1)).alias("first")
    range_ends = get_boundary_keys(shiftrightunsigned("bits", 1)).alias("last")
    return bitmaps.select(inline(arrays_zip(range_starts, range_ends)))
