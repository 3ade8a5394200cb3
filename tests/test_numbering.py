from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from loadwright.counter import MAX_KEY, KeyCounter
from loadwright.errors import KeyRangeError
from loadwright.operators.key_space import get_high_water_marks, find_key_gaps
from loadwright.operators.numbering import (
    assign_keys,
    assign_keys_in_file_order,
    assign_keys_per_schema,
    reserve_key_ranges,
    with_previous_value,
)
from loadwright.sources.scratch import stage
from tests.support import (
    multiset,
    get_executed_plan,
    make_df,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture(autouse=True)
def many_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.mark.parametrize("partitions", [1, 5])
def test_keys_follow_byte_order_with_nulls_last_for_any_partitioning(spark, partitions):
    texts = ["", " a", "B", "a", "a ", "～", "\U0001f4a7", None]
    df = make_df(spark, "text string", *((text,) for text in reversed(texts)))
    counter = KeyCounter(2**40)
    keyed_df = assign_keys(df.repartition(partitions), counter, ["text"])
    assert collect_rows(keyed_df, "t_id text") == multiset(
        *enumerate(texts, start=2**40)
    )
    assert counter.next_key == 2**40 + len(texts)


def test_duplicate_rows_are_spread_across_partitions_and_get_contiguous_keys(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(lit("same").alias("text"))
    keyed_df = assign_keys(duplicates_df, KeyCounter(), ["text"])
    assert collect_sorted_values(keyed_df, "t_id") == list(range(1, 8001))
    assert (
        max(
            collect_sorted_values(
                keyed_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        <= 2000
    )


def test_empty_input_does_not_advance_counter(spark):
    counter = KeyCounter(5)
    assert assign_keys(make_df(spark, "a int"), counter, ["a"]).count() == 0
    assert counter.next_key == 5


def test_assign_keys_reaches_max_key_and_raises_on_overflow(spark):
    keyed_df = assign_keys(spark.range(3), KeyCounter(MAX_KEY - 2), ["id"])
    assert collect_sorted_values(keyed_df, "t_id") == [
        MAX_KEY - 2,
        MAX_KEY - 1,
        MAX_KEY,
    ]
    with pytest.raises(KeyRangeError):
        assign_keys(spark.range(3), KeyCounter(MAX_KEY - 1), ["id"])


def test_file_order_keys_need_no_shuffle_even_if_files_are_split(spark, configure):
    configure({"parquet.block.size": 2048, "spark.sql.files.maxPartitionBytes": 4096})
    staged_df = stage(spark.range(9000, numPartitions=3))
    assert staged_df.rdd.getNumPartitions() > 3
    keyed_df = assign_keys_in_file_order(staged_df, KeyCounter(11))
    assert collect_sorted_values(keyed_df, "t_id") == list(range(11, 9011))
    assert collect_rows(keyed_df) == collect_rows(keyed_df)
    assert "ShuffleQueryStage" not in get_executed_plan(keyed_df)


def test_each_schema_uses_its_own_counter(spark):
    df = spark.range(300).withColumn("home", expr("IF(id < 290, 1, id - 288)"))
    counters = {schema_id: KeyCounter(schema_id * 1000) for schema_id in range(1, 12)}
    keyed_df = assign_keys_per_schema(df, "home", counters, ["id"])
    expected = [(n, 1000 + n if n < 290 else (n - 288) * 1000) for n in range(300)]
    assert collect_rows(keyed_df, "id t_id") == multiset(*expected)


def test_reserved_key_ranges_are_contiguous(spark):
    requests_df = spark.range(1, 101).withColumn("key_count", col("id"))
    counter = KeyCounter()
    ranges_df = reserve_key_ranges(requests_df, counter, ["id"])
    expected = [(n, n * (n - 1) // 2 + 1, n * (n + 1) // 2) for n in range(1, 101)]
    assert collect_rows(ranges_df, "id first_key last_key") == multiset(*expected)
    assert counter.next_key == 5051


def test_previous_value_crosses_chunk_boundaries_but_resets_per_group(spark):
    df = spark.range(10_000).withColumn(
        "team", expr("CASE WHEN id < 9000 THEN 'big' END")
    )
    lagged_df = with_previous_value(df, ["team"], ["id"], "id", "previous")
    expected = [(n, None if n in (0, 9000) else n - 1) for n in range(10_000)]
    assert collect_rows(lagged_df, "id previous") == multiset(*expected)


def test_key_gaps_span_the_whole_key_space(spark):
    tables = [
        make_df(spark, "k bigint", (-3,), (0,), (3,), (4,), (None,)),
        make_df(spark, "k bigint", (4,), (6,), (MAX_KEY,)),
    ]
    expected = multiset((1, 2, 2), (5, 5, 1), (7, MAX_KEY - 1, MAX_KEY - 7))
    assert collect_rows(find_key_gaps(tables)) == expected


def test_key_gaps_are_maximal_across_long_runs_of_keys(spark):
    keys_df = spark.range(1, 1000).filter(
        "id NOT IN (63, 128) AND id NOT BETWEEN 191 AND 320"
    )
    assert collect_rows(find_key_gaps([keys_df])) == multiset(
        (63, 63, 1), (128, 128, 1), (191, 320, 130)
    )


def test_high_water_marks_for_empty_table_negative_key_and_max_key(spark):
    tables = {
        "empty": make_df(spark, "k bigint"),
        "negative": make_df(spark, "k bigint", (-7,)),
        "full": make_df(spark, "k bigint", (MAX_KEY,)),
    }
    assert collect_rows(get_high_water_marks(tables)) == multiset(
        ("empty", 0, None, 1),
        ("negative", 1, -7, 1),
        ("full", 1, MAX_KEY, None),
        ("schema", 2, MAX_KEY, None),
    )
