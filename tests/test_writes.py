"""Tests for partitioned writes that use concurrent file writers to avoid a per-task sort."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from loadwright.session import MAX_FILE_WRITERS_CONF, unsorted_writes
from loadwright.sources.parquet import (
    ROUTE,
    build_partition_column,
    write_part,
    write_routed,
)
from tests.support import (
    multiset,
    make_df,
    collect_rows,
    stage_counts,
    collect_sorted_values,
)


@pytest.fixture(autouse=True)
def plain_session(spark, configure):
    configure({MAX_FILE_WRITERS_CONF: 0})
    spark.conf.unset(MAX_FILE_WRITERS_CONF)


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, tmp_path):
    df = spark.range(50_000, numPartitions=1)
    with stage_counts(spark, "peakExecutionMemory") as peak_memory:
        part = write_part(
            df, f"{tmp_path}/rows", "id", build_partition_column("id % 5")
        )
    assert peak_memory == [0]
    assert (part.count, part.max_key, len(part.partitions())) == (50_000, 49_999, 5)
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_task_can_write_more_partitions_than_max_file_writers(spark, tmp_path):
    df = spark.range(400, numPartitions=1)
    part = write_part(
        df, f"{tmp_path}/rows", partition=build_partition_column("id % 40")
    )
    assert collect_sorted_values(part.rows, "id") == list(range(400))
    assert len(part.rows.inputFiles()) == 40


def test_write_routed_preserves_nulls_duplicates_and_empty_routes(spark, tmp_path):
    input_rows = [(1, "a"), (None, "b"), (2, "a"), (None, "a"), (1, "a"), (None, "b")]
    df = make_df(spark, f"n int, {ROUTE} string", *input_rows).coalesce(1)
    part_a, part_b, part_c = write_routed(
        df, f"{tmp_path}/rows", "abc", partition=build_partition_column("n")
    )
    assert collect_rows(part_a.rows) == multiset((1,), (1,), (2,), (None,))
    assert set(part_a.partitions()) == {"-1", "1", "2"}
    assert (collect_rows(part_b.rows), collect_rows(part_c.rows)) == (
        multiset((None,), (None,)),
        multiset(),
    )
    assert write_routed(df.filter("n = 0"), f"{tmp_path}/none", "a")[0].count == 0


def test_max_file_writers_stays_set_until_last_overlapping_write_ends(spark):
    first_write = ExitStack()
    first_write.enter_context(unsorted_writes(spark))
    with unsorted_writes(spark):
        first_write.close()
        assert int(spark.conf.get(MAX_FILE_WRITERS_CONF)) > 0
    assert spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None


def test_unsorted_writes_preserves_configured_max_file_writers(spark, configure):
    configure({MAX_FILE_WRITERS_CONF: 0})
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"
