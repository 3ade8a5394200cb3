"""Tests for the query plan properties that let loads scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id

from loadwright import Binding, insert, upsert
from loadwright.operators.merge import merge_rows
from loadwright.operators.relations import lookup
from loadwright.operators.rules import check_reference, check_unique
from loadwright.operators.screening import SourceValidator
from loadwright.operators.sizing import prefilter_stored_rows
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage
from tests.support import (
    NUMBERED_FARMS,
    PLOTS,
    get_executed_plan,
    make_df,
    make_target,
    make_numbered_farms_df,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def strict_about_skew(configure, as_if_large):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.fixture
def without_adaptive_help(configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": 64, "spark.sql.adaptive.enabled": False})


@pytest.fixture(scope="module")
def plots(spark):
    """Return 60,000 plots, skewed so that a third belong to farm 1."""
    df = spark.range(60_000, numPartitions=8)
    return stage(
        df.selectExpr("id t_id", "IF(id % 3 = 0, 1, id) farm", "int(id) number")
    )


def get_max_partition_size(df) -> int:
    return max(
        collect_rows(df.withColumn("task", spark_partition_id()), "task").values()
    )


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.usefixtures("strict_about_skew")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_an_aggregate_uses_skew_join(plots, how):
    counts_df = plots.groupBy("farm").count().filter("count < 5")
    assert "skew=true" in get_executed_plan(lookup(plots, counts_df, ["farm"], how))


@pytest.mark.usefixtures("without_adaptive_help")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_preserves_results_even_if_join_key_types_differ(spark, plots, how):
    farms = spark.range(1, 60_000, 2).selectExpr("int(id) farm", "id * 2 size")
    join_keys = {"farm": nullif("farm", lit(7))}
    salted_df = skew_aware_lookup(plots, farms, join_keys, how)
    assert collect_rows(salted_df) == collect_rows(lookup(plots, farms, join_keys, how))
    assert get_max_partition_size(salted_df) < 10_000


@pytest.mark.usefixtures("without_adaptive_help")
@pytest.mark.parametrize("hot_row", ["t_id, 1, number", "1, 1, 1", "NULL, NULL, NULL"])
def test_validation_avoids_skew_from_hot_keys_duplicates_and_nulls(
    spark, plots, hot_row
):
    row = expr(f"IF(farm = 1, array({hot_row}), array(t_id, farm, number))")
    validator = SourceValidator(
        plots.select(row[0], row[1], row[2]).toDF(*plots.columns), PLOTS
    )
    check_unique(validator)
    check_reference(validator, "farm", stage(spark.range(60_000)))
    assert get_max_partition_size(validator.routed()) <= 12_000
    plan = get_executed_plan(validator.routed())
    assert not re.search("Window|Python|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("without_adaptive_help")
def test_lookup_balances_union_of_small_batch_and_skewed_backlog(
    spark, plots, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    union_df = stage(plots.limit(3)).union(plots)
    farms = stage(spark.range(60_000).toDF("farm"))
    assert (
        get_max_partition_size(
            skew_aware_lookup(union_df, farms, {"farm": col("farm")})
        )
        < 10_000
    )


@pytest.mark.parametrize("threshold", ["10m", "32k", "-1"])
def test_string_parent_keys_resolve_at_any_size(spark, tmp_path, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    target = make_target(
        spark, tmp_path, NUMBERED_FARMS, farms=make_numbered_farms_df(spark)
    )
    small_df = make_df(spark, "number string", ("9",), ("10",), ("nine",))
    large_df = spark.range(60_000).selectExpr("id", "'009' number")
    binding = Binding(unstored=["id"], parents_by={"farm": "number"})
    results = [
        insert(target, "plots", stage(df), binding=binding)
        for df in (small_df, large_df)
    ]
    assert [result.refused for result in results] == [1, 0]
    assert collect_rows(target.read("plots"), "farm") == {(109,): 60_001, (110,): 1}


@pytest.mark.usefixtures("as_if_large")
def test_load_scans_for_hot_keys_once_and_writes_rows_three_times(
    spark, tmp_path, monkeypatch
):
    target = make_target(
        spark, tmp_path, farms=make_df(spark, "t_id bigint, code string", (1, "A"))
    )
    source = make_df(
        spark, "n int, code string, number int, crop bigint", *[(1, "A", 1, None)] * 2
    )
    scans = []
    writes = []
    original_scan = type(source).freqItems
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        type(source),
        "freqItems",
        lambda *args: scans.append(args) or original_scan(*args),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: writes.append(self._df) or original_write(self, path),
    )

    binding = Binding(["n"], {"farm": "code"}, key_order=["n"], sequence="n")
    assert insert(target, "plots", source, binding=binding).inserted == 1
    assert (len(scans), sum("crop" in df.columns for df in writes)) == (1, 3)
    assert (
        upsert(target, "plots", source, ["farm", "number"], binding=binding).matched
        == 1
    )
    assert len(scans) == 2


def test_validation_does_not_shuffle_a_large_valid_source(plots, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    validator = SourceValidator(plots, PLOTS)
    check_unique(validator)
    assert get_shuffle_keys(get_executed_plan(validator.routed())) == []


def test_key_range_of_small_source_is_pushed_down_to_table_scan(
    spark, plots, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    filtered_df = prefilter_stored_rows(
        plots, stage(make_df(spark, "t_id bigint", (5,), (9,), (None,))), ["t_id"]
    )
    plan = get_executed_plan(filtered_df)
    assert get_shuffle_keys(plan) == []
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(t_id", plan)
    assert collect_sorted_values(filtered_df, "t_id") == [5, 9]


def test_merging_a_small_source_avoids_sort_merge_join(spark, plots, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    source = make_df(spark, "t_id bigint, number int", (5, -1), (-5, -1))
    merged_df = merge_rows(plots, source, ["t_id"]).filter("number < 0")
    assert "SortMergeJoin" not in get_executed_plan(merged_df)
    assert collect_sorted_values(merged_df, "t_id") == [-5, 5]
