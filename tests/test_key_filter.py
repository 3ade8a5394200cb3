"""The Bloom key filter may return false positives but never drops a matching row."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from loadwright import Binding, insert
from loadwright.operators.key_filter import likely_rows, apply_with_bloom_filter
from loadwright.sources.scratch import stage
from tests.support import (
    multiset,
    make_df,
    make_target,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})


@pytest.mark.parametrize("most_blocks, most_passed", [(100, 3000), (1, 12_000)])
def test_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_blocks, most_passed
):
    monkeypatch.setattr("loadwright.operators.key_filter._MOST_BLOCKS", most_blocks)
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) k", "string(id % 7) part")
    keys_df = df.filter("id % 10 = 0").select("k", "part")
    flagged_df = stage(
        apply_with_bloom_filter(
            df, keys_df, lambda candidates: candidates.withColumn("passed", lit(True))
        )
    )
    passed_ids = set(collect_sorted_values(flagged_df.filter("passed"), "id"))
    assert collect_sorted_values(flagged_df, "id") == list(range(20_000))
    assert passed_ids >= set(range(0, 20_000, 10)) and len(passed_ids) < most_passed


@pytest.mark.parametrize(
    "held, wanted",
    [
        ("id", "int(id)"),
        ("'a' collate utf8_lcase", "'A' collate utf8_lcase"),
        ("0d", "-0d"),
    ],
)
def test_equal_keys_match_across_representations(spark, held, wanted):
    df, keys_df = (
        spark.range(5).selectExpr(f"{key_expr} AS k") for key_expr in (held, wanted)
    )
    assert likely_rows(df, keys_df).count() == 5


def test_empty_key_set_matches_no_rows(spark):
    assert likely_rows(spark.range(100), spark.range(0)).count() == 0


def test_large_source_is_deduplicated(spark, tmp_path):
    messages = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (None, "e"),
    ]
    source = stage(make_df(spark, "n int, label string", *messages))
    target = make_target(spark, tmp_path)
    result = insert(
        target, "farms", source, binding=Binding(unstored=["n"], sequence="n")
    )
    assert collect_sorted_values(target.read("farms"), "label") == ["a", "b"]
    assert collect_rows(result.refused_rows) == multiset(
        (3, "c", "repeated_n"), (3, "d", "repeated_n"), (None, "e", "null_sequence")
    )
