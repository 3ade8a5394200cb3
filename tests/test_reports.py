"""Tests for the read-only reports, using datasets small enough to verify manually."""

from __future__ import annotations

import pytest

from loadwright.operators.catalog import find_binding_problems
from loadwright.operators.checks import (
    find_missing_parents,
    count_required_nulls,
    find_duplicate_keys,
)
from loadwright.operators.comparison import (
    count_column_effects,
    preview_upsert,
    reconcile,
)
from loadwright.operators.key_space import audit_counter_sync, find_key_collisions
from loadwright.sources.scratch import stage
from tests.support import multiset, get_executed_plan, make_df, collect_rows

ROW_SCHEMA = "k int, a string, b int"


@pytest.fixture(scope="module")
def stored(spark):
    return make_df(
        spark,
        ROW_SCHEMA,
        (1, "x", 1),
        (2, "x", 1),
        (3, None, 1),
        (4, "x", 1),
        (5, "x", 1),
    )


@pytest.fixture(scope="module")
def source(spark):
    rows = [
        (1, "x", 1),
        (2, None, 1),
        (3, "", 0),
        (4, "x", 1),
        (4, "X", 1),
        (6, "x", None),
    ]
    return make_df(spark, ROW_SCHEMA, *rows, (None, "x", 1), (None, "x", 1))


def keys(spark, *values: int | None):
    return make_df(spark, "t_id bigint", *((value,) for value in values))


def test_null_keys_are_not_reported_as_duplicates(stored, source):
    assert collect_rows(
        find_duplicate_keys(stored.filter("k > 3"), source, ["k"])
    ) == multiset((4, 1, 2))


def test_required_null_counts_exclude_empty_strings_and_zeros(source):
    assert (
        collect_rows(count_required_nulls(source.filter("k = 3"), ["a", "b"]))
        == multiset()
    )
    assert collect_rows(count_required_nulls(source, ["k", "a"])) == multiset(
        ("k", 2, 8), ("a", 1, 8)
    )


def test_finds_missing_parents_despite_null_and_duplicate_parent_keys(spark, source):
    parents = keys(spark, 1, 2, 2, 3, None)
    assert collect_rows(find_missing_parents(source, "k", parents)) == multiset(
        ("k", 4, 2), ("k", 6, 1)
    )


def test_source_null_counts_as_a_difference_but_not_an_update(stored, source):
    assert collect_rows(reconcile(stored, source, ["k"], ["a", "b"])) == multiset(
        *[(2, "differs", "a"), (3, "differs", "a,b"), (4, "repeated", "")],
        *[(5, "only_target", ""), (6, "only_source", "")],
    )
    assert collect_rows(preview_upsert(stored, source, ["k"], ["a", "b"])) == multiset(
        *[(1, "unchanged", ""), (2, "unchanged", ""), (3, "update", "a,b")],
        *[(4, "conflict", ""), (5, "untouched", ""), (6, "insert", "")],
    )


def test_column_effects_count_each_matched_value_once(stored, source):
    effects = count_column_effects(stored, source, ["k"], ["a", "b"], protect=["b"])
    assert collect_rows(effects) == multiset(("a", 1, 1, 0, 1, 0), ("b", 2, 0, 1, 0, 0))


def test_key_collisions_are_reported_only_across_tables(spark):
    existing = {"b": keys(spark, 1, 2, 3), "a": keys(spark, 1, None)}
    incoming = {"b": keys(spark, 3, 3, None), "a": keys(spark, 2)}
    assert collect_rows(find_key_collisions(existing, incoming)) == multiset(
        (1, "a,b", 2, True), (2, "a,b", 2, False)
    )


def test_counter_sync_audit_detects_rewind_into_used_keys(spark):
    audit = audit_counter_sync(
        kept=[keys(spark, 5)],
        seeded={"entries": keys(spark, 10, None)},
        loaded={
            "high": keys(spark, 42, 42),
            "keyless": keys(spark, None),
            "low": keys(spark, 9),
        },
    )
    assert collect_rows(audit) == multiset(
        (1, "entries", 3, False, 11, 2),
        (2, "high", 43, False, 43, 0),
        (3, "keyless", 43, False, 43, 0),
        (4, "low", 10, True, 43, 2),
    )


def test_column_name_matching_is_case_insensitive_for_ascii_only(spark):
    columns = [
        ("target", "t", "Id", "bigint", True, None),
        ("target", "t", "é", "text", True, None),
        ("target", "t", "defaulted", "text", True, ""),
        ("target", "unmirrored", "id", "bigint", True, None),
        ("mirror", "t", "ID", "integer", False, None),
        ("mirror", "t", "É", "text", False, None),
        ("mirror", "T", "a", "text", False, None),
        ("mirror", "T", "b", "text", False, None),
    ]
    catalog = make_df(
        spark,
        "schema_name string, side string, table_name string, column_name string, "
        "data_type string, is_required boolean, default_value string",
        *(("s", *column) for column in columns),
    )
    assert collect_rows(find_binding_problems(catalog).drop("schema_name")) == multiset(
        ("t", "ID", "type_differs"),
        ("t", "É", "unknown_column"),
        ("t", "é", "missing_required"),
        ("T", "", "no_target"),
    )


def test_find_binding_problems_does_not_broadcast_the_catalog(spark):
    catalog = spark.range(2000).selectExpr(
        "string(id div 20) schema_name",
        "if(id % 2 = 0, 'target', 'mirror') side",
        "'t' table_name",
        "string(id div 2) column_name",
        "if(id = 1, 'text', 'bigint') data_type",
        "true is_required",
        "string(null) default_value",
    )
    problems = find_binding_problems(stage(catalog))
    assert "Broadcast" not in get_executed_plan(problems)
    assert collect_rows(problems) == multiset(("0", "t", "0", "type_differs"))
