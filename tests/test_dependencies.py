"""Test the row chain and table graph operators against pure-Python reference implementations."""

from __future__ import annotations

import random
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from loadwright.operators.chains import assign_load_waves, find_rejected_keys
from loadwright.operators.table_graph import (
    find_cascade_pairs,
    find_cyclic_components,
    compute_load_levels,
)
from tests.support import multiset, get_executed_plan, make_df, collect_rows


def make_graphs() -> dict[str, dict[str, set[str]]]:
    """Build dependency graphs of several topologies as {schema: {table: parent tables}}."""
    rng = random.Random(7)
    names = [f"t{number:02}" for number in rng.sample(range(100), 20)]
    graphs = {
        "chain": {
            name: set(names[index + 1 : index + 2]) for index, name in enumerate(names)
        },
        "ring": {
            name: {names[(index + 1) % 9]} for index, name in enumerate(names[:9])
        },
        "alone": {"a": {"a"}, "b": set()},
    }
    for number in range(3):
        graphs[f"mixed {number}"] = {
            name: set(rng.sample(names[:12], rng.choice([0, 1, 1, 2])))
            for name in names[:12]
        }
    return graphs


GRAPHS = make_graphs()
TABLES = [(schema, table) for schema, graph in GRAPHS.items() for table in graph]


@cache
def distances(schema: str, start: str) -> dict[str, int]:
    """Return the shortest distance to each table reachable through one or more foreign keys."""
    visited, frontier, depth = {}, {start}, 0
    while frontier := {p for table in frontier for p in GRAPHS[schema][table]} - set(
        visited
    ):
        depth += 1
        visited |= dict.fromkeys(frontier, depth)
    return visited


def expected_load_level(schema: str, table: str, path: tuple = ()) -> int | None:
    if table in path:
        return None
    levels = [
        expected_load_level(schema, parent, (*path, table))
        for parent in GRAPHS[schema][table] - {table}
    ]
    return None if None in levels else max(levels, default=-1) + 1


@pytest.fixture(scope="module")
def catalog(spark):
    target_rows = [
        (schema, "target", table, parent)
        for schema, table in TABLES
        for parent in (None, "unlisted", *GRAPHS[schema][table], *GRAPHS[schema][table])
    ]
    mirror_rows = [("alone", "mirror", "b", "a"), ("alone", "mirror", "unlisted", None)]
    schema_ddl = "schema_name string, side string, table_name string, ref_table string"
    return make_df(spark, schema_ddl, *target_rows, *mirror_rows)


@pytest.mark.usefixtures("small_and_large")
def test_cascade_pairs(catalog):
    expected = [
        (schema, start, table, distance)
        for schema, table in TABLES
        for start, distance in {**distances(schema, table), table: 0}.items()
    ]
    assert collect_rows(find_cascade_pairs(catalog)) == multiset(*expected)


def test_load_levels(catalog):
    expected = [
        (s, t, len(GRAPHS[s][t] - {t}), expected_load_level(s, t)) for s, t in TABLES
    ]
    assert collect_rows(compute_load_levels(catalog)) == multiset(*expected)


def test_load_levels_avoid_broadcast_joins(catalog, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_record_plan(writer, path):
        original_write(writer, path)
        plans.append(get_executed_plan(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_plan)
    plans.append(
        get_executed_plan(compute_load_levels(catalog.filter("schema_name != 'chain'")))
    )
    assert len(plans) >= 3
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("paths_per_reference", [0, 100])
def test_cyclic_components_match_reference_for_both_strategies(
    catalog, paths_per_reference
):
    components = {
        (s, t): [o for o in distances(s, t) if t in distances(s, o)] for s, t in TABLES
    }
    expected = [
        (*table, min(members), len(members))
        for table, members in components.items()
        if members
    ]
    assert collect_rows(
        find_cyclic_components(catalog, paths_per_reference)
    ) == multiset(*expected)


@pytest.mark.usefixtures("small_and_large")
def test_load_waves_for_long_chain_cycle_and_root_rows(spark):
    chain = [(key, key - 1) for key in range(1000, 1300)]
    other_rows = [(1, None), (2, 2), (3, 4), (4, 3), (5, 3), (6, 2)]
    waves_df = assign_load_waves(
        make_df(spark, "k bigint, up bigint", *chain, *other_rows), "k", "up"
    )
    assert collect_rows(waves_df) == multiset(
        *((key, key - 1000, 1000) for key, _ in chain),
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, None, None),
            (4, None, None),
            (5, None, None),
            (6, 1, 2),
        ],
    )


def test_rejections_propagate_to_descendants_and_valid_cycles_are_accepted(spark):
    valid_rows = [(1, 2), (2, 1), (3, 3), (4, None), (5, 4), (None, 99)]
    invalid_rows = [(6, 99), (7, 6), (8, 7), (9, 10), (9, 10), (10, 9)]
    rejected_df = find_rejected_keys(
        make_df(spark, "k bigint, up bigint", *valid_rows, *invalid_rows), "k", "up"
    )
    assert collect_rows(rejected_df) == multiset(
        *[(6, 0, 6, "dangling"), (7, 1, 6, "dangling"), (8, 2, 6, "dangling")],
        *[(9, 0, 9, "repeated"), (10, 1, 9, "repeated")],
    )
