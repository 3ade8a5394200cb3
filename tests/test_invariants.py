"""Every load mode preserves the schema constraints and accounts for every source row."""

from __future__ import annotations

import random
from itertools import count

import pytest

from loadwright import (
    Binding,
    Field,
    SchemaDefinition,
    Table,
    TargetSchema,
    insert,
    transfer_by_natural_keys,
    upsert,
    upsert_patches,
)
from tests.support import multiset, make_df, make_target, collect_rows

NODES = Table(
    "nodes",
    [
        Field("t_id", "bigint"),
        Field("code", "bigint", required=True),
        Field("x", "bigint"),
        Field("y", "bigint", default=0),
        Field("parent", "bigint", references="nodes"),
    ],
    unique={"code": ["code"], "place": ["x", "y"]},
)
VALUE_RANGES = {"t_id": 40, "code": 40, "x": 25, "y": 2, "parent": 25, "n": 12}


def make_random_df(spark, rng: random.Random, columns: list[str]):
    def random_value(column: str) -> int | None:
        null_rate = {"n": 0, "parent": 0.5, "x": 0.4}.get(column, 0.05)
        return None if rng.random() < null_rate else rng.randrange(VALUE_RANGES[column])

    rows = [tuple(map(random_value, columns)) for _ in range(20)]
    return make_df(spark, ", ".join(f"{column} bigint" for column in columns), *rows)


def run_random_load(target: TargetSchema, rng: random.Random, mode: str) -> None:
    unique_keys = NODES.unique if mode == "natural keys" else NODES.unique_keys
    on = list(rng.choice(list(unique_keys.values())))
    required = {"insert": ["code"], "natural keys": ["t_id", *on]}.get(mode, on)
    columns = [
        name for name in NODES.columns if name in required or rng.random() < 0.75
    ]
    protected = [name for name in columns if rng.random() < 0.25]
    source = make_random_df(target.spark, rng, [*columns, "n"])
    binding = Binding(unstored=["n"])

    if mode in ("patches", "deliveries"):
        strict = mode == "deliveries"
        upsert_patches(
            target,
            "nodes",
            source,
            on,
            "n",
            protected,
            binding=binding,
            strict_batches=strict,
        )
        return
    if mode == "insert":
        result = insert(
            target, "nodes", source, binding=binding, batch=rng.choice([None, "n"])
        )
    elif mode == "upsert":
        result = upsert(target, "nodes", source, on, protected, binding=binding)
    else:
        results = transfer_by_natural_keys(
            target, {"nodes": source.drop("n")}, {"nodes": on}
        )
        result = results["nodes"]
    assert (
        result.inserted + result.matched + result.refused_rows.count() == source.count()
    )


@pytest.mark.parametrize(
    "way", ["insert", "upsert", "patches", "deliveries", "natural keys"]
)
@pytest.mark.parametrize("seed", range(2))
def test_constraints_hold_for_every_load_mode(spark, tmp_path, seed, way):
    rng = random.Random(f"{way} {seed}")
    keys = rng.sample(range(25), 15)
    codes = rng.sample(range(40), 15)
    x_values = count()
    existing_rows = [
        (key, code, next(x_values), 0, rng.choice([None, *keys[:3]]))
        for key, code in zip(keys, codes)
    ]
    schema = ", ".join(f"{column} bigint" for column in NODES.columns)
    definition = SchemaDefinition([NODES])
    target = make_target(
        spark, tmp_path, definition, nodes=make_df(spark, schema, *existing_rows)
    )

    run_random_load(target, rng, way)

    rows = target.read("nodes").collect()
    assert len(rows) >= len(existing_rows)
    assert all(row[name] is not None for row in rows for name in NODES.required)
    for unique_key in NODES.unique_keys.values():
        values = [
            key
            for row in rows
            if None not in (key := tuple(row[c] for c in unique_key))
        ]
        assert len(values) == len(set(values))
    assert {row.parent for row in rows} <= {None, *(row.t_id for row in rows)}
    assert target.keys.next_key > max(row.t_id for row in rows)


@pytest.mark.parametrize("seed", range(4))
def test_every_patch_is_applied_deduplicated_or_quarantined_unchanged(
    spark, tmp_path, seed
):
    rng = random.Random(seed)

    def random_value(upper_bound: int, null_rate: float) -> int | None:
        return None if rng.random() < null_rate else rng.randrange(upper_bound)

    schema = "t_id bigint, code bigint, x bigint, y bigint"
    expected = {key: (key, key, key // 2, key % 2) for key in range(4)}
    existing_df = make_df(spark, schema, *expected.values())
    target = make_target(spark, tmp_path, SchemaDefinition([NODES]), nodes=existing_df)
    column_specs = [(150, 0.1), (8, 0.05), (60, 0.05), (4, 0.5), (3, 0.5)]
    patches = [tuple(random_value(*spec) for spec in column_specs) for _ in range(40)]
    source = make_df(spark, f"n bigint, {schema}", *patches, *patches[::3])
    result = upsert_patches(
        target, "nodes", source, "t_id", "n", binding=Binding(["n"])
    )

    rejected = {row[:-1] for row in collect_rows(result.refused_rows)}
    assert rejected < set(patches)
    for _, *patch in sorted(set(patches) - rejected):
        before = expected.get(patch[0], patch)
        expected[patch[0]] = tuple(
            old if new is None else new for new, old in zip(patch, before)
        )
    assert collect_rows(target.read("nodes"), "t_id code x y") == multiset(
        *expected.values()
    )
    place_keys = [row[2:] for row in expected.values() if None not in row]
    assert len(set(place_keys)) == len(place_keys)


def test_key_is_not_updated_when_another_source_row_references_it(spark, tmp_path):
    schema = "t_id bigint, code bigint, parent bigint"
    existing_df = make_df(spark, schema, (1, 10, None))
    target = make_target(spark, tmp_path, SchemaDefinition([NODES]), nodes=existing_df)
    upsert(target, "nodes", make_df(spark, schema, (2, 10, None), (3, 30, 1)), "code")
    assert collect_rows(target.read("nodes"), "t_id parent") == multiset(
        (1, None), (3, 1)
    )
