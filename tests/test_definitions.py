from __future__ import annotations

import json

import pytest

from loadwright import Field, KeyCounter, SchemaDefinition, Table
from loadwright.counter import MAX_KEY
from loadwright.errors import DefinitionError, KeyRangeError
from tests.support import LAND


def make_table_with_references(name: str, *parents: str) -> Table:
    foreign_keys = [
        Field(f"to_{parent}", "bigint", references=parent) for parent in parents
    ]
    return Table(name, [Field("t_id", "bigint"), *foreign_keys])


@pytest.mark.parametrize(
    "define",
    [
        lambda: Table("../up", [Field("t_id", "bigint")]),
        lambda: Table("a", [Field("t_id", "bigint"), Field("T_ID", "bigint")]),
        lambda: Table("a", [Field("t_id", "bigint"), Field("_hidden", "int")]),
        lambda: Table("a", [Field("id", "bigint")]),
        lambda: Table("a", [Field("t_id", "int")]),
        lambda: Table("a", [Field("t_id", "bigint")], unique={"code": ["code"]}),
        lambda: SchemaDefinition([make_table_with_references("a", "missing")]),
        lambda: SchemaDefinition(
            [make_table_with_references("a"), make_table_with_references("a")]
        ),
        lambda: LAND["missing"],
    ],
)
def test_invalid_definitions_raise(define):
    with pytest.raises(DefinitionError):
        define()


def test_definition_round_trips_through_json():
    serialized = json.dumps(LAND.to_dict())
    assert (
        json.dumps(SchemaDefinition.from_dict(json.loads(serialized)).to_dict())
        == serialized
    )


def test_finds_transitive_dependents_through_cycles():
    schema = SchemaDefinition(
        [
            make_table_with_references("top"),
            make_table_with_references("a", "top", "c"),
            make_table_with_references("b", "a", "b"),
            make_table_with_references("c", "b"),
        ]
    )
    assert schema.with_dependents(["a"]) == ["a", "b", "c"]
    with pytest.raises(DefinitionError, match="refer to each other"):
        schema.parents_first(["a", "b", "c"])


def test_parents_first_sorts_topologically():
    names = ["plots", "farms", "basket_registry"]
    assert LAND.parents_first(names) == ["basket_registry", "farms", "plots"]


def test_counter_allocates_consecutive_ranges_and_decreases_only_on_restart():
    counter = KeyCounter()
    assert [counter.take(3), counter.take(0), counter.take(1)] == [1, 4, 4]
    for key in (42, None, 9, -5):
        counter.advance_past(key)
    assert counter.take(1) == 43
    counter.restart(7)
    assert counter.take(1) == 7


@pytest.mark.parametrize("start", [0, -1, MAX_KEY + 1])
def test_counter_restart_out_of_range_raises(start):
    with pytest.raises(KeyRangeError):
        KeyCounter().restart(start)


def test_counter_allocates_up_to_max_key_then_raises():
    counter = KeyCounter(MAX_KEY - 1)
    assert counter.take(2) == MAX_KEY - 1
    with pytest.raises(KeyRangeError):
        counter.take(1)
