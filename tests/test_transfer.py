from __future__ import annotations

import re

import pytest

from loadwright import (
    RegistryConfig,
    fill_identifiers,
    insert,
    transfer_by_natural_keys,
)
from loadwright.errors import BindingError
from loadwright.operators.numbering import assign_keys
from tests.support import (
    UUID_V4,
    multiset,
    make_df,
    make_target,
    reopen_target,
    collect_rows,
    stop,
    collect_sorted_values,
)

FARM_SCHEMA = "t_id bigint, code string, label string"
PLOT_SCHEMA = "t_id bigint, farm bigint, number int"


@pytest.fixture
def target(spark, tmp_path):
    return make_target(
        spark,
        tmp_path,
        crops=make_df(spark, "t_id bigint", (20,)),
        farms=make_df(spark, FARM_SCHEMA, (100, "A", "stored")),
        plots=make_df(spark, PLOT_SCHEMA, (101, 100, 1)),
    )


@pytest.fixture(scope="module")
def config(spark):
    return RegistryConfig.from_entries(
        spark,
        {
            "north": {"t_id": 1},
            "west": {"t_id": 2, "datasetname": "Val d'Ouest"},
            "keyless": {},
        },
        {
            "water": {"t_id": 3, "dataset_t_id": 1, "topic": "Land.Water"},
            "loose": {"t_id": 4, "topic": ""},
            "stray": {"t_id": 500, "dataset_t_id": 9, "topic": "Land.Roads"},
        },
    )


def test_unknown_config_field_raises_binding_error(spark):
    with pytest.raises(BindingError, match="topik"):
        RegistryConfig.from_entries(spark, {}, {"water": {"t_id": 1, "topik": "x"}})


def test_transfer_by_natural_keys_remaps_surrogate_and_foreign_keys(spark, target):
    farms_df = make_df(
        spark,
        f"{FARM_SCHEMA}, neighbour bigint",
        *[
            (1, "A", "restated", 2),
            (2, "B", "new", 1),
            (3, "C", "x", 1),
            (3, "D", "x", 1),
        ],
    )
    plots_df = make_df(
        spark,
        f"{PLOT_SCHEMA}, crop bigint",
        *[(1, 1, 1, 20), (1, 2, 1, None), (1, 3, 1, None), (1, 100, 5, None)],
    )
    models = {"plots": plots_df, "farms": farms_df}
    natural_keys = {"farms": ["code"], "plots": ["farm", "number"]}
    results = transfer_by_natural_keys(target, models, natural_keys)

    reopened_target = reopen_target(target)
    assert collect_rows(
        reopened_target.read("farms"), "t_id label neighbour"
    ) == multiset((100, "restated", 102), (102, "new", 100))
    assert collect_rows(reopened_target.read("plots")) == multiset(
        (101, 100, 1, 20), (103, 102, 1, None)
    )
    assert collect_rows(results["plots"].refused_rows, "farm reasons") == multiset(
        (3, "unknown_farm"), (100, "unknown_farm")
    )
    assert reopened_target.keys.next_key == 104


def test_fill_identifiers_is_idempotent_and_preserves_existing_values(spark, tmp_path):
    crops_df = make_df(spark, "t_id bigint, name string", (1, ""), (2, None), (3, None))
    target = make_target(spark, tmp_path, crops=crops_df)
    fill_identifiers(target, "crops", "name")
    existing_id, *generated_ids = collect_sorted_values(target.read("crops"), "name")
    assert existing_id == "" and len(set(generated_ids)) == 2
    assert all(re.fullmatch(UUID_V4, identifier) for identifier in generated_ids)
    fill_identifiers(target, "crops", "name")
    assert collect_sorted_values(reopen_target(target).read("crops"), "name") == [
        existing_id,
        *generated_ids,
    ]
