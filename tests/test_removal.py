from __future__ import annotations

import pytest

from loadwright import (
    Table,
    TargetSchema,
    split_schema,
)
from tests.support import (
    multiset,
    make_df,
    make_target,
    reopen_target,
    collect_rows,
    collect_sorted_values,
)

FARM_SCHEMA = "t_id bigint, label string, basket bigint, neighbour bigint"


@pytest.fixture
def target(spark, tmp_path):
    baskets = [(11, 1, "a"), (12, 2, "b"), (13, None, "c")]
    farms = [
        (21, "a", 11, 22),
        (22, "b", 12, 23),
        (23, "c", 12, None),
        (24, "dangling", 99, None),
    ]
    plots = [(31, 21, 50), (32, 22, None), (33, 23, None), (34, 98, None)]
    return make_target(
        spark,
        tmp_path,
        dataset_registry=make_df(spark, "t_id bigint", (1,), (2,), (3,)),
        basket_registry=make_df(
            spark, "t_id bigint, dataset bigint, topic string", *baskets
        ),
        crops=make_df(spark, "t_id bigint", (50,)),
        farms=make_df(spark, FARM_SCHEMA, *farms),
        plots=make_df(spark, "t_id bigint, farm bigint, crop bigint", *plots),
    )


def test_split_schema_creates_a_standalone_schema_per_dataset(spark, target, tmp_path):
    split_schema(target, str(tmp_path / "split"))
    first, second, third = (
        TargetSchema.open(spark, str(tmp_path / "split" / "schemas" / key))
        for key in "123"
    )
    assert collect_rows(second.read("basket_registry"), "t_id dataset") == multiset(
        (2, 1)
    )
    farms = collect_rows(second.read("farms"), "t_id label basket neighbour")
    assert farms == multiset((3, "b", 2, 4), (4, "c", 2, None))
    assert collect_rows(second.read("plots"), "t_id farm") == multiset((5, 3), (6, 4))
    assert collect_rows(first.read("farms"), "t_id neighbour") == multiset((3, None))
    assert collect_rows(first.read("plots"), "t_id farm crop") == multiset((4, 3, 50))
    assert [schema.keys.next_key for schema in (first, second, third)] == [5, 7, 2]
    assert collect_sorted_values(reopen_target(target).read("farms"), "t_id") == [
        21,
        22,
        23,
        24,
    ]
