from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from loadwright import Binding, upsert, upsert_patches
from loadwright.errors import BindingError
from loadwright.operators.merge import merge_rows
from loadwright.operators.patches import build_change_log, compact
from tests.support import multiset, make_df, make_target, reopen_target, collect_rows

SOURCE_SCHEMA = "t_id bigint, code string, label string, size int, origin string"
RESULT_COLUMNS = "t_id code label size origin note"
STORED_ROWS = [
    (1, "A", "old", 10, "first", "keep"),
    (2, "B", "old", 20, None, None),
    (3, "C", "old", 30, "first", "keep"),
    (4, None, "old", 40, "first", "keep"),
]


@pytest.fixture
def target(spark, tmp_path):
    plots_df = make_df(
        spark, "t_id bigint, farm bigint, number int", (7, 3, 1), (8, 3, 2), (9, 3, 3)
    )
    farms_df = make_df(spark, f"{SOURCE_SCHEMA}, note string", *STORED_ROWS)
    return make_target(spark, tmp_path, farms=farms_df, plots=plots_df)


def test_upsert_does_not_overwrite_with_nulls_or_defaults_or_update_protected_columns(
    spark, target
):
    source_df = make_df(
        spark,
        SOURCE_SCHEMA,
        (11, "A", "new", None, "second"),
        (12, "B", "", 0, "second"),
        (13, "D", "new", 50, "second"),
        (14, None, "new", 60, "second"),
        (15, None, "new", 70, "second"),
    )
    expected_rows = multiset(
        (1, "A", "new", 10, "first", "keep"),
        (2, "B", "", 0, None, None),
        *STORED_ROWS[2:],
        (13, "D", "new", 50, "second", "n/a"),
        (14, None, "new", 60, "second", "n/a"),
        (15, None, "new", 70, "second", "n/a"),
    )
    first_run = upsert(
        target, "farms", source_df, "CODE", protect=["T_ID", "origin", "no_such_column"]
    )
    assert (
        first_run.inserted,
        first_run.matched,
        first_run.changed,
        first_run.refused,
    ) == (3, 2, 2, 0)
    assert (
        collect_rows(reopen_target(target).read("farms"), RESULT_COLUMNS)
        == expected_rows
    )
    assert reopen_target(target).keys.next_key == 16

    rerun = upsert(target, "farms", source_df, "code", protect=["t_id", "origin"])
    assert (rerun.inserted, rerun.matched, rerun.changed, rerun.refused) == (0, 3, 0, 2)
    assert collect_rows(target.read("farms"), RESULT_COLUMNS) == expected_rows


def test_upsert_rejects_all_rows_with_duplicate_merge_keys(spark, target):
    rows = ("A", "x"), ("A", "y"), ("N", "x"), ("N", "x")
    source_df = make_df(spark, "code string, label string", *rows)
    result = upsert(target, "farms", source_df, "code")
    assert collect_rows(result.refused_rows, "reasons") == {("repeated_code",): 4}
    assert collect_rows(target.read("farms"), RESULT_COLUMNS) == multiset(*STORED_ROWS)


@pytest.mark.parametrize("on", [[], ["label"], ["missing"], ["t_id"]])
def test_merge_key_must_be_unique_and_present_in_source(spark, target, on):
    with pytest.raises(BindingError):
        upsert(target, "farms", make_df(spark, "code string, label string"), on)


def test_fully_protected_upsert_appends_and_allocates_keys_for_new_rows_only(
    spark, target
):
    original_files = target.read("farms").inputFiles()
    source_df = make_df(spark, "code string, label string", ("A", "new"), ("N", "new"))
    upsert(target, "farms", source_df, "code", protect="label")
    inserted_row = (10, "N", "new", None, None, "n/a")
    assert collect_rows(target.read("farms"), RESULT_COLUMNS) == multiset(
        *STORED_ROWS, inserted_row
    )
    assert set(original_files) < set(target.read("farms").inputFiles())
    assert target.keys.next_key == 11


def test_source_missing_required_column_can_update_but_not_insert(spark, target):
    source_df = make_df(spark, "code string, size int", ("A", 5), ("N", 6))
    result = upsert(target, "farms", source_df, "code")
    assert collect_rows(result.refused_rows) == multiset(("N", 6, "null_required"))
    assert collect_rows(
        target.read("farms").filter("t_id = 1"), "label size"
    ) == multiset(("old", 5))


@pytest.mark.usefixtures("small_and_large")
def test_unprotected_surrogate_key_is_updated_unless_conflicting_or_referenced(
    spark, target
):
    source_df = make_df(
        spark, "t_id bigint, code string", (21, "A"), (4, "B"), (23, "C")
    )
    result = upsert(target, "farms", source_df, "code")
    assert collect_rows(result.refused_rows, "code reasons") == multiset(
        ("B", "stored_t_id"), ("C", "referenced_t_id")
    )
    farm_rows = collect_rows(target.read("farms"), "t_id code")
    assert farm_rows == multiset((21, "A"), (2, "B"), (3, "C"), (4, None))
    assert target.keys.next_key == 22


def test_update_can_keep_or_change_natural_key_but_rejects_collisions(spark, target):
    source_df = make_df(spark, "t_id bigint, number int", (7, 2), (8, 2), (9, 5))
    result = upsert(target, "plots", source_df, "t_id")
    assert collect_rows(result.refused_rows, "t_id reasons") == multiset(
        (7, "repeated_place,stored_place")
    )
    assert collect_rows(target.read("plots"), "t_id number") == multiset(
        (7, 1), (8, 2), (9, 5)
    )


def test_strict_batches_reject_entire_failed_batch_and_apply_later_batches(
    spark, target
):
    patches_df = make_df(
        spark,
        "delivery int, code string, label string, size int, origin string",
        (4, "N", "later", 2, "later"),
        (1, "A", "twice", 1, None),
        (1, "A", "twice", 1, None),
        (1, "N", "with twice", 1, "lost"),
        (2, "N", "first", 1, None),
        (3, "B", "with null", 3, None),
        (3, "C", None, 3, None),
    )
    binding = Binding(unstored=["delivery"])
    result = upsert_patches(
        target,
        "farms",
        patches_df,
        "code",
        "delivery",
        "origin",
        binding=binding,
        strict_batches=True,
    )
    assert collect_rows(target.read("farms"), RESULT_COLUMNS) == multiset(
        *STORED_ROWS, (10, "N", "later", 2, None, "n/a")
    )
    assert collect_rows(result.refused_rows, "delivery") == {(1,): 3, (3,): 2}


@pytest.mark.usefixtures("small_and_large")
def test_invalid_patches_are_quarantined_unmodified_and_valid_patches_applied(
    spark, target
):
    valid_patches = [(1, 1, "N", 11), (3, 1, None, 12), (5, 2, None, 21)]
    invalid_patches = [(2, 1, "B", 99, "stored_code"), (4, 2, "N", 99, "repeated_code")]
    invalid_patches += [
        (None, 3, None, 98, "null_sequence"),
        (None, 4, None, 99, "null_sequence"),
    ]
    invalid_patches += [(6, 50, None, 99, "null_required")]
    schema = "n int, t_id bigint, code string, size int"
    patches_df = make_df(
        spark,
        schema,
        *valid_patches,
        *valid_patches,
        *(row[:-1] for row in invalid_patches),
    )
    result = upsert_patches(
        target, "farms", patches_df, "t_id", "n", binding=Binding(["n"])
    )
    assert collect_rows(result.refused_rows) == multiset(*invalid_patches)
    assert collect_rows(target.read("farms"), "t_id code size") == multiset(
        (1, "N", 12), (2, "B", 21), (3, "C", 30), (4, None, 40)
    )


def test_patches_that_jointly_violate_unique_key_do_not_block_other_patches(
    spark, tmp_path
):
    schema = "t_id bigint, farm bigint, number int, crop bigint"
    keys_df = make_df(spark, "t_id bigint", (1,), (2,))
    plots_df = make_df(spark, schema, (7, 1, 1, None), (8, 2, 2, None))
    target = make_target(spark, tmp_path, crops=keys_df, farms=keys_df, plots=plots_df)
    conflicting_patches = [(1, 7, 1, 2, None), (2, 7, 2, None, None)]
    patches_df = make_df(
        spark, f"n int, {schema}", *conflicting_patches, (5, 8, 2, None, 1)
    )
    result = upsert_patches(
        target, "plots", patches_df, "t_id", "n", binding=Binding(["n"])
    )
    reasons = "repeated_place,stored_place"
    assert collect_rows(result.refused_rows) == multiset(
        *((*row, reasons) for row in conflicting_patches)
    )
    assert collect_rows(target.read("plots")) == multiset((7, 1, 1, None), (8, 2, 2, 1))


def test_null_key_rows_in_same_batch_are_all_inserted(spark, target):
    patches_df = make_df(
        spark, "n int, code string, label string", (1, None, "x"), (1, None, "y")
    )
    binding = Binding(unstored=["n"])
    upsert_patches(
        target, "farms", patches_df, "code", "n", binding=binding, strict_batches=True
    )
    assert collect_rows(target.read("farms").filter("t_id > 9"), "label") == multiset(
        ("x",), ("y",)
    )


@pytest.mark.parametrize(
    ("kind", "old", "new"),
    [
        ("decimal(18,3)", Decimal("1.5"), Decimal(0)),
        ("date", date(2020, 1, 1), date(1900, 1, 1)),
        ("timestamp_ntz", datetime(2020, 1, 1), datetime(2020, 1, 1, microsecond=1)),
        ("boolean", True, False),
        ("binary", b"\x01", b""),
        ("array<int>", [1, 2], []),
        ("map<string,int>", {"a": 1}, {"b": None}),
        ("struct<a:int,b:string>", {"a": 1, "b": "x"}, {"a": None, "b": None}),
    ],
)
def test_merge_replaces_entire_value_unless_source_is_null(spark, kind, old, new):
    stored_df = make_df(spark, f"k int, v {kind}", (1, old), (2, old))
    merged_df = merge_rows(
        stored_df, make_df(spark, f"k int, v {kind}", (1, new), (2, None)), ["k"]
    )
    assert {row.k: row.asDict(True)["v"] for row in merged_df.collect()} == {
        1: new,
        2: old,
    }


@pytest.mark.parametrize("lopsided", [False, True])
def test_merge_strategies_handle_nulls_and_protected_columns_identically(
    spark, monkeypatch, lopsided
):
    monkeypatch.setattr("loadwright.operators.merge.is_lopsided", lambda *_: lopsided)
    stored_df = make_df(spark, f"{SOURCE_SCHEMA}, note string", *STORED_ROWS)
    source_df = make_df(
        spark,
        "ORIGIN string, code string, size bigint",
        *[
            ("second", "A", None),
            ("second", "B", 0),
            ("second", "D", 50),
            ("second", None, 60),
        ],
    )
    assert collect_rows(
        merge_rows(stored_df, source_df, ["Code"], ["origin"])
    ) == multiset(
        STORED_ROWS[0],
        (2, "B", "old", 0, None, None),
        *STORED_ROWS[2:],
        (None, "D", None, 50, "second", None),
        (None, None, None, 60, "second", None),
    )


def test_compact_raises_on_null_sequence_number(spark):
    with pytest.raises(SparkRuntimeException, match="has no n"):
        compact(
            make_df(spark, "n int, k int, v int", (None, 1, 1)), ["k"], "n"
        ).collect()


nullable_numbers = st.none() | st.integers(0, 2)
nullable_keys = st.none() | st.integers(0, 4)
row_lists = st.lists(
    st.tuples(nullable_keys, nullable_numbers, nullable_numbers), max_size=25
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(stored=row_lists, patches=row_lists)
def test_compacted_upsert_matches_applying_patches_sequentially(spark, stored, patches):
    stored = list({row[0]: row for row in stored}.values())
    expected_rows = [list(row) for row in stored]
    expected_changes = []
    for sequence, (key, value, origin) in enumerate(patches):
        match = next(
            (row for row in expected_rows if key is not None and row[0] == key), None
        )
        if match is None:
            expected_rows.append(match := [key, None, origin])
        if value is not None and value != match[1]:
            expected_changes.append(
                (sequence, key, None if match[1] is None else str(match[1]), str(value))
            )
            match[1] = value

    stored_df = make_df(spark, "k int, v int, origin int", *stored)
    sequenced_patches = [(sequence, *patch) for sequence, patch in enumerate(patches)]
    patches_df = make_df(
        spark,
        "n int, k int, v int, origin int",
        *sequenced_patches[::-1],
        *sequenced_patches[::2],
    )
    merged_df = merge_rows(
        stored_df, compact(patches_df, ["k"], "n", ["origin"]), ["k"], ["origin"]
    )
    assert collect_rows(merged_df) == multiset(*map(tuple, expected_rows))
    actual_changes = collect_rows(
        build_change_log(stored_df, patches_df, ["k"], "n", ["v"]),
        "n k old_value new_value",
    )
    assert actual_changes == multiset(
        *(change for change in expected_changes if change[1] is not None)
    )
