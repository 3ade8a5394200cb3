from __future__ import annotations

import re
from datetime import UTC, datetime
from functools import partial

import pytest

from loadwright import (
    LOAD_TIME,
    NEW_UUID,
    Binding,
    Field,
    SchemaDefinition,
    Table,
    failed_batches,
    insert,
    read_quarantine,
    report_violations,
    retry_refused,
    try_replace,
    upsert,
)
from loadwright.errors import BindingError, OrphanError
from tests.support import (
    UUID_V4,
    multiset,
    make_df,
    make_target,
    reopen_target,
    collect_rows,
    collect_sorted_values,
)

FARM_SCHEMA = "t_id bigint, code string, label string"


@pytest.fixture
def target(spark, tmp_path):
    farms_df = make_df(
        spark, f"{FARM_SCHEMA}, note string", (1, "A", "a", "keep"), (2, "B", "b", None)
    )
    plots_df = make_df(spark, "t_id bigint, farm bigint, number int", (30, 1, 1))
    return make_target(spark, tmp_path, farms=farms_df, plots=plots_df)


def test_append_binds_by_name_fills_defaults_and_advances_key_counter(spark, target):
    source_df = make_df(spark, "LABEL string, code string, t_id int", ("c", "C", 77))
    result = insert(target, "farms", source_df)
    reopened = reopen_target(target)
    assert (result.inserted, result.refused, reopened.keys.next_key) == (1, 0, 78)
    assert collect_rows(reopened.read("farms"), "t_id code label note") == multiset(
        (1, "A", "a", "keep"), (2, "B", "b", None), (77, "C", "c", "n/a")
    )


def test_low_keys_and_empty_sources_do_not_decrease_key_counter(spark, target):
    insert(target, "farms", make_df(spark, FARM_SCHEMA, (9, "C", "c")))
    insert(target, "farms", make_df(spark, FARM_SCHEMA))
    assert reopen_target(target).keys.next_key == 31


@pytest.mark.usefixtures("small_and_large")
def test_rejected_rows_are_quarantined_unchanged_with_all_reasons(spark, target):
    rows = [
        (None, "N", "x", None, "null_required"),
        (900, "O", None, None, "null_required"),
        (1, "A", "x", 5, "stored_t_id,stored_code,unknown_basket"),
        (10, "R", "x", None, "repeated_t_id,repeated_code"),
        (10, "R", "x", None, "repeated_t_id,repeated_code"),
        (11, "too long", "x", None, "misfit_code"),
        (12, None, "", None, ""),
        (13, None, "", None, ""),
        (14, "a", "x", None, ""),
    ]
    source_df = make_df(
        spark, f"{FARM_SCHEMA}, basket bigint", *(row[:-1] for row in rows)
    )
    result = insert(target, "farms", source_df)
    expected_rejected = multiset(*(row for row in rows if row[-1]))
    assert collect_rows(result.refused_rows) == expected_rejected
    assert (
        collect_rows(read_quarantine(reopen_target(target), "farms"))
        == expected_rejected
    )
    assert collect_sorted_values(target.read("farms"), "t_id") == [1, 2, 12, 13, 14]
    assert target.keys.next_key == 31


@pytest.mark.parametrize(
    "columns", [f"{FARM_SCHEMA}, extra int", "t_id bigint", "reasons string"]
)
def test_binding_error_is_raised_before_truncation(spark, target, columns):
    with pytest.raises(BindingError):
        insert(target, "farms", make_df(spark, columns), truncate_target=True)
    assert (
        target.read("farms").count() == reopen_target(target).read("farms").count() == 2
    )


def test_keyless_insert_resolves_foreign_keys_and_assigns_surrogate_keys_in_order(
    spark, target
):
    source_df = make_df(
        spark,
        "line int, code string, number int",
        *[(4, "B", 1), (1, "A", 2), (2, "?", 1), (3, "A", 1), (5, None, 1)],
    )
    binding = Binding(
        unstored=["line"], parents_by={"farm": "code"}, key_order=["line"]
    )
    result = insert(target, "plots", source_df, binding=binding)
    plot_rows = collect_rows(target.read("plots"), "t_id farm number")
    assert plot_rows == multiset((30, 1, 1), (31, 1, 2), (32, 2, 1))
    assert collect_rows(result.refused_rows, "line reasons") == multiset(
        (2, "unknown_farm"), (3, "stored_place"), (5, "null_required")
    )
    assert reopen_target(target).keys.next_key == 33


def test_parent_lookup_requires_unique_key(spark, target):
    with pytest.raises(BindingError, match="no unique key"):
        binding = Binding(parents_by={"farm": "label"})
        insert(target, "plots", make_df(spark, "label string"), binding=binding)


def test_replace_ignores_existing_keys_and_empty_source_truncates_table(spark, target):
    source_df = make_df(spark, "t_id bigint, farm bigint, number int", (30, 2, 8))
    insert(target, "plots", source_df, truncate_target=True)
    assert collect_rows(target.read("plots")) == multiset((30, 2, 8, None))
    insert(target, "plots", source_df.limit(0), truncate_target=True)
    assert reopen_target(target).read("plots").count() == 0


def test_referenced_table_is_replaced_only_if_no_rows_are_orphaned(spark, target):
    with pytest.raises(OrphanError):
        insert(
            target,
            "farms",
            make_df(spark, FARM_SCHEMA, (2, "B", "new")),
            truncate_target=True,
        )
    assert collect_sorted_values(reopen_target(target).read("farms"), "label") == [
        "a",
        "b",
    ]

    result = try_replace(target, "farms", make_df(spark, FARM_SCHEMA, (1, "B", "new")))
    assert result.is_replaced
    assert collect_rows(result.lost, "t_id orphans") == multiset((2, 0))
    assert collect_rows(
        reopen_target(target).read("farms"), "t_id code note"
    ) == multiset((1, "B", "n/a"))


def test_invalid_row_fails_only_its_own_batch(spark, target):
    source_df = make_df(
        spark,
        "t_id bigint, label string, origin string",
        *[
            (3, "x", "good"),
            (4, "x", "bad"),
            (1, "x", "bad"),
            (5, "x", None),
            (6, None, None),
        ],
    )
    result = insert(target, "farms", source_df, batch="origin")
    assert collect_sorted_values(target.read("farms"), "t_id") == [1, 2, 3]
    assert collect_rows(failed_batches(result.refused_rows, "origin")) == multiset(
        ("bad", "stored_t_id", 1), (None, "null_required", 1)
    )


def test_report_violations_does_not_insert_rows(spark, target):
    report_df = report_violations(
        target, "farms", make_df(spark, FARM_SCHEMA, (1, "X", "x"), (5, "Y", "y"))
    )
    assert collect_rows(report_df) == multiset((1, "X", "x", "stored_t_id"))
    assert reopen_target(target).read("farms").count() == 2
    assert read_quarantine(reopen_target(target), "farms").count() == 1


def test_retry_loads_only_rows_whose_parent_now_exists(spark, target):
    plots_df = make_df(spark, "t_id bigint, farm bigint", (40, 7), (41, 8), (30, 7))
    insert(target, "plots", plots_df)
    insert(target, "farms", make_df(spark, FARM_SCHEMA, (7, "G", "g")))
    for _ in range(2):
        retry_refused(target, "plots", partial(insert, target, "plots"))
        assert collect_rows(target.read("plots"), "t_id farm") == multiset(
            (30, 1), (40, 7)
        )
        assert collect_sorted_values(
            read_quarantine(reopen_target(target), "plots"), "t_id"
        ) == [30, 41]


def test_failed_batch_is_retried_atomically(spark, target):
    rows = [(40, 1, "a"), (41, 2, "a"), (42, 7, "a"), (43, 7, "b"), (30, 1, "b")]
    plots_df = make_df(spark, "t_id bigint, farm bigint, sender string", *rows)
    insert_rows = partial(insert, target, "plots", binding=Binding(unstored=["sender"]))
    insert_batches = partial(insert_rows, batch="sender")
    assert insert_batches(plots_df).inserted == 0
    insert(target, "farms", make_df(spark, FARM_SCHEMA, (7, "G", "g")))

    assert retry_refused(target, "plots", insert_rows) == []
    assert collect_sorted_values(target.read("plots"), "t_id") == [30]
    retry_refused(target, "plots", insert_batches)
    assert collect_sorted_values(reopen_target(target).read("plots"), "t_id") == [
        30,
        40,
        41,
        42,
    ]
    assert collect_rows(read_quarantine(target, "plots"), "t_id reasons") == multiset(
        (30, "stored_t_id"), (43, "failed_batch")
    )


def test_computed_defaults_are_applied_once_and_only_to_omitted_columns(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    computed_fields = [
        Field("tid", "string", required=True, default_sql=NEW_UUID),
        Field("seen", "timestamp_ntz", default_sql=LOAD_TIME),
    ]
    fields = [Field("t_id", "bigint"), Field("label", "string"), *computed_fields]
    definition = SchemaDefinition([Table("notes", fields, unique={"tid": ["tid"]})])
    target = make_target(spark, tmp_path, definition)
    start_time = datetime.now(UTC)
    insert(target, "notes", make_df(spark, "t_id bigint", (1,), (2,)))
    insert(
        target, "notes", make_df(spark, "t_id bigint, seen timestamp_ntz", (3, None))
    )
    row1, row2, row3 = sorted(
        initial_rows := collect_rows(target.read("notes"), "t_id tid seen")
    )
    assert start_time <= row1[2].replace(tzinfo=UTC) <= datetime.now(UTC)
    assert (row2[2], row3[2]) == (row1[2], None)
    assert len({tid for _, tid, _ in initial_rows if re.fullmatch(UUID_V4, tid)}) == 3

    upsert(
        reopen_target(target),
        "notes",
        make_df(spark, "t_id bigint, label string", (1, "x")),
        "t_id",
    )
    assert (
        collect_rows(reopen_target(target).read("notes"), "t_id tid seen")
        == initial_rows
    )


def test_rejections_propagate_through_self_referencing_foreign_keys(spark, tmp_path):
    foreign_keys = [
        Field(name, "bigint", references="people") for name in ("mother", "father")
    ]
    people_table = Table("people", [Field("t_id", "bigint"), *foreign_keys])
    schema_ddl = "t_id bigint, mother bigint, father bigint"
    existing_df = make_df(spark, schema_ddl, (1, None, None))
    target = make_target(
        spark, tmp_path, SchemaDefinition([people_table]), people=existing_df
    )

    valid_rows = [(2, 1, 3), (3, 2, None), (4, 4, 4)]
    invalid_rows = [
        (5, 99, None),
        (6, None, 5),
        (7, 6, 1),
        (8, 1, 1),
        (8, 1, 1),
        (9, 8, None),
    ]
    result = insert(
        target, "people", make_df(spark, schema_ddl, *valid_rows, *invalid_rows)
    )
    assert collect_sorted_values(target.read("people"), "t_id") == [1, 2, 3, 4]
    assert collect_rows(
        result.refused_rows.filter("t_id IN (6, 7)"), "t_id reasons"
    ) == multiset((6, "unknown_father"), (7, "unknown_mother"))
