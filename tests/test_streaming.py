from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from loadwright import (
    Binding,
    ParentGate,
    StreamOptions,
    append_stream,
    insert,
    read_quarantine,
    read_report,
    upsert_stream,
    watch_repeated_keys,
    watch_violations,
)
from loadwright.sources import filesystem
from tests.support import (
    NUMBERED_FARMS,
    multiset,
    make_df,
    make_target,
    make_numbered_farms_df,
    reopen_target,
    collect_rows,
    track_shuffled_rows,
    stage_counts,
    stop,
    collect_sorted_values,
)

OPTIONS = StreamOptions("feed", state_partitions=2)
SEQUENCED_BINDING = Binding(unstored=["n"])
FARM_BY_NUMBER = Binding(unstored=["n"], parents_by={"farm": "number"})


class Inbox:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, folder, columns: str):
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._deliveries = count()
        self.stream = spark.readStream.schema(columns).parquet(f"{folder}/*")

    def deliver(self, *rows: tuple) -> None:
        path = f"{self._folder}/{next(self._deliveries)}"
        make_df(self._spark, self._columns, *rows).coalesce(1).write.parquet(path)


@pytest.fixture
def target(spark, tmp_path):
    columns = "t_id bigint, code string, label string, size int, origin string"
    return make_target(
        spark, tmp_path, farms=make_df(spark, columns, (10, "A", "stored", 1, None))
    )


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path, target, monkeypatch, published
):
    inbox = Inbox(spark, tmp_path / "inbox", "n int, label string")
    original_write = filesystem.write_new_text

    def run_stream():
        append_stream(
            reopen_target(target),
            "farms",
            inbox.stream,
            "n",
            OPTIONS,
            binding=SEQUENCED_BINDING,
        ).awaitTermination()

    inbox.deliver((1, "one"), (1, "one"), (2, None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            filesystem,
            "write_new_text",
            lambda *args: stop(published and original_write(*args)),
        )
        run_stream()
    assert reopen_target(target).read("farms").count() == 1 + published

    inbox.deliver((1, "one"), (2, None), (3, "three"))
    run_stream()
    farms = collect_rows(reopen_target(target).read("farms"), "t_id label")
    assert farms == multiset((10, "stored"), (11, "one"), (12, "three"))
    assert collect_rows(read_quarantine(reopen_target(target), "farms")) == multiset(
        (2, None, "null_required")
    )


def test_messages_are_deduplicated_before_the_shuffle(spark, tmp_path, target):
    inbox = Inbox(spark, tmp_path / "inbox", "n int, label string")
    inbox.deliver(*[(1, "flood")] * 30_000, (2, "other"))
    with track_shuffled_rows(spark) as shuffle_counts:
        query = append_stream(
            target, "farms", inbox.stream, "n", OPTIONS, binding=SEQUENCED_BINDING
        )
        query.awaitTermination()
    assert collect_sorted_values(target.read("farms"), "label") == [
        "flood",
        "other",
        "stored",
    ]
    assert 0 < max(shuffle_counts) < 10


def test_messages_with_null_or_duplicate_sequence_are_quarantined(
    spark, tmp_path, target
):
    inbox = Inbox(spark, tmp_path / "inbox", "n int, label string")
    null_sequence_rows = [(None, "a", "null_sequence"), (None, "b", "null_sequence")]
    rejected = [*null_sequence_rows, (1, "c", "repeated_n"), (1, "d", "repeated_n")]
    inbox.deliver(*(row[:2] for row in rejected), (2, "e"))
    append_stream(
        target, "farms", inbox.stream, "n", OPTIONS, binding=SEQUENCED_BINDING
    ).awaitTermination()
    assert collect_sorted_values(target.read("farms"), "label") == ["e", "stored"]
    assert collect_rows(read_quarantine(target, "farms")) == multiset(*rejected)

    watch_options = StreamOptions("watch")
    watch_repeated_keys(
        target, inbox.stream, ["label"], "n", watch_options
    ).awaitTermination()
    assert collect_rows(
        read_quarantine(target, watch_options.name), "n label reasons"
    ) == multiset(*null_sequence_rows)


@pytest.mark.parametrize("threshold", ["10m", "32k", "-1"])
def test_string_parent_keys_resolve_at_any_size(spark, tmp_path, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    target = make_target(
        spark, tmp_path, NUMBERED_FARMS, farms=make_numbered_farms_df(spark)
    )
    inbox = Inbox(spark, tmp_path / "inbox", "n int, number string")
    inbox.deliver(
        (-1, "9"), (-2, "10"), (-3, "nine"), *((n, "009") for n in range(12_000))
    )
    parent_keys = {"farm": "number"}
    binding = Binding(unstored=["n"], parents_by=parent_keys)
    append_stream(
        target, "plots", inbox.stream, "n", OPTIONS, binding=binding
    ).awaitTermination()
    assert collect_rows(target.read("plots"), "farm") == {(109,): 12_001, (110,): 1}

    watch_options = StreamOptions("watch")
    query = watch_violations(
        target, "plots", inbox.stream, [], "n", watch_options, parents_by=parent_keys
    )
    query.awaitTermination()
    assert read_report(target, watch_options).first().unknown_farm_rows == 1

    gate = ParentGate(target, "farms", "number", StreamOptions("gate"))
    gate.start(inbox.stream.filter("n = -1"), inbox.stream, "n").awaitTermination()
    assert (gate.released.count(), collect_sorted_values(gate.waiting, "number")) == (
        12_002,
        ["nine"],
    )


def test_sequence_numbers_of_a_large_batch_are_counted_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    farms = make_numbered_farms_df(spark).filter("number < 1000")
    target = make_target(spark, tmp_path, NUMBERED_FARMS, farms=farms)
    inbox = Inbox(spark, tmp_path / "inbox", "n int, number int")
    inbox.deliver(*((n, n % 1000) for n in range(20_000)), (5, 5))
    with stage_counts(spark, "inputRecords") as input_counts, track_shuffled_rows(
        spark
    ) as shuffle_counts:
        query = append_stream(
            target, "plots", inbox.stream, "n", OPTIONS, binding=FARM_BY_NUMBER
        )
        query.awaitTermination()
    assert collect_sorted_values(target.read("plots"), "t_id") == list(
        range(1100, 21_100)
    )
    assert (sum(input_counts) // 20_000, sum(shuffle_counts) // 20_000) == (6, 2)


@pytest.mark.parametrize(
    "namesakes", [[], [(3, 8)]], ids=["sole parents", "a name stored twice"]
)
def test_invalid_messages_in_large_batches_are_quarantined(
    spark, tmp_path, configure, namesakes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    farms = make_df(
        spark, "t_id bigint, number int", (1, 7), (2, 8), *namesakes
    ).coalesce(1)
    target = make_target(spark, tmp_path, NUMBERED_FARMS, farms=farms)
    inbox = Inbox(spark, tmp_path / "inbox", "n int, number int")
    messages = [
        (1, 7),
        (1, 7),
        (2, 8),
        (3, 7),
        (3, None),
        (4, None),
        (5, 9),
        (None, 7),
        (None, 7),
    ]
    for batch in (messages, [(1, 7), (3, 7), (6, 7)], []):
        inbox.deliver(*batch)
        query = append_stream(
            target, "plots", inbox.stream, "n", OPTIONS, binding=FARM_BY_NUMBER
        )
        query.awaitTermination()

    unique_matches, ambiguous_matches = (
        ([], [(2, 8, "repeated_n")] * 2) if namesakes else ([(2,)], [])
    )
    assert collect_rows(target.read("plots"), "farm") == multiset(
        (1,), (1,), (None,), *unique_matches
    )
    assert collect_rows(read_quarantine(target, "plots")) == multiset(
        (3, 7, "repeated_n"),
        (3, None, "repeated_n"),
        (5, 9, "unknown_farm"),
        (None, 7, "null_sequence"),
        *ambiguous_matches,
    )


def test_state_partitions_default_to_session_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 300})
    assert StreamOptions("feed").partition_by(spark, ["code"]).endswith(" 300)")


def test_late_patches_give_the_same_result_as_in_order_patches(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("loadwright.sources.target.MAX_FOLDERS", 1)
    columns = "n int, code string, label string, size int, origin string"
    inbox = Inbox(spark, tmp_path / "inbox", columns)

    def upsert_and_collect(*patches: tuple):
        inbox.deliver(*patches)
        reopened = reopen_target(target)
        upsert_stream(
            reopened,
            "farms",
            inbox.stream,
            "code",
            "n",
            OPTIONS,
            "origin",
            binding=SEQUENCED_BINDING,
        ).awaitTermination()
        return collect_rows(
            reopen_target(target).read("farms"), "t_id code label size origin"
        )

    assert upsert_and_collect(
        (8, "A", "eight", None, "x"), (9, "N", "nine", None, "nine")
    ) == multiset((10, "A", "eight", 1, None), (11, "N", "nine", None, "nine"))
    late_patches = [
        (1, "A", "one", 5, "x"),
        (2, "N", "two", 2, None),
        (3, None, "three", 3, None),
    ]
    assert upsert_and_collect(*late_patches) == multiset(
        (10, "A", "eight", 5, None),
        (11, "N", "nine", 2, None),
        (12, None, "three", 3, None),
    )
    assert upsert_and_collect(
        (0, "A", "zero", 7, None), (5, "N", "five", 0, "five"), *late_patches
    ) == multiset(
        (10, "A", "eight", 5, None),
        (11, "N", "nine", 0, None),
        (12, None, "three", 3, None),
    )


def test_batch_shuffles_only_the_existing_rows_it_may_update(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    farms = spark.range(20_000).selectExpr(
        "id + 1 t_id", "string(id) code", "'stored' label"
    )
    target = make_target(spark, tmp_path, farms=farms)
    inbox = Inbox(spark, tmp_path / "inbox", "n int, code string, label string")
    later = [(code + 50_000, str(code), "later") for code in range(19_000, 22_000)]
    earlier = [(code, str(code), "earlier") for code in range(18_000, 21_000)]
    with track_shuffled_rows(spark) as shuffle_counts:
        for patches in ([*later, *later[:100]], [*earlier, *later[:1000]]):
            inbox.deliver(*patches)
            upsert_stream(
                target,
                "farms",
                inbox.stream,
                "code",
                "n",
                OPTIONS,
                binding=SEQUENCED_BINDING,
            ).awaitTermination()
    expected_counts = {("stored",): 18_000, ("earlier",): 1000, ("later",): 3000}
    assert collect_rows(target.read("farms"), "label") == expected_counts
    assert max(shuffle_counts) < 5000


def test_child_rows_are_buffered_across_restarts_until_parent_arrives(
    spark, tmp_path, target
):
    parents = Inbox(spark, tmp_path / "parents", "code string")
    children = Inbox(spark, tmp_path / "children", "n int, code string")

    def run_stream() -> tuple[list, list]:
        gate = ParentGate(reopen_target(target), "farms", "code", OPTIONS)
        gate.start(parents.stream, children.stream, "n").awaitTermination()
        return collect_sorted_values(gate.released, "n"), collect_sorted_values(
            gate.waiting, "n"
        )

    parents.deliver(("early",))
    children.deliver((1, "A"), (2, "late"), (3, "never"), (4, None))
    assert run_stream() == ([1], [2, 3])
    parents.deliver(("late",), ("late",), ("A",))
    children.deliver((1, "A"), (2, "late"), (5, "early"))
    assert run_stream() == ([1, 2, 5], [3])

    backlog_folders = reopen_target(target).folders("feed.waiting")
    children.deliver((6, "late"))
    assert run_stream() == ([1, 2, 5, 6], [3])
    assert reopen_target(target).folders("feed.waiting") == backlog_folders

    insert(
        reopen_target(target),
        "farms",
        make_df(spark, "code string, label string", ("never", "x")),
    )
    children.deliver((7, "other"))
    assert run_stream() == ([1, 2, 3, 5, 6], [7])


def test_parent_gate_scans_child_rows_three_times_and_deduplicates_once(
    spark, tmp_path, target, as_if_large
):
    parents = Inbox(spark, tmp_path / "parents", "code string")
    children = Inbox(spark, tmp_path / "children", "n int, code string")
    parents.deliver(("B",))
    children.deliver(*((n, "AB"[n % 2]) for n in range(5000)), (-1, "C"))
    gate = ParentGate(target, "farms", "code", OPTIONS)
    with stage_counts(spark, "inputRecords") as input_counts, track_shuffled_rows(
        spark
    ) as shuffle_counts:
        gate.start(parents.stream, children.stream, "n").awaitTermination()
    assert (gate.released.count(), collect_sorted_values(gate.waiting, "n")) == (
        5000,
        [-1],
    )
    assert (sum(input_counts) // 5000, sum(shuffle_counts) // 5000) == (3, 3)


@pytest.mark.parametrize(
    "others", [[], [-2, -3, -4, -5]], ids=["few missing", "most missing"]
)
def test_parent_gate_handles_edge_cases_for_any_number_of_missing_parents(
    spark, tmp_path, others
):
    farms = make_df(spark, "t_id bigint, number int", (1, 9), (2, 9), (3, None))
    target = make_target(spark, tmp_path, NUMBERED_FARMS, farms=farms)
    parents = Inbox(spark, tmp_path / "parents", "number string")
    children = Inbox(spark, tmp_path / "children", "n int, number string")
    released = [(1, "9"), (2, "009"), (2, "7")]
    waiting = [(3, "nine"), (4, ""), (5, "-1"), *((n, str(n)) for n in others)]
    parents.deliver(("7",), ("7",), (None,), ("nine",))
    children.deliver(*released, *released, *waiting, *waiting, (6, None), (None, "9"))
    gate = ParentGate(target, "farms", "number", OPTIONS)
    gate.start(parents.stream, children.stream, "n").awaitTermination()
    children.deliver()
    gate.start(parents.stream, children.stream, "n").awaitTermination()
    assert (collect_rows(gate.released), collect_rows(gate.waiting)) == (
        multiset(*released),
        multiset(*waiting),
    )
    assert collect_rows(gate.arrived) == multiset((7,))
    assert collect_rows(read_quarantine(target, OPTIONS.name)) == multiset(
        (None, "9", "null_sequence")
    )


def test_child_rows_of_a_hot_parent_key_are_written_by_multiple_tasks(
    spark, tmp_path, target, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": False})
    parents = Inbox(spark, tmp_path / "parents", "code string")
    children = Inbox(spark, tmp_path / "children", "n int, code string")
    for start in range(0, 8000, 2000):
        children.deliver(*((n, "AB"[n % 2]) for n in range(start, start + 2000)))
    gate = ParentGate(target, "farms", "code", OPTIONS)
    for code in "AB":
        parents.deliver((code,))
        gate.start(parents.stream, children.stream, "n").awaitTermination()
    rows_per_file = collect_rows(gate.released.selectExpr("code", "input_file_name()"))
    assert rows_per_file.total() == 8000 and max(rows_per_file.values()) < 4000


def test_duplicate_key_report_is_updated_after_each_batch(spark, tmp_path, target):
    inbox = Inbox(spark, tmp_path / "inbox", "n int, code string")

    def run_and_collect_report(*messages: tuple):
        inbox.deliver(*messages)
        query = watch_repeated_keys(
            reopen_target(target), inbox.stream, ["code"], "n", OPTIONS
        )
        query.awaitTermination()
        return collect_rows(read_report(reopen_target(target), OPTIONS))

    assert run_and_collect_report(
        (5, "a"), (6, "a"), (7, "b"), (8, None), (9, None)
    ) == multiset(("a", 2, 5, 6))
    assert run_and_collect_report((1, "a"), (7, "b")) == multiset(("a", 3, 1, 6))


def test_violation_counts_accumulate_while_the_query_runs(spark, tmp_path, target):
    inbox = Inbox(spark, tmp_path / "inbox", "n int, sender string, farm bigint")
    options = StreamOptions("monitor", interval="100 milliseconds", state_partitions=3)
    query = watch_violations(target, "plots", inbox.stream, ["sender"], "n", options)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for rows in ([(4, None, 10), (2, None, 99)], [(2, None, 99), (1, "x", None)]):
            inbox.deliver(*rows)
            query.processAllAvailable()
    finally:
        query.stop()
    report = collect_rows(read_report(reopen_target(target), options))
    assert report == multiset((None, 3, 0, 2, 4), ("x", 1, 1, 0, 1))
