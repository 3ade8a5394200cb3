from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadwright import SchemaDefinition, TargetSchema, insert, upsert
from loadwright.errors import ConflictError, DefinitionError, LoadError
from loadwright.sources import filesystem
from loadwright.sources.scratch import scratch_scope, get_checkpoint_dir, stage
from loadwright.sources.target import MAX_FOLDERS
from tests.support import (
    CROPS,
    LAND,
    SimulatedCrash,
    multiset,
    make_df,
    make_target,
    reopen_target,
    collect_rows,
    stop,
)

PARTITIONED_CROPS = SchemaDefinition([replace(CROPS, partition_by="t_id div 10")])


def make_crops_df(spark, *keys: int):
    return make_df(
        spark, "t_id bigint, name string", *((key, f"crop {key}") for key in keys)
    )


def test_new_schema_has_empty_tables_with_declared_columns(spark, tmp_path):
    target = make_target(spark, tmp_path)
    assert target.read("crops").schema.simpleString() == CROPS.schema.simpleString()
    assert target.read("crops").count() == 0
    assert target.keys.next_key == 1


def test_recreating_a_schema_preserves_rows_and_counter(spark, tmp_path):
    target = make_target(spark, tmp_path, crops=make_crops_df(spark, 7))
    with target.publishing():
        assert target.keys.take(10) == 8
    recreated = TargetSchema.create(spark, target.root, LAND)
    assert (recreated.keys.next_key, recreated.read("crops").count()) == (18, 1)
    with pytest.raises(DefinitionError):
        TargetSchema.create(spark, target.root, SchemaDefinition([CROPS]))


def test_opening_a_folder_without_a_schema_fails(spark, tmp_path):
    with pytest.raises(DefinitionError):
        TargetSchema.open(spark, str(tmp_path))


def test_load_that_crashes_before_commit_changes_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    target = make_target(spark, tmp_path, crops=make_crops_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "move", stop)
        insert(target, "crops", make_crops_df(spark, 50), truncate_target=True)
    for handle in (target, reopen_target(target)):
        assert (collect_rows(handle.read_keys("crops")), handle.keys.next_key) == (
            multiset((1,)),
            2,
        )
    insert(
        reopen_target(target), "crops", make_crops_df(spark, 50), truncate_target=True
    )
    assert collect_rows(reopen_target(target).read_keys("crops")) == multiset((50,))


def test_loads_in_one_publishing_block_commit_atomically(spark, tmp_path):
    target = make_target(spark, tmp_path)
    with target.publishing():
        insert(target, "crops", make_crops_df(spark, 1))
        assert insert(target, "crops", make_crops_df(spark, 1, 2)).refused == 1
        assert reopen_target(target).read("crops").count() == 0
    assert reopen_target(target).read("crops").count() == 2


def test_snapshot_load_is_isolated_until_accepted(spark, tmp_path):
    target = make_target(spark, tmp_path)
    snapshot = target.snapshot()
    insert(snapshot, "crops", make_crops_df(spark, 1))
    assert (
        snapshot.read("crops").count(),
        reopen_target(target).read("crops").count(),
    ) == (1, 0)
    target.accept(snapshot)
    assert reopen_target(target).read("crops").count() == 1
    with pytest.raises(ConflictError):
        target.accept(snapshot)


def test_write_outside_a_publishing_block_fails(spark, tmp_path):
    with pytest.raises(LoadError, match="publishing"):
        make_target(spark, tmp_path).clear("crops")


def test_concurrent_writer_raises_conflict_instead_of_overwriting(spark, tmp_path):
    first_writer = make_target(spark, tmp_path)
    second_writer = reopen_target(first_writer)
    insert(first_writer, "crops", make_crops_df(spark, 1))
    with pytest.raises(ConflictError):
        insert(second_writer, "crops", make_crops_df(spark, 2))
    assert collect_rows(reopen_target(first_writer).read_keys("crops")) == multiset(
        (1,)
    )


@pytest.mark.usefixtures("as_if_large")
def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    target = make_target(spark, tmp_path / "odd [name] 100%", PARTITIONED_CROPS)
    with target.publishing():
        target.append(
            "crops",
            spark.range(40, numPartitions=4).selectExpr("id t_id", "'old' name"),
        )
    before_df = target.read("crops")
    upsert(target, "crops", make_crops_df(spark, 15), "t_id")

    after_df = reopen_target(target).read("crops")
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 3
    assert collect_rows(after_df) == multiset(
        *((n, "crop 15" if n == 15 else "old") for n in range(40))
    )
    assert collect_rows(before_df, "name") == {("old",): 40}

    obsolete = target.obsolete_folders()
    assert sum(folder.endswith("_partition=1") for folder in obsolete) == 1
    assert not any(
        active.startswith(tuple(obsolete)) for active in target.folders("crops")
    )


def test_manifest_lists_no_files_and_does_not_grow_with_upserts(spark, tmp_path):
    existing_df = spark.range(40, numPartitions=40).selectExpr("id t_id", "'old' name")
    target = make_target(spark, tmp_path, PARTITIONED_CROPS, crops=existing_df)
    manifest_sizes = set()
    for key in (3, 15, 27, 16):
        upsert(target, "crops", make_crops_df(spark, key), "t_id")
        manifest_sizes.add(
            max(Path(target.root.removeprefix("file:")).rglob("*.json")).stat().st_size
        )
        assert len(target.folders("crops")) == 4
    assert len(manifest_sizes) == 1
    assert collect_rows(target.read("crops"), "name")[("old",)] == 36


def test_row_that_changes_partition_is_not_duplicated(spark, tmp_path):
    definition = SchemaDefinition([replace(CROPS, partition_by="length(name)")])
    target = make_target(spark, tmp_path, definition)
    existing_df = make_df(
        spark, "t_id bigint, name string", (1, None), (2, "x"), (3, "oat")
    )
    insert(target, "crops", existing_df)
    upsert(target, "crops", make_crops_df(spark, 1, 2), "t_id")
    assert collect_rows(reopen_target(target).read("crops")) == multiset(
        (1, "crop 1"), (2, "crop 2"), (3, "oat")
    )
    assert len(target.folders("crops")) == 2


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadwright.sources.target._RECORDS_PER_FOLDER", 7)
    target = make_target(
        spark, tmp_path, crops=make_crops_df(spark, *range(100, 20_100))
    )
    (large_folder,) = target.folders("crops")
    for key in range(MAX_FOLDERS + 2):
        with target.publishing():
            target.append("crops", make_crops_df(spark, key))
        assert (
            large_folder in target.folders("crops")
            and len(target.folders("crops")) <= MAX_FOLDERS
        )
    assert reopen_target(target).read("crops").count() == 20_000 + MAX_FOLDERS + 2


@pytest.mark.usefixtures("as_if_large")
def test_external_files_with_special_characters_in_names_are_read_but_not_modified(
    spark, tmp_path
):
    files = [tmp_path / "crops" / f"{key} é+%20[x].parquet" for key in (1, 2)]
    files[0].parent.mkdir()
    for key, file in enumerate(files, start=1):
        pq.write_table(pa.table({"t_id": [key], "name": ["old"]}), file)
    contents = [file.read_bytes() for file in files]

    existing_paths = {"crops": str(tmp_path / "crops")}
    target = TargetSchema.create(spark, str(tmp_path / "target"), LAND, existing_paths)
    upsert(target, "crops", make_crops_df(spark, 2), "t_id")
    assert collect_rows(reopen_target(target).read("crops")) == multiset(
        (1, "old"), (2, "crop 2")
    )
    assert [file.read_bytes() for file in files] == contents


def test_scratch_scope_cleans_up_only_its_own_staged_data(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    unscoped_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert stage(spark.range(3)).inputFiles()[0].startswith(checkpoint_dir.as_uri())
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
