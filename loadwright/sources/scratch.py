"""Stage intermediate results in the cluster's shared checkpoint directory.

A staged result survives executor loss, returns the same rows on every read, and has a known size
that Spark uses to decide whether to broadcast it. This is the only module in the library that
deletes files, and it only deletes folders that the library named and wrote during the same run.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from loadwright.errors import LoadError
from loadwright.sources.filesystem import get_filesystem_and_path
from loadwright.sources.parquet import Part, read_parquet, write_with_metrics

# Folders to delete when the innermost scope exits. The first is that scope's scratch folder.
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise LoadError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    if folders := _scope.get():
        return f"{folders[0]}/{uuid4().hex}"
    folder = _generate_folder_path(spark)
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block when the block exits."""
    folders = [_generate_folder_path(spark)]
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            _delete_scratch_folder(spark, folder)


def register_for_cleanup(part: Part) -> None:
    """Register a newly written part for deletion when the enclosing `scratch_scope` exits."""
    if folders := _scope.get():
        folders.append(part.path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, [path], rows.schema)


def stage_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return aggregate metrics computed during the write."""
    path = new_scratch_path(rows.sparkSession)
    stats = write_with_metrics(rows, path, metrics)
    return read_parquet(rows.sparkSession, [path], rows.schema), stats


class IterationCheckpointer:
    """Checkpoints loop state, deleting each iteration's checkpoint once the next is written."""

    def __init__(self) -> None:
        self._last: str | None = None

    def stage(self, rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
        spark = rows.sparkSession
        path = new_scratch_path(rows.sparkSession)
        stats = write_with_metrics(rows, path, metrics or {"rows": count("*")})
        if self._last:
            _delete_scratch_folder(spark, self._last)
        self._last = path
        return read_parquet(spark, [path], rows.schema), stats


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def _generate_folder_path(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/loadwright-{uuid4().hex}"
