"""Spark session configuration tuned for loads. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep one file open per output partition instead of sorting each task's rows by partition
    # first. A task that reaches this limit falls back to sorting its remaining rows.
    MAX_FILE_WRITERS_CONF: "16",
    # Reduce planning overhead: a load builds many plans, and a stream keeps rebuilding the same ones.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Without the native Hadoop library, the default local file system spawns several processes for
# every file it writes. These settings avoid most of them.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_writes_lock, _write_settings, _running_writes = Lock(), ExitStack(), 0


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("loadwright").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `MAX_FILE_WRITERS_CONF` from `SETTINGS`, unless the session already sets it.

    A write planned without a sort needs the setting until it finishes. When contexts overlap, as
    with two concurrent streams, the setting is therefore only reverted when the last one exits.
    """
    global _running_writes
    with _writes_lock:
        if spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None:
            _write_settings.enter_context(
                overridden(
                    spark, {MAX_FILE_WRITERS_CONF: SETTINGS[MAX_FILE_WRITERS_CONF]}
                )
            )
        _running_writes += 1
    try:
        yield
    finally:
        with _writes_lock:
            _running_writes -= 1
            if not _running_writes:
                _write_settings.close()
