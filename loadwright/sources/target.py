"""A target schema on shared storage, updated through atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, and it cannot update
two tables atomically. A load therefore only writes new Parquet folders, then publishes a small JSON
commit record containing each table's folders, the key counter and the progress of resumable runs.
A load that stops before writing that record has no visible effect.

The commit record tracks folders rather than files, with a bounded number per table partition.
Updates are copy-on-write: changing stored rows rewrites the partitions that contain them.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.counter import KeyCounter
from loadwright.definitions import SchemaDefinition
from loadwright.errors import ConflictError, DefinitionError, LoadError
from loadwright.operators.key_space import get_max_key
from loadwright.sources import filesystem
from loadwright.sources.parquet import (
    PARTITION,
    Part,
    build_partition_column,
    read_parquet,
    write_part,
)

MAX_PARTITIONS = 4096
MAX_FOLDERS = 16

_COMMIT_LOG_DIR = "_published"
_RECORDS_PER_FOLDER = 1000
# Placeholder partition ID for unpartitioned tables and for a table's initial data.
_UNSORTED = "any"

Reducer = Callable[[DataFrame], DataFrame]


@dataclass
class _State:
    # Data folders, keyed by table name and then partition ID.
    folders: dict[str, dict[str, list[str]]]
    # Folders, by table, that still need to be scanned to advance the key counter.
    uncounted: dict[str, list[str]] = field(default_factory=dict)
    side_tables: dict[str, dict] = field(default_factory=dict)
    progress: dict[str, object] = field(default_factory=dict)
    keys: KeyCounter = field(default_factory=KeyCounter)
    working_keys: KeyCounter = field(default_factory=KeyCounter)
    version: int = 0


class TargetSchema:
    """A schema's tables and their shared key counter. Supports one writer at a time.

    In addition to the defined tables, it stores side tables such as quarantines and reports. These
    have columns but no validation rules, and are named `<owner>.<purpose>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        definition: SchemaDefinition,
        state: _State,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.definition = definition
        self._state = state
        self._open_blocks = 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        definition: SchemaDefinition,
        existing: Mapping[str, str] | None = None,
    ) -> TargetSchema:
        """Create a schema, or open it with its data and key counter intact if it already exists.

        `existing` maps tables to unpartitioned Parquet files or folders of initial data. These are
        read in place and never modified; the first update copies them into partitions.
        """
        if _find_latest_commit(spark, root):
            target = cls.open(spark, root)
            if json.dumps(target.definition.to_dict()) != json.dumps(
                definition.to_dict()
            ):
                raise DefinitionError(f"{root} holds a schema with another definition")
            return target
        folders = {name: {} for name in definition.names}
        for name, path in (existing or {}).items():
            folders[definition[name].name][_UNSORTED] = [
                filesystem.qualify_path(spark, path)
            ]
        target = cls(spark, root, definition, _State(folders))
        target.restart_keys()
        target._publish()
        return target

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> TargetSchema:
        """Open the schema at its latest commit."""
        if not (commit_path := _find_latest_commit(spark, root)):
            raise DefinitionError(f"there is no target schema in {root}")
        commit = json.loads(filesystem.read_text(spark, commit_path))
        definition = SchemaDefinition.from_dict(commit.pop("definition"))
        counters = {
            name: KeyCounter(**commit.pop(name)) for name in ("keys", "working_keys")
        }
        return cls(spark, root, definition, _State(**commit, **counters))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Later loads do not affect the returned DataFrame."""
        return self._read(name, self.folders(name))

    def read_keys(self, name: str) -> DataFrame:
        return self.read(name).select(self.definition[name].key)

    def snapshot(self) -> TargetSchema:
        """Return an isolated snapshot of the schema. A snapshot never commits its own changes."""
        snapshot = copy.copy(self)
        snapshot._state = copy.deepcopy(self._state)
        snapshot._open_blocks = 1
        return snapshot

    def accept(self, snapshot: TargetSchema) -> None:
        """Replace the schema's state with that of one of its snapshots."""
        if snapshot._state.version != self._state.version:
            raise ConflictError(f"{self.root} has changed since the snapshot was taken")
        with self.publishing():
            self._state = copy.deepcopy(snapshot._state)

    def folders(self, name: str) -> list[str]:
        return [
            path
            for paths in self._state.folders.get(name, {}).values()
            for path in paths
        ]

    def edition(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table changes."""
        return sha256(json.dumps(self.folders(name)).encode()).hexdigest()[:16]

    def partition_of(self, name: str) -> Column | None:
        """Return the table's partition ID expression, or None if it is unpartitioned."""
        metadata = self._state.side_tables.get(name)
        expression = (
            metadata["partition_by"] if metadata else self.definition[name].partition_by
        )
        return build_partition_column(expression)

    def side_tables(self, prefix: str) -> list[str]:
        return [
            name for name in self._state.side_tables if name.startswith(f"{prefix}.")
        ]

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders under the root, for a retention job that runs between loads."""
        referenced = self.open(self.spark, self.root)._used_folders()
        ancestors, frontier = set(), referenced
        while frontier := set(map(dirname, frontier)) - ancestors:
            ancestors |= frontier
        top_level_folders = filesystem.list_folders(self.spark, self.root)
        candidates = [
            path for path in top_level_folders if not basename(path).startswith("_")
        ]
        for path in candidates:
            candidates += (
                filesystem.list_folders(self.spark, path) if path in ancestors else []
            )
        return [
            path
            for path in candidates
            if path not in referenced and path not in ancestors
        ]

    @property
    def keys(self) -> KeyCounter:
        """The key counter shared by all tables. First access scans any pre-existing rows."""
        if unscanned := self._state.uncounted.items():
            key_dfs = (
                self._read(t, paths).select(self.definition[t].key)
                for t, paths in unscanned
            )
            self._state.keys.advance_past(get_max_key(key_dfs))
            self._state.uncounted = {}
        return self._state.keys

    @property
    def working_keys(self) -> KeyCounter:
        """The counter that models use to assign keys to their own rows before loading."""
        return self._state.working_keys

    @property
    def progress(self) -> dict[str, object]:
        """Progress markers for resumable runs, committed atomically with the rows they cover."""
        return self._state.progress

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll them back on failure. Blocks may nest."""
        previous_state = copy.deepcopy(self._state)
        self._open_blocks += 1
        try:
            yield
            if self._open_blocks == 1 and self._state != previous_state:
                self._publish()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._open_blocks -= 1

    def restart_keys(self) -> None:
        """Reset the key counter to 1, or to one past the highest key still stored."""
        self._state.keys.restart()
        self._state.uncounted = {
            table.name: folders
            for table in self.definition.tables
            if table.key and (folders := self.folders(table.name))
        }

    def add_side_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Register a side table if it does not already exist."""
        with self.publishing():
            metadata = {"schema": schema.jsonValue(), "partition_by": partition_by}
            self._state.side_tables.setdefault(name, metadata)
            self._state.folders.setdefault(name, {})

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid4().hex}"

    def attach(self, name: str, part: Part, fold: Reducer | None = None) -> None:
        """Add a written part to a table. For defined tables, advance the counter past its keys.

        If a partition exceeds `MAX_FOLDERS`, compact its smallest folders, applying `fold` if set.
        """
        if part.count:
            partition_folders = self._folders_to_change(name)
            new_folders = (
                part.partitions() if part.is_partitioned else {_UNSORTED: part.path}
            )
            for partition, path in new_folders.items():
                partition_folders.setdefault(partition, []).append(path)
                if len(partition_folders[partition]) > MAX_FOLDERS:
                    partition_folders[partition] = self._merge_smallest(
                        name, partition_folders[partition], fold
                    )
            if len(partition_folders.keys() - {_UNSORTED}) > MAX_PARTITIONS:
                raise DefinitionError(
                    f"{name} would have more than {MAX_PARTITIONS} partitions"
                )
        if name in self.definition.names:
            self._state.keys.advance_past(part.max_key)

    def append(self, name: str, df: DataFrame, fold: Reducer | None = None) -> Part:
        """Append rows without validating them. `df` must contain the table's columns."""
        df = df.select(self._schema(name).names)
        partition = self.partition_of(name)
        is_side_table = name in self._state.side_tables
        if is_side_table and partition is not None:
            # Side tables are hash-partitioned: rebalance, or every task writes to every partition.
            df = df.withColumn(PARTITION, partition).hint("rebalance", PARTITION)
            df = df.drop(PARTITION)
        key = None if is_side_table else self.definition[name].key
        part = write_part(df, self.new_folder(name), key, partition)
        self.attach(name, part, fold)
        return part

    def clear(self, name: str) -> None:
        self._folders_to_change(name).clear()

    def withdraw(
        self, name: str, get_affected_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Detach the partitions matched by `get_affected_rows` and return all of their rows.

        The caller must append any rows that should be retained.
        """
        partition_id = self.partition_of(name)
        return self.withdraw_partitions(
            name,
            lambda: get_affected_rows(self.read(name))
            .select(partition_id, partition_id)
            .toDF("first", "last"),
        )

    def withdraw_partitions(
        self, name: str, get_ranges: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like `withdraw`, without a scan: `get_ranges` returns inclusive partition ID ranges."""
        partition_folders = self._folders_to_change(name)
        ranges = (
            get_ranges().distinct().collect()
            if partition_folders.keys() - {_UNSORTED}
            else []
        )
        affected = [
            p
            for p in partition_folders
            if p == _UNSORTED or any(lo <= int(p) <= hi for lo, hi in ranges)
        ]
        return self._read(
            name,
            [
                path
                for partition in affected
                for path in partition_folders.pop(partition)
            ],
        )

    def _used_folders(self) -> set[str]:
        return set().union(
            *map(self.folders, self._state.folders), *self._state.uncounted.values()
        )

    def _merge_smallest(
        self, name: str, paths: list[str], fold: Reducer | None
    ) -> list[str]:
        """Compact the two smallest folders, plus each next one no larger than the running total."""
        sizes = {path: filesystem.get_size_bytes(self.spark, path) for path in paths}
        paths, count = sorted(paths, key=sizes.get), 2
        while count < len(paths) and sizes[paths[count]] <= sum(
            map(sizes.get, paths[:count])
        ):
            count += 1
        df = self._read(name, paths[:count])
        compacted_path = self.new_folder(name)
        (fold(df) if fold else df).write.parquet(compacted_path)
        return [*paths[count:], compacted_path]

    def _folders_to_change(self, name: str) -> dict[str, list[str]]:
        if not self._open_blocks:
            raise LoadError(f"{name} can only be changed inside `publishing()`")
        return self._state.folders[name]

    def _schema(self, name: str) -> StructType:
        if name in self._state.side_tables:
            return StructType.fromJson(self._state.side_tables[name]["schema"])
        return self.definition[name].schema

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        return read_parquet(self.spark, paths, self._schema(name))

    def _publish(self) -> None:
        self._state.version += 1
        commit = {"definition": self.definition.to_dict(), **asdict(self._state)}
        folder_index, file_index = divmod(self._state.version, _RECORDS_PER_FOLDER)
        path = f"{self.root}/{_COMMIT_LOG_DIR}/{folder_index:09d}/{file_index:03d}.json"
        try:
            filesystem.write_new_text(self.spark, path, json.dumps(commit))
        except FileExistsError:
            raise ConflictError(
                f"{self.root} has changed; open it and load again"
            ) from None


def _find_latest_commit(spark: SparkSession, root: str) -> str | None:
    """Return the latest commit's path, if any. Numbered folders avoid listing the entire log."""
    for name in reversed(filesystem.list_names(spark, f"{root}/{_COMMIT_LOG_DIR}")):
        folder = f"{root}/{_COMMIT_LOG_DIR}/{name}"
        if commit_files := [
            n for n in filesystem.list_names(spark, folder) if n.endswith(".json")
        ]:
            return f"{folder}/{commit_files[-1]}"
    return None
