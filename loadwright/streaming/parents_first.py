"""Buffer child messages until their parent arrives on another stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.predicates import first_label
from loadwright.operators.relations import cast_to_table_types, union_all
from loadwright.operators.sizing import prefilter_stored_rows
from loadwright.operators.skew import hottest, flag_membership
from loadwright.sources.parquet import ROUTE, Part, write_routed
from loadwright.sources.scratch import register_for_cleanup
from loadwright.sources.target import TargetSchema
from loadwright.streaming.copies import deduplicate_increment
from loadwright.streaming.runner import StreamOptions, start_load

# The join key `on`, cast to its type in the parent table.
_PARENT = "_parent"


@dataclass(frozen=True)
class ParentGate:
    """Buffers each child until its join key `on` matches a known parent, then releases it once.

    A parent is known if it exists in `parent_table` or has arrived on the parent stream. Children
    are buffered in a side table because a stream-stream join would keep the state for all children
    of one parent in a single task. Buffered children never expire; null join keys are ignored.
    """

    target: TargetSchema
    parent_table: str
    on: str
    options: StreamOptions

    @property
    def arrived(self) -> DataFrame:
        """Parent keys that were not in the parent table when they arrived on the stream."""
        return self.target.read(self._side_table("arrived")).toDF(self.on)

    @property
    def released(self) -> DataFrame:
        return self.target.read(self._side_table("released")).drop(_PARENT)

    @property
    def waiting(self) -> DataFrame:
        return self.target.read(self._side_table("waiting")).drop(_PARENT)

    def start(
        self, parents_df: DataFrame, children_df: DataFrame, sequence_col: str
    ) -> StreamingQuery:
        """Start a single query over both streams, deduplicating children on `sequence_col`.

        Children with a null sequence number go to the quarantine table named after the stream.
        """
        parents_df, children_df = map(
            self._with_parent, (parents_df.select(self.on), children_df)
        )
        partition_expr = self.options.partition_by(self.target.spark, [_PARENT])
        self.target.add_side_table(
            self._side_table("arrived"), parents_df.select(_PARENT).schema
        )
        self.target.add_side_table(self._side_table("released"), children_df.schema)
        self.target.add_side_table(
            self._side_table("waiting"), children_df.schema, partition_expr
        )
        parent_keys_df = parents_df.select(_PARENT, lit(False).alias("_is_child"))
        combined_df = union_all(
            [
                children_df.filter(isnotnull(self.on)).withColumn(
                    "_is_child", lit(True)
                ),
                parent_keys_df.filter(isnotnull(_PARENT)),
            ]
        )
        return start_load(
            self.target, combined_df, partial(self._load, sequence_col), self.options
        )

    def _with_parent(self, df: DataFrame) -> DataFrame:
        cast_cols = cast_to_table_types(
            self.target.read(self.parent_table), df, {self.on: col(self.on)}
        )
        return df.withColumn(_PARENT, cast_cols[self.on])

    def _load(self, sequence_col: str, batch_df: DataFrame) -> None:
        """Release children with a known parent and buffer the rest.

        The backlog is only checked against new parents, unless another load has changed the parent
        table.
        """
        target = self.target
        backlog_table = self._side_table("waiting")
        fingerprint = target.edition(self.parent_table)
        parents_changed = target.progress.get(backlog_table, fingerprint) != fingerprint
        target.progress[backlog_table] = fingerprint

        lookup_keys_df = batch_df.select(_PARENT, "_is_child")
        if parents_changed:
            lookup_keys_df = union_all(
                [lookup_keys_df, target.read(backlog_table).select(_PARENT)]
            )
        existing, new, missing = self._learn_parents(lookup_keys_df)

        children_df = batch_df.filter("_is_child").drop("_is_child", _PARENT)
        children_df = deduplicate_increment(
            target, self.options.name, children_df, sequence_col
        )
        flagged_df = _flag_known_parents(
            self._with_parent(children_df), existing, new, missing
        )
        if target.folders(backlog_table) and (parents_changed or new.count):
            release_keys_df = (
                _union_parent_keys(existing, new)
                if parents_changed
                else _union_parent_keys(new)
            )
            backlog_df = target.withdraw(backlog_table, lambda _: release_keys_df)
            flagged_df = flagged_df.unionByName(
                flag_membership(backlog_df, col(_PARENT), release_keys_df, "_known")
            )
        routed_df = flagged_df.withColumn(ROUTE, col("_known").cast("string")).drop(
            "_known"
        )
        released, waiting = self._split(routed_df, ["true", "false"])
        register_for_cleanup(waiting)
        target.attach(self._side_table("released"), released)
        if waiting.count:
            target.append(backlog_table, waiting.rows)

    def _learn_parents(self, lookup_keys_df: DataFrame) -> list[Part]:
        """Split parent keys into existing, new and missing parts, and record the new keys.

        `_children` holds each key's child count in the micro-batch, including duplicates.
        """
        stored_df = self.target.read(self.parent_table).select(
            col(self.on).alias(_PARENT)
        )
        existing_dfs = (
            prefilter_stored_rows(parents_df, lookup_keys_df, [_PARENT]).withColumn(
                "_earlier", lit(True)
            )
            for parents_df in (stored_df, self.arrived.toDF(_PARENT))
        )
        route_conditions = {
            "old": bool_or("_earlier"),
            "new": bool_or(~col("_is_child")),
        }
        counts_df = (
            union_all(
                [lookup_keys_df.withColumn("_earlier", lit(False)), *existing_dfs]
            )
            .groupBy(_PARENT)
            .agg(
                first_label(route_conditions, "missing").alias(ROUTE),
                bool_or(~col("_earlier")).alias("_is_asked"),
                count_if("_is_child").alias("_children"),
            )
            .filter("_is_asked")
        )
        existing, new, missing = self._split(
            counts_df.drop("_is_asked"), [*route_conditions, "missing"]
        )
        register_for_cleanup(existing)
        register_for_cleanup(missing)
        self.target.attach(self._side_table("arrived"), new)
        return [existing, new, missing]

    def _split(self, df: DataFrame, routes: Sequence[str]) -> list[Part]:
        return write_routed(df, self.target.new_folder(self.options.name), routes)

    def _side_table(self, purpose: str) -> str:
        return f"{self.options.name}.{purpose}"


def _flag_known_parents(
    children_df: DataFrame, existing: Part, new: Part, missing: Part
) -> DataFrame:
    """Flag children with a known parent, using the smaller of the known and missing key sets."""
    counts_df = union_all(part.rows for part in (existing, new, missing))
    parent_key = col(_PARENT)
    get_hot_keys = partial(hottest, counts_df, [_PARENT], "_children")
    if existing.count + new.count <= missing.count:
        return flag_membership(
            children_df,
            parent_key,
            _union_parent_keys(existing, new),
            "_known",
            get_hot_keys,
        )
    flagged_df = flag_membership(
        children_df, parent_key, _union_parent_keys(missing), "_missing", get_hot_keys
    )
    return flagged_df.withColumn(
        "_known", parent_key.isNotNull() & ~col("_missing")
    ).drop("_missing")


def _union_parent_keys(*parts: Part) -> DataFrame:
    return union_all(part.rows.select(_PARENT) for part in parts)
