"""Source validation state: the values each row would write, and any reasons to reject it.

The checks themselves are in `rules`. They read the source more than once, so it must be
deterministic, as files and tables are. Use `scratch.stage` to materialize any other source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from loadwright.definitions import Table
from loadwright.errors import BindingError
from loadwright.functions.predicates import all_labels, any_of, first_label
from loadwright.operators.binding import (
    bind_names,
    convert_columns,
    default_value,
    names_except,
    with_defaults,
)
from loadwright.operators.key_filter import apply_with_bloom_filter
from loadwright.operators.relations import (
    deduplicate_with_counts,
    distinct_rows,
    cast_to_table_types,
)
from loadwright.operators.sizing import (
    allows_broadcast,
    prefilter_stored_rows,
    is_broadcast,
    is_lopsided,
    is_small,
    stage_if_large,
)
from loadwright.operators.skew import HotKeyProvider, find_hot_keys, skew_aware_lookup
from loadwright.sources.parquet import ROUTE
from loadwright.sources.scratch import stage

REASONS = "reasons"
REJECTION = "_refusal"
STORED = "_stored"
NEW, MATCHED, REFUSED = ROUTES = ("new", "matched", "refused")


class SourceValidator:
    """Collects the joins and conditions that validate one source against one table.

    For each table column that the source supplies, `sent` names the source column and `values` has
    the expression to store. All expressions are over `rows`. If a `sequence` column is given,
    identical rows are deduplicated. Duplicate sequence numbers are computed unless passed as
    `repeated`.
    """

    def __init__(
        self,
        source: DataFrame,
        table: Table,
        unstored: Iterable[str] = (),
        sequence: str | None = None,
        repeated: DataFrame | None = None,
    ):
        if names_except(source.columns, [REASONS]) != source.columns:
            raise BindingError(
                f"the column name {REASONS!r} is kept for the quarantine"
            )
        self.table = table
        self.rows = source
        self.sent = bind_names(source, table, unstored)
        self.values, self.misfits = convert_columns(source, table, self.sent)
        self.resolved: set[str] = set()
        self.is_matched = lit(False)
        # The minimum key and the first and last partition of the stored rows that a row matches.
        self.stored: Column | None = None
        # Whether one rejected row fails its whole batch.
        self.is_strict = False
        # If set, a staged subset that contains every row with a duplicate sequence number.
        self.compared: DataFrame | None = None
        self._source = source
        self._is_shuffled = False
        if sequence:
            self._merge_copies(sequence, repeated)
        self._parent_names = {
            c: value for c, value in self.values.items() if table[c].references
        }
        self._drawn = self._draw_unique_defaults()
        # The rows with only the joins that `values` depend on.
        self._settled = self.rows
        self._unsettled: list[DataFrame] = []
        self._faults: dict[str, Column] = {}
        self._helper_names = (f"_found_{index}" for index in count())

    @property
    def supplied(self) -> list[str]:
        return list(self.values)

    @property
    def lacking(self) -> list[str]:
        """Required columns not populated by the source, a default or the surrogate key counter."""
        return [
            name
            for name in self.table.required
            if name not in (*self.values, self.table.key)
            and not self.table[name].has_default
        ]

    @property
    def is_refused(self) -> Column:
        """Whether any check so far rejects the row."""
        return any_of(self._faults.values()).eqNullSafe(True)

    def refuse(self, reason: str, condition: Column) -> None:
        """Reject the rows for which the condition is true. Reasons are listed in call order."""
        existing = self._faults.get(reason)
        self._faults[reason] = condition if existing is None else existing | condition

    def inserted(self, column: str) -> Column:
        """Return the value the column would have on insert."""
        return {**self._drawn, **self.values}.get(
            column, default_value(self.table[column])
        )

    def hot_parents(self, column: str) -> HotKeyProvider:
        """Return a hot key provider for a foreign key. One source scan covers all foreign keys."""
        return lambda: self._crowds[column]

    def fetch(
        self,
        lookup_df: DataFrame,
        on: Mapping[str, Column],
        get_hot_keys: HotKeyProvider,
        value: Column | bool = True,
        null_safe: bool = False,
    ) -> Column:
        """Left join `lookup_df` and return `value` from each row's single match, or null if none."""
        name = next(self._helper_names)
        right_df = lookup_df.select(*on, lit(value).alias(name))
        self.rows = skew_aware_lookup(
            self.rows, right_df, on, null_safe=null_safe, hot=get_hot_keys
        )
        return col(name)

    def settle(self, *lookup_dfs: DataFrame) -> None:
        """Make the lookups joined so far part of the base rows that output values are read from."""
        # Every check rereads these rows, so stage them to avoid repeating a shuffle.
        if self._is_shuffled:
            self.rows, self._is_shuffled = stage(self.rows), False
        elif not all(map(is_broadcast, [*self._unsettled, *lookup_dfs])):
            self.rows = stage_if_large(self.rows)
        if self._unsettled:
            # A duplicate parent natural key fans out rows, which then share a sequence number.
            self.compared = None
        self._settled, self._unsettled = self.rows, []

    def select(self, values: Mapping[str, Column]) -> DataFrame:
        """Select `values` from all rows, skipping the joins used only for validation."""
        return self._settled.select(
            *(value.alias(name) for name, value in values.items())
        )

    def resolve_parents(
        self,
        parent_lookups: Mapping[str, tuple[str, DataFrame]],
        auto_settle: bool = True,
    ) -> None:
        """Resolve foreign keys by looking up a source column in (natural key, parent key) pairs.

        The source column is cast to the natural key's type; values that do not fit match no parent.
        Call this before any check. Disabling `auto_settle` can avoid staging the rows, but `settle`
        must then be called before any key check.
        """
        lookup_dfs = {}
        for column, (source_column, parent_df) in parent_lookups.items():
            parent_df = parent_df.toDF("name", "key")
            natural_key = cast_to_table_types(
                parent_df, self._source, {"name": col(source_column)}
            )["name"]
            lookup_dfs[column] = prefilter_stored_rows(
                parent_df, self._source.select(natural_key.alias("name")), ["name"]
            )
            self._parent_names[column], self.sent[column] = natural_key, source_column
        for column, parent_df in lookup_dfs.items():
            on = {"name": self._parent_names[column]}
            self.values[column] = self.fetch(
                parent_df, on, self.hot_parents(column), col("key")
            )
        self.resolved.update(parent_lookups)
        self._unsettled += lookup_dfs.values()
        if self._is_shuffled or (auto_settle and self._is_read_again()):
            self.settle()

    def violations(self) -> DataFrame:
        """Return the rejected rows with their original source columns and their `reasons`."""
        return (
            self._judged()
            .filter(col(REASONS) != "")
            .select(*self._source.columns, REASONS)
        )

    def routed(self, *passthrough: Column | str) -> DataFrame:
        """Return all rows in the table's schema, with `ROUTE` and any `passthrough` source columns.

        Rejected rows also have `REJECTION`: the original source row and its rejection reasons.
        Matched rows have `STORED`, which locates the matching stored row.
        """
        is_rejected = col(REASONS) != ""
        return self._judged().select(
            *with_defaults(self.table, {**self._drawn, **self.values}),
            *passthrough,
            *([] if self.stored is None else [self.stored.alias(STORED)]),
            when(is_rejected, struct(*self._source.columns, REASONS)).alias(REJECTION),
            first_label({REFUSED: is_rejected, MATCHED: self.is_matched}, NEW).alias(
                ROUTE
            ),
        )

    def as_sent(self) -> Column:
        return struct(*self._source.columns)

    @cached_property
    def _crowds(self) -> dict[str, list[int]]:
        return find_hot_keys(
            self._source, {c: [key] for c, key in self._parent_names.items()}
        )

    def _is_read_again(self) -> bool:
        """Return whether a key or sequence check will reread all rows joined to their parents.

        The sequence check need not if the parents' natural keys are unique. When the parent table
        is much larger than the source, verifying that would cost more than it saves.
        """
        populated = {
            field.name for field in self.table.fields if field.has_default
        }.union(self.values)
        if self.compared is None or any(
            map(populated.issuperset, self.table.unique_keys.values())
        ):
            return True
        return any(
            is_lopsided(df, self._source) or _has_duplicate_natural_keys(df)
            for df in self._unsettled
        )

    def _merge_copies(self, sequence: str, repeated: DataFrame | None) -> None:
        """Drop exact duplicates.

        Duplicates share a sequence number, so most rows of a large source need not be compared.
        """
        if is_small(self.rows) or not allows_broadcast(self.rows):
            self.rows, self._is_shuffled = distinct_rows(self.rows), True
            return
        if repeated is None:
            sequence_counts = self.rows.groupBy(sequence).agg(
                F.count("*").alias("_copies")
            )
            repeated = stage(sequence_counts.filter("_copies > 1").select(sequence))
        self.rows = apply_with_bloom_filter(self.rows, repeated, self._compare)

    def _compare(self, df: DataFrame) -> DataFrame:
        self.compared = stage(distinct_rows(df))
        return self.compared

    def _draw_unique_defaults(self) -> dict[str, Column]:
        """Stage computed defaults in unique keys, so the validated values are the ones stored."""
        unique_columns = (
            set().union(*self.table.unique.values()).difference(self.values)
        )
        default_fields = [
            field
            for field in self.table.fields
            if field.default_sql and field.name in unique_columns
        ]
        if default_fields:
            columns = {
                f"_default_{field.name}": default_value(field)
                for field in default_fields
            }
            self.rows, self._is_shuffled = stage(self.rows.withColumns(columns)), False
        return {field.name: col(f"_default_{field.name}") for field in default_fields}

    def _judged(self) -> DataFrame:
        return self.rows.withColumn(REASONS, all_labels(self._faults))


def _has_duplicate_natural_keys(parent_df: DataFrame) -> bool:
    key_counts = deduplicate_with_counts(parent_df.select("name"), ["name"], "_holders")
    return key_counts.filter("_holders > 1").count() > 0
