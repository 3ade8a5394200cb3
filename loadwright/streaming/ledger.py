"""Running aggregates per key for a stream, stored in a side table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from loadwright.operators.key_filter import likely_rows
from loadwright.operators.sizing import filter_by_keys
from loadwright.sources.target import TargetSchema


@dataclass(frozen=True)
class Ledger:
    """Partial aggregates keyed by `on` and combined using the aggregate functions in `totals`.

    Each micro-batch only appends its own entries. Entries are merged on read and during compaction,
    so no micro-batch has to rewrite the full history.
    """

    target: TargetSchema
    name: str
    on: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]]

    def add(self, entries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append entries and return both the previous entries and the newly written ones."""
        self.target.add_side_table(
            self.name, entries_df.select(*self.on, *self.totals).schema
        )
        previous_df = self.target.read(self.name)
        return (
            previous_df,
            self.target.append(self.name, entries_df, fold=self.fold).rows,
        )

    def fold(
        self, entries_df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate entries by key, optionally restricted to an already materialized `keys_df`."""
        filtered_df = (
            entries_df
            if keys_df is None
            else filter_by_keys(entries_df, keys_df.select(*self.on), likely_rows)
        )
        return filtered_df.groupBy(*self.on).agg(
            *(agg_fn(c).alias(c) for c, agg_fn in self.totals.items())
        )
