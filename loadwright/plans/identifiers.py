"""Transfer identifiers: the UUIDs that identify rows outside their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, uuid

from loadwright.sources.parquet import write_part
from loadwright.sources.target import TargetSchema


def fill_identifiers(
    target: TargetSchema, table: str, column: str = "t_ili_tid"
) -> DataFrame:
    """Backfill null identifiers with random version 4 UUIDs.

    The UUIDs are generated at write time, so all later reads see the same values.
    Returns the full table, with backfilled rows flagged by `is_generated`.
    """
    with target.publishing():
        rewrite_df = target.withdraw(
            table, lambda stored_df: stored_df.filter(isnull(column))
        )
        unchanged_df = target.read(table).withColumn("is_generated", lit(False))
        backfill_columns = {
            "is_generated": isnull(column),
            column: coalesce(column, uuid()),
        }
        folder = target.new_folder(table)
        partition = target.partition_of(table)
        part = write_part(
            rewrite_df.withColumns(backfill_columns), folder, partition=partition
        )
        target.attach(table, part)
    return part.rows.unionByName(unchanged_df)
