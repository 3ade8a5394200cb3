"""Read Parquet with an explicit schema and write it to new folders."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when
from pyspark.sql.types import StructType

from loadwright.session import unsorted_writes
from loadwright.sources.filesystem import list_folders

ROUTE = "_route"
PARTITION = "_partition"


@dataclass(frozen=True)
class Part:
    """An output folder from a single write, with the metrics collected during that write."""

    spark: SparkSession
    path: str
    schema: StructType
    count: int
    max_key: int | None
    is_partitioned: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        df = read_parquet(self.spark, [self.path] if self.count else [], self.schema)
        return df.drop(PARTITION) if self.is_partitioned else df

    def partitions(self) -> dict[str, str]:
        """Return a mapping from partition ID to subfolder path."""
        return {
            path.rpartition("=")[2]: path
            for path in list_folders(self.spark, self.path)
        }


def build_partition_column(expression: str | None) -> Column | None:
    """Build the partition ID column from a table's `partition_by`, mapping null to -1."""
    return coalesce(expr(expression).cast("bigint"), lit(-1)) if expression else None


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files and folders. Paths are treated as literals, not glob patterns."""
    if not paths:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_cols).filter(lit(False))
    escaped_paths = (re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths)
    return spark.read.schema(schema).parquet(*escaped_paths)


def write_with_metrics(
    df: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> dict:
    """Write a DataFrame to a new folder and return aggregate metrics computed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    with unsorted_writes(df.sparkSession) if partition_by else nullcontext():
        observed_df.write.partitionBy(*partition_by).parquet(path)
    return observation.get


def observe_flag_count(df: DataFrame, flag: str) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function to call after the write for the `flag` count."""
    observation = Observation()
    return (
        df.observe(observation, count_if(flag).alias(flag)),
        lambda: observation.get[flag],
    )


def write_part(
    df: DataFrame, path: str, key: str | None = None, partition: Column | None = None
) -> Part:
    metrics = {"count": F.count("*"), "max": F.max(_key_column_or_null(key))}
    is_partitioned = partition is not None
    output_df, partition_cols = (
        (df.withColumn(PARTITION, partition), [PARTITION])
        if is_partitioned
        else (df, [])
    )
    stats = write_with_metrics(output_df, path, metrics, partition_cols)
    return Part(
        df.sparkSession, path, df.schema, stats["count"], stats["max"], is_partitioned
    )


def write_routed(
    df: DataFrame,
    path: str,
    routes: Sequence[str],
    key: str | None = None,
    partition: Column | None = None,
) -> list[Part]:
    """Write rows partitioned by the `ROUTE` column in one pass and return one `Part` per route.

    The first route is subpartitioned by `partition`, if given.
    """
    metrics = {}
    for route in routes:
        matches_route = col(ROUTE) == route
        metrics[f"count_{route}"] = count_if(matches_route)
        metrics[f"max_{route}"] = F.max(when(matches_route, _key_column_or_null(key)))
    schema, partition_cols = StructType(
        [field for field in df.schema if field.name != ROUTE]
    ), [ROUTE]
    if partition is not None:
        partition_id = when(col(ROUTE) == routes[0], partition).otherwise(0)
        df, partition_cols = df.withColumn(PARTITION, partition_id), [ROUTE, PARTITION]
    stats = write_with_metrics(df, path, metrics, partition_cols)

    def build_part(route: str) -> Part:
        is_partitioned = PARTITION in partition_cols and route == routes[0]
        suffix = (
            f"/{PARTITION}=0"
            if PARTITION in partition_cols and not is_partitioned
            else ""
        )
        route_stats = stats[f"count_{route}"], stats[f"max_{route}"]
        return Part(
            df.sparkSession,
            f"{path}/{ROUTE}={route}{suffix}",
            schema,
            *route_stats,
            is_partitioned,
        )

    return [build_part(route) for route in routes]


def _key_column_or_null(name: str | None) -> Column:
    return col(name) if name else lit(None).cast("bigint")
