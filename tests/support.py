"""DataFrame test helpers and a small farm schema for the core library tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright import Field, SchemaDefinition, Table, TargetSchema, registry_tables

UUID_V4 = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

CROPS = Table("crops", [Field("t_id", "bigint"), Field("name", "string")])
FARMS = Table(
    "farms",
    [
        Field("t_id", "bigint"),
        Field("code", "string", max_length=5),
        Field("label", "string", required=True),
        Field("size", "int"),
        Field("origin", "string"),
        Field("note", "string", default="n/a"),
        Field("basket", "bigint", references="basket_registry"),
        Field("neighbour", "bigint", references="farms", enforced=False),
    ],
    unique={"code": ["code"]},
)
PLOTS = Table(
    "plots",
    [
        Field("t_id", "bigint"),
        Field("farm", "bigint", required=True, references="farms"),
        Field("number", "int"),
        Field("crop", "bigint", references="crops"),
    ],
    unique={"place": ["farm", "number"]},
)
LAND = SchemaDefinition([*registry_tables(), CROPS, FARMS, PLOTS])
NUMBERED_FARMS = SchemaDefinition(
    [
        Table(
            "farms",
            [Field("t_id", "bigint"), Field("number", "int")],
            unique={"n": ["number"]},
        ),
        Table(
            "plots",
            [Field("t_id", "bigint"), Field("farm", "bigint", references="farms")],
        ),
    ]
)


def make_numbered_farms_df(spark: SparkSession) -> DataFrame:
    return spark.range(50_000).selectExpr("id + 100 t_id", "int(id) number")


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def collect_rows(df: DataFrame, columns: str = "*") -> Counter:
    """Collect the space-separated `columns` as an unordered multiset of row tuples."""
    return Counter(map(tuple, df.select(columns.split()).collect()))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in df.select(column).collect())


def make_target(
    spark, base_dir, definition: SchemaDefinition = LAND, **initial_tables: DataFrame
):
    """Create a target seeded with the given data, one file per partition, without validation."""
    paths = {name: f"{base_dir}/{name}-{uuid4().hex}" for name in initial_tables}
    for name, df in initial_tables.items():
        df.write.parquet(paths[name])
    return TargetSchema.create(
        spark, f"{base_dir}/target-{uuid4().hex}", definition, paths
    )


def reopen_target(target: TargetSchema) -> TargetSchema:
    """Reopen the target from storage to get the state visible to other processes."""
    return TargetSchema.open(target.spark, target.root)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per stage in the block. The list is populated on exit."""
    return stage_counts(spark, "shuffleWriteRecords")


@contextmanager
def stage_counts(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with a Spark metric for each stage in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield counts
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    for job_id in range(first_job_id, context.dagScheduler().numTotalJobs()):
        stages = tracker.getJobInfo(job_id).stageIds
        # In long sessions Spark evicts skipped stages from the status store first. They wrote nothing.
        retained_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
        assert (
            len(stages) - len(retained_stages) <= store.job(job_id).numSkippedStages()
        )
        counts += (
            getattr(store.lastStageAttempt(stage), metric)()
            for stage in retained_stages
        )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
