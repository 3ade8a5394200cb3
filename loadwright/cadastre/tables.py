"""Target table definitions, constraints and source schemas for the cadastre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadwright.definitions import (
    BASKETS,
    DATASETS,
    KEY,
    Field,
    SchemaDefinition,
    Table,
    registry_tables,
)
from loadwright.operators.registry_config import (
    BASKET_ENTRY_SCHEMA,
    DATASET_ENTRY_SCHEMA,
    RegistryConfig,
)
from loadwright.plans.intake import Binding
from loadwright.sources.parquet import read_parquet
from loadwright.sources.scratch import new_scratch_path
from loadwright.sources.target import TargetSchema

SPRING_KEY = ["spring_no"]
READING_KEY = ["spring", "metric", "measured_at"]
MESSAGE_KEY = ["spring_no", "metric", "measured_at"]

SPRING_KINDS = Table(
    "spring_kinds",
    [
        Field(KEY, "bigint"),
        Field("code", "string", required=True),
        Field("caption", "string"),
    ],
    unique={"code": ["code"]},
)
SPRINGS = Table(
    "springs",
    [
        Field(KEY, "bigint"),
        Field("t_basket", "bigint", required=True, references=BASKETS),
        Field("t_ili_tid", "string"),
        Field("spring_no", "string", required=True),
        Field("spring_name", "string"),
        Field("kind", "bigint", references="spring_kinds"),
        Field("feeds", "bigint", references="springs", enforced=False),
        Field("flow_lpm", "decimal(9,2)"),
        Field("altitude_m", "double"),
        Field("in_use", "boolean"),
        Field("surveyed_on", "date"),
        Field("geom", "binary"),
        Field("uses", "array<string>"),
        Field("keeper", "struct<org:string,since_year:int>"),
        Field("origin", "string"),
        Field("review", "string", default="open"),
        Field("note", "string", default="n/a"),
    ],
    unique={"spring_no": SPRING_KEY},
    partition_by="pmod(t_basket, 4)",
)
READINGS = Table(
    "readings",
    [
        Field(KEY, "bigint"),
        Field("spring", "bigint", required=True, references="springs"),
        Field("metric", "string", required=True),
        Field("measured_at", "timestamp_ntz"),
        Field("amount", "decimal(12,3)"),
        Field("verified", "boolean", default=False),
        Field("origin", "string"),
        Field("note", "string", default="n/a"),
    ],
    unique={"key": READING_KEY},
    partition_by="year(measured_at) % 100",
)
CADASTRE = SchemaDefinition([*registry_tables(), SPRING_KINDS, SPRINGS, READINGS])

# Each table's foreign key to its parent, and its human-readable label column.
PARENT_COLUMNS = {BASKETS: "dataset", "springs": "t_basket", "readings": "spring"}
LABEL_COLUMNS = {
    DATASETS: "datasetname",
    BASKETS: "topic",
    "spring_kinds": "code",
    "springs": "spring_no",
    "readings": "metric",
}

SOURCES = {
    "dataset_config": DATASET_ENTRY_SCHEMA,
    "basket_config": BASKET_ENTRY_SCHEMA,
    "spring_mirror": """
        spring_no string, t_basket bigint, t_id bigint, origin string, note string,
        spring_name string, t_ili_tid string, feeds bigint, kind bigint, altitude_m double,
        flow_lpm decimal(10,4), surveyed_on timestamp_ntz, keeper struct<org:string,since_year:int>,
        uses array<string>, geom binary""",
    "reading_mirror": """
        spring bigint, t_id bigint, origin string, measured_at timestamp_ntz, metric string,
        verified boolean, amount decimal(10,3)""",
    "spring_patches": """
        patch_no bigint, batch_no bigint, sent_at timestamp_ntz, spring_no string, t_basket bigint,
        spring_name string, flow_lpm decimal(9,2), in_use boolean, origin string, note string""",
    "reading_feed": """
        message_no bigint, sent_at timestamp_ntz, spring_no string, metric string,
        measured_at timestamp_ntz, amount decimal(12,3), verified boolean, origin string""",
    "reading_fixes": """
        t_id bigint, spring bigint, metric string, measured_at timestamp_ntz, amount decimal(12,3),
        verified boolean""",
    "catalog_columns": """
        schema_name string, side string, table_name string, column_name string, ordinal int,
        data_type string, is_required boolean, default_value string, ref_table string""",
}
# Maps each target table to its source in a full reload.
RELOAD_SOURCES = {
    DATASETS: "dataset_config",
    BASKETS: "basket_config",
    "springs": "spring_mirror",
    "readings": "reading_mirror",
}

SPRING_BY_NUMBER = {"spring": "spring_no"}
PATCHES = Binding(unstored=["patch_no", "batch_no", "sent_at"])
MESSAGES = Binding(
    ["message_no", "sent_at"],
    SPRING_BY_NUMBER,
    key_order=["message_no"],
    sequence="message_no",
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a target table or source with its declared schema."""
    schema = (
        StructType.fromDDL(SOURCES[name]) if name in SOURCES else CADASTRE[name].schema
    )
    return read_parquet(spark, [_path(data_dir, name)], schema)


def read_keys(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the surrogate keys of each named table or source."""
    return {name: read(spark, data_dir, name).select(KEY) for name in names}


def read_config(spark: SparkSession, data_dir: str) -> RegistryConfig:
    return RegistryConfig(
        read(spark, data_dir, "dataset_config"), read(spark, data_dir, "basket_config")
    )


def working_copy(spark: SparkSession, data_dir: str, *tables: Table) -> TargetSchema:
    """Create an isolated target as a zero-copy clone of the stored cadastre.

    `tables` are added to the schema definition, replacing any existing tables of the same name.
    """
    tables_by_name = {table.name: table for table in (*CADASTRE.tables, *tables)}
    definition = SchemaDefinition(list(tables_by_name.values()))
    table_paths = {name: _path(data_dir, name) for name in CADASTRE.names}
    return TargetSchema.create(spark, new_scratch_path(spark), definition, table_paths)


def parent_id(table: str) -> Column:
    """Return the parent key column for multi-table reports; null if the table has no parent."""
    parent_key = col(PARENT_COLUMNS[table]) if table in PARENT_COLUMNS else lit(None)
    return parent_key.cast("bigint").alias("parent_id")


def row_label(table: str) -> Column:
    return col(LABEL_COLUMNS[table]).alias("row_label")


def next_key(target: TargetSchema) -> Column:
    return lit(target.keys.next_key).cast("bigint").alias("next_key")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
