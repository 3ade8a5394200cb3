"""Split a schema into one schema per dataset, each with its own surrogate key counter."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadwright.counter import KeyCounter
from loadwright.definitions import Field, SchemaDefinition, Table
from loadwright.operators.numbering import assign_keys_per_schema
from loadwright.operators.sizing import stage_for_join
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.filesystem import list_names
from loadwright.sources.parquet import read_parquet
from loadwright.sources.scratch import scratch_scope
from loadwright.sources.target import TargetSchema

OLD_DATASET = "old_dataset"
OLD_KEY = "old_t_id"
DATASET_KEY = 1


def split_schema(source: TargetSchema, root: str) -> dict[str, DataFrame]:
    """Copy each dataset and its dependent rows to a schema at `<root>/schemas/<old key>`.

    The dataset gets key 1 in its new schema. The other tables get consecutive keys, parents first
    and each ordered by its old keys. A row's dataset is determined by its first foreign key into
    these tables, and rows without a dataset are dropped. Foreign keys are remapped to the new keys,
    or set to null if they point outside the dataset; any that can do so keep their original value
    in `old_<column>`. Foreign keys to code lists, which are not copied, are left unchanged.

    Each table is rekeyed and written once for all datasets, partitioned by dataset. Returns the
    written tables, with the `OLD_DATASET` and `OLD_KEY` columns added.
    """
    spark = source.spark
    definition = source.definition
    written_tables: dict[str, DataFrame] = {}
    counters = defaultdict(lambda: KeyCounter(DATASET_KEY + 1))
    for name in definition.parents_first(
        definition.with_dependents([definition.datasets])
    ):
        with scratch_scope(spark):
            df = _reassign_keys(source, definition[name], written_tables, counters)
            df.write.partitionBy(OLD_DATASET).parquet(f"{root}/tables/{name}")
        written_tables[name] = read_parquet(spark, [f"{root}/tables/{name}"], df.schema)

    paths_by_dataset: dict[str, dict[str, str]] = {}
    for name in written_tables:
        for partition_dir in list_names(spark, f"{root}/tables/{name}"):
            if dataset := partition_dir.partition(f"{OLD_DATASET}=")[2]:
                paths_by_dataset.setdefault(dataset, {})[
                    name
                ] = f"{root}/tables/{name}/{partition_dir}"
    subset_definition = _subset_schema(definition, list(written_tables))
    for dataset, table_paths in paths_by_dataset.items():
        TargetSchema.create(
            spark, f"{root}/schemas/{dataset}", subset_definition, table_paths
        )
    return written_tables


def _reassign_keys(
    source: TargetSchema,
    table: Table,
    written_tables: Mapping[str, DataFrame],
    counters: Mapping[int, KeyCounter],
) -> DataFrame:
    df = source.read(table.name).withColumn(OLD_KEY, col(table.key))
    if table.name == source.definition.datasets:
        dataset_key = lit(DATASET_KEY).cast("bigint")
        return df.withColumns({OLD_DATASET: col(OLD_KEY), table.key: dataset_key})

    key_maps = {
        name: _build_key_map(written_tables[name], source.definition[name])
        for name in written_tables
    }
    parent_column = next(
        column
        for column, parent in table.references.items()
        if parent in written_tables
    )
    df = skew_aware_lookup(
        df,
        key_maps[table.references[parent_column]],
        {"_old": col(parent_column)},
        "inner",
    )
    df = df.withColumn(parent_column, col("_new")).drop("_new")
    df = assign_keys_per_schema(df, OLD_DATASET, counters, [OLD_KEY], table.key)

    if any(field.references == table.name for field in table.fields):
        key_maps[table.name] = stage_for_join(df, _build_key_map(df, table))
    for field in table.fields:
        if field.references in key_maps and field.name != parent_column:
            join_keys = {OLD_DATASET: col(OLD_DATASET), "_old": col(field.name)}
            df = skew_aware_lookup(df, key_maps[field.references], join_keys)
            remapped_columns = {
                f"old_{field.name}": col(field.name),
                field.name: col("_new"),
            }
            df = df.withColumns(remapped_columns).drop("_new")
    return df


def _build_key_map(df: DataFrame, table: Table) -> DataFrame:
    return df.select(
        OLD_DATASET, col(OLD_KEY).alias("_old"), col(table.key).alias("_new")
    )


def _subset_schema(
    definition: SchemaDefinition, table_names: list[str]
) -> SchemaDefinition:
    """Restrict the schema to the given tables, dropping foreign key constraints to any others."""

    def drop_external_reference(field: Field) -> Field:
        return (
            field
            if field.references in table_names
            else replace(field, references=None)
        )

    selected_tables = (definition[name] for name in table_names)
    tables = [
        replace(table, fields=list(map(drop_external_reference, table.fields)))
        for table in selected_tables
    ]
    return replace(definition, tables=tables)
