"""Manually maintained config entries used to seed the dataset and basket registries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    split,
    when,
)
from pyspark.sql.types import StructType

from loadwright.definitions import BASKETS, DATASETS, KEY
from loadwright.errors import BindingError
from loadwright.functions.predicates import all_labels
from loadwright.operators.comparison import compare_rows, rename_outcome
from loadwright.operators.relations import distinct_keys, lookup, union_with_label
from loadwright.operators.skew import flag_membership

LABEL = "entry_label"
DATASET_ENTRY_SCHEMA = f"{LABEL} string, {KEY} bigint, datasetname string"
BASKET_ENTRY_SCHEMA = f"{LABEL} string, {KEY} bigint, dataset_t_id bigint, topic string"


@dataclass(frozen=True)
class RegistryConfig:
    """Registry entries that follow `DATASET_ENTRY_SCHEMA` and `BASKET_ENTRY_SCHEMA`.

    Entry labels are never persisted.
    """

    datasets: DataFrame
    baskets: DataFrame

    @classmethod
    def from_entries(
        cls,
        spark: SparkSession,
        datasets: Mapping[str, Mapping],
        baskets: Mapping[str, Mapping],
    ) -> RegistryConfig:
        """Build a config from the `{label: {field: value}}` mappings used in project files."""
        return cls(
            _entries_to_df(spark, datasets, DATASET_ENTRY_SCHEMA),
            _entries_to_df(spark, baskets, BASKET_ENTRY_SCHEMA),
        )


def find_config_errors(config: RegistryConfig) -> DataFrame:
    """Validate the config and return one row per entry and error.

    'beyond_counter' means the key exceeds the number of entries, so a counter incremented only
    once per entry would allocate it again.
    """
    entries = union_with_label(
        {"dataset_config": config.datasets, "basket_config": config.baskets},
        "config_name",
    )
    is_basket = col("config_name") == "basket_config"
    key_counts = entries.groupBy(KEY).agg(
        count_if(is_basket).alias("baskets"), count_if(~is_basket).alias("datasets")
    )
    flagged = flag_membership(
        lookup(entries, key_counts, [KEY]),
        col("dataset_t_id"),
        distinct_keys(config.datasets, [KEY]),
        "has_dataset",
    )
    problems = {
        "missing_t_id": isnull(KEY),
        "repeated_t_id": when(is_basket, col("baskets")).otherwise(col("datasets")) > 1,
        "shared_t_id": least("baskets", "datasets") > 0,
        "beyond_counter": col(KEY) > entries.agg(count("*")).scalar(),
        "missing_topic": is_basket & isnull("topic"),
        "unknown_dataset": isnotnull("dataset_t_id") & ~col("has_dataset"),
    }
    problem = explode(split("problems", ",")).alias("problem")
    return (
        flagged.withColumn("problems", all_labels(problems))
        .select("config_name", LABEL, problem, KEY)
        .filter("problem != ''")
    )


def detect_config_drift(
    config: RegistryConfig, datasets: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Report whether the config has 'added', 'dropped' or 'changed' each key in either registry.

    The other outcomes are 'same' and, for a key shared by multiple entries, 'ambiguous'.
    """
    outcome = rename_outcome(
        {
            "repeated": "ambiguous",
            "only_source": "added",
            "only_target": "dropped",
            "differs": "changed",
        }
    )

    def compare_registry(
        stored: DataFrame, entries: DataFrame, label_column: str, *other_columns: str
    ) -> DataFrame:
        return compare_rows(
            stored, entries, [KEY], [label_column, *other_columns]
        ).select(
            KEY,
            outcome,
            col("stored")[label_column].alias("stored_label"),
            col("source")[label_column].alias("config_label"),
        )

    basket_entries = config.baskets.withColumnRenamed("dataset_t_id", "dataset")
    return union_with_label(
        {
            DATASETS: compare_registry(datasets, config.datasets, "datasetname"),
            BASKETS: compare_registry(baskets, basket_entries, "topic", "dataset"),
        }
    )


def _entries_to_df(
    spark: SparkSession, entries: Mapping[str, Mapping], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    for label, entry in entries.items():
        if unknown := set(entry) - set(schema.names):
            raise BindingError(f"entry {label!r} has unknown fields {sorted(unknown)}")
    return spark.createDataFrame(
        [{**e, LABEL: str(label)} for label, e in entries.items()], schema
    )
