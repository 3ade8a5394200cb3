"""TOML configuration for a transfer: the target, its tables, the registries and the models.

`examples/farms.toml` shows every section. Relative paths are resolved against the project file's
directory.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from loadwright.definitions import Field, SchemaDefinition, Table, registry_tables
from loadwright.errors import DefinitionError
from loadwright.operators.registry_config import RegistryConfig
from loadwright.plans.intake import Binding
from loadwright.plans.transfer import Model
from loadwright.sources.catalog import CatalogSchema
from loadwright.sources.scratch import stage
from loadwright.sources.target import TargetSchema

_CONFIG_SECTIONS = {
    "target",
    "catalog",
    "registries",
    "tables",
    "datasets",
    "baskets",
    "models",
}


@dataclass(frozen=True)
class Project:
    spark: SparkSession
    folder: Path
    settings: Mapping

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Project:
        config_file = Path(path).resolve()
        settings = tomllib.loads(config_file.read_text(encoding="utf-8"))
        if unknown_sections := set(settings) - _CONFIG_SECTIONS:
            raise DefinitionError(
                f"{path} has unknown sections {sorted(unknown_sections)}"
            )
        if "target" not in settings:
            raise DefinitionError(f"{path} names no target folder")
        return cls(spark, config_file.parent, settings)

    def target(self) -> TargetSchema:
        """Return the target schema, creating it on first use."""
        root = self._path(self.settings["target"])
        if database := self.settings.get("catalog"):
            return CatalogSchema.connect(self.spark, database, self.definition(), root)
        return TargetSchema.create(self.spark, root, self.definition())

    def definition(self) -> SchemaDefinition:
        registries = self._section("registries")
        tables = [
            _parse_table(name, **entry)
            for name, entry in self._section("tables").items()
        ]
        return SchemaDefinition([*registry_tables(**registries), *tables], **registries)

    def config(self) -> RegistryConfig:
        entries = self._section("datasets"), self._section("baskets")
        return RegistryConfig.from_entries(self.spark, *entries)

    def models(self) -> dict[str, Model]:
        return {
            table: self._model(**entry)
            for table, entry in self._section("models").items()
        }

    def _model(
        self, source: Mapping, binding: Mapping | None = None, **model_options
    ) -> Model:
        return Model(
            self._read(**source), binding=Binding(**binding or {}), **model_options
        )

    def _read(
        self, sql: str | None = None, path: str | None = None, **read_options
    ) -> DataFrame:
        """Read a source with a Spark SQL query or with `spark.read.load`, including over JDBC."""
        if sql:
            return self.spark.sql(sql)
        if path:
            return self.spark.read.load(self._path(path), **read_options)
        # Stage the source: a load reads it more than once, and a database may change between reads.
        return stage(self.spark.read.load(**read_options))

    def _section(self, name: str) -> Mapping:
        return self.settings.get(name, {})

    def _path(self, path: str) -> str:
        return path if urlsplit(path).scheme else str(self.folder / path)


def _parse_table(
    name: str, fields: Mapping[str, str | Mapping], **table_options
) -> Table:
    """Parse a table definition. Each field is a type name or a mapping of `Field` attributes."""
    columns = [
        Field(column, entry) if isinstance(entry, str) else Field(column, **entry)
        for column, entry in fields.items()
    ]
    return Table(name, columns, **table_options)
