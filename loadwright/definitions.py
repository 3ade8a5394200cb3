"""Target schema definitions: tables, columns and constraints.

Parquet does not enforce database constraints, so they are declared here and
`loadwright.operators.screening` validates incoming rows against them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from graphlib import CycleError, TopologicalSorter

from pyspark.sql.types import StructType

from loadwright.errors import BindingError, DefinitionError

KEY = "t_id"
DATASETS = "dataset_registry"
BASKETS = "basket_registry"

# Expressions for `Field.default_sql`: a random UUID and the load timestamp in UTC.
NEW_UUID = "uuid()"
LOAD_TIME = (
    "timestampadd(MICROSECOND, unix_micros(now()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
)


def _check_names(names: Sequence[str]) -> None:
    """Require unique, valid identifiers. Leading underscores are reserved for helper columns."""
    if invalid_names := [
        name for name in names if not name.isidentifier() or name.startswith("_")
    ]:
        raise DefinitionError(f"not plain identifiers: {invalid_names}")
    if len({name.lower() for name in names}) < len(names):
        raise DefinitionError(f"a name is used twice in {list(names)}")


@dataclass(frozen=True)
class Field:
    """A column of a target table.

    `type` is a Spark SQL type. If the column is missing from the source, new rows get `default`
    or the result of the Spark SQL expression `default_sql`, which is evaluated once at write
    time. `references` names the parent table of a foreign key. A foreign key that is not
    `enforced` is remapped when keys change, but is never validated and does not cascade.
    """

    name: str
    type: str
    required: bool = False
    default: str | int | float | bool | None = None
    max_length: int | None = None
    references: str | None = None
    enforced: bool = True
    default_sql: str | None = None

    def __post_init__(self) -> None:
        if self.default_sql and self.default is not None:
            raise DefinitionError(f"{self.name} has two defaults")

    @property
    def has_default(self) -> bool:
        return self.default is not None or bool(self.default_sql)


@dataclass(frozen=True)
class Table:
    """A target table.

    `key` is the surrogate key: required, unique and allocated from the schema's sequence if the
    source omits it. `unique` maps constraint names, used in rejection reasons, to natural keys.
    `partition_by` is an integer-valued SQL expression, such as `year(taken_on)`. Rows with the
    same value share a partition, and a change rewrites only the affected partitions.
    """

    name: str
    fields: Sequence[Field]
    key: str | None = KEY
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partition_by: str | None = None

    def __post_init__(self) -> None:
        _check_names([self.name])
        _check_names(self.columns)
        key_columns = {
            column for columns in self.unique_keys.values() for column in columns
        }
        if missing_columns := key_columns - set(self.columns):
            raise DefinitionError(
                f"{self.name} lacks its key columns {sorted(missing_columns)}"
            )
        if self.key and self[self.key].type.lower() not in ("bigint", "long"):
            raise DefinitionError(f"the surrogate key of {self.name} must be a bigint")

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> Table:
        """Build a table definition with no constraints from a Spark schema."""
        return cls(
            name, [Field(f.name, f.dataType.simpleString()) for f in schema], key=None
        )

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(f"`{f.name}` {f.type}" for f in self.fields)
        )

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required or f.name == self.key]

    @property
    def unique_keys(self) -> dict[str, Sequence[str]]:
        """All unique keys by name: the surrogate key first, then the natural keys."""
        return {**({self.key: [self.key]} if self.key else {}), **self.unique}

    @property
    def references(self) -> dict[str, str]:
        """A mapping from each enforced foreign key column to its parent table."""
        return {
            f.name: f.references for f in self.fields if f.references and f.enforced
        }

    def check_unique_key(self, columns: Sequence[str]) -> None:
        """Raise `BindingError` unless the columns form a declared unique key."""
        if {self[column].name for column in columns} not in map(
            set, self.unique_keys.values()
        ):
            raise BindingError(f"{list(columns)} is no unique key of {self.name}")

    def __getitem__(self, column: str) -> Field:
        """Look up a field by name, ignoring case."""
        for candidate in self.fields:
            if candidate.name.lower() == column.lower():
                return candidate
        raise BindingError(f"{self.name} has no column {column!r}")


@dataclass(frozen=True)
class SchemaDefinition:
    """Tables that share a key sequence. `datasets` and `baskets` name the two registry tables."""

    tables: Sequence[Table]
    datasets: str = DATASETS
    baskets: str = BASKETS

    def __post_init__(self) -> None:
        _check_names(self.names)
        parents = {
            f.references for table in self.tables for f in table.fields if f.references
        }
        if invalid_parents := parents - {
            table.name for table in self.tables if table.key
        }:
            raise DefinitionError(
                f"references to missing or keyless tables {sorted(invalid_parents)}"
            )

    @classmethod
    def from_dict(cls, data: Mapping) -> SchemaDefinition:
        tables = [
            Table(**{**table, "fields": [Field(**f) for f in table["fields"]]})
            for table in data["tables"]
        ]
        return cls(**{**data, "tables": tables})

    def to_dict(self) -> dict:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    def __getitem__(self, name: str) -> Table:
        if name not in self.names:
            raise DefinitionError(f"the schema has no table {name!r}")
        return self.tables[self.names.index(name)]

    def referrers(self, parent: str) -> list[tuple[str, str]]:
        """Return the (table, column) pair of each enforced foreign key that references `parent`."""
        return [
            (table.name, column)
            for table in self.tables
            for column, referenced in table.references.items()
            if referenced == parent
        ]

    def with_dependents(self, names: Iterable[str]) -> list[str]:
        """Return the given tables and their transitive dependents in breadth-first order."""
        visited = [self[name].name for name in dict.fromkeys(names)]
        for parent in visited:
            children = dict(self.referrers(parent))
            visited += [child for child in children if child not in visited]
        return visited

    def parents_first(self, names: Iterable[str]) -> list[str]:
        """Sort the given tables topologically, with parents before their children."""
        parents = {
            name: {f.references for f in self[name].fields} - {name} for name in names
        }
        graph = {
            name: [other for other in parents if other in parents[name]]
            for name in parents
        }
        try:
            return list(TopologicalSorter(graph).static_order())
        except CycleError as error:
            raise DefinitionError(
                f"tables refer to each other: {error.args[1]}"
            ) from None


def registry_tables(datasets: str = DATASETS, baskets: str = BASKETS) -> list[Table]:
    """Define the dataset and basket registries. A basket groups a dataset's rows for one topic."""
    return [
        Table(datasets, [Field(KEY, "bigint"), Field("datasetname", "string")]),
        Table(
            baskets,
            [
                Field(KEY, "bigint"),
                Field("dataset", "bigint", references=datasets),
                Field("topic", "string", required=True),
                Field("t_ili_tid", "string"),
                Field("attachmentkey", "string", required=True),
                Field("domains", "string"),
            ],
        ),
    ]
