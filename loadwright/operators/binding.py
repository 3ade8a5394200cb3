"""Bind source columns to target columns by name, ignoring case and column order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, raise_error, when

from loadwright.definitions import Field, Table
from loadwright.errors import BindingError
from loadwright.functions.conversion import (
    convert,
    is_conversion_failure,
    limit_length,
    same_type,
)
from loadwright.functions.predicates import all_labels


def names_except(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in `excluded`, in order. Case and unknown exclusions are ignored."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def as_names(names: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def select_except(df: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Select all columns except the excluded ones, preserving their order."""
    return df.drop(*set(df.columns).difference(names_except(df.columns, excluded)))


def bind_names(
    source: DataFrame, table: Table, ignored_columns: Iterable[str] = ()
) -> dict[str, str]:
    """Map each table column that the source supplies to its source column, in table order.

    Raises if a source column is not in the table, unless it is listed in `ignored_columns`.
    """
    columns = names_except(source.columns, ignored_columns)
    column_mapping = {table[column].name: column for column in columns}
    if len(column_mapping) < len(columns):
        raise BindingError(f"a column of {table.name} is supplied twice in {columns}")
    return {
        name: column_mapping[name] for name in table.columns if name in column_mapping
    }


def convert_columns(
    source: DataFrame, table: Table, column_mapping: Mapping[str, str]
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the mapped columns cast to the table's types, and checks for casts that can fail."""
    values, failure_conditions = {}, {}
    for name, column in column_mapping.items():
        source_type = source.schema[column].dataType
        target_type = table.schema[name].dataType
        max_length = table[name].max_length
        value = convert(col(column), source_type, target_type)
        values[name] = limit_length(value, max_length) if max_length else value
        if max_length or not same_type(source_type, target_type):
            failure_conditions[name] = is_conversion_failure(col(column), values[name])
    return values, failure_conditions


def default_value(field: Field) -> Column:
    value = expr(field.default_sql) if field.default_sql else lit(field.default)
    return value.cast(field.type)


def with_defaults(table: Table, values: Mapping[str, Column]) -> list[Column]:
    """Return all table columns, using defaults for omitted ones. Supplied nulls are preserved."""
    return [
        (values[field.name] if field.name in values else default_value(field)).alias(
            field.name
        )
        for field in table.fields
    ]


def align(source: DataFrame, table: Table) -> DataFrame:
    """Align the source to the table's columns, order and types. Failed conversions raise."""
    values, failure_conditions = convert_columns(
        source, table, bind_names(source, table)
    )
    for name, condition in failure_conditions.items():
        error = raise_error(f"a value does not fit {table.name}.{name}")
        values[name] = when(condition, error).otherwise(values[name])
    return source.select(with_defaults(table, values))


def try_align(source: DataFrame, table: Table) -> DataFrame:
    """Like `align`, but failed conversions yield null and their columns are listed in `misfits`."""
    values, failure_conditions = convert_columns(
        source, table, bind_names(source, table)
    )
    return source.select(
        *with_defaults(table, values), all_labels(failure_conditions).alias("misfits")
    )
