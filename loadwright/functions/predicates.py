"""Multi-column predicates and helpers that label rows by the conditions they match."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat_ws, isnull, lit, to_json, when
from pyspark.sql.types import DataType


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def has_null(columns: Iterable[Column | str]) -> Column:
    """Return whether any column is null. Keys with nulls never match or count as duplicates."""
    return any_of(isnull(column) for column in columns)


def differs(left: Column, right: Column, data_type: DataType) -> Column:
    """Test for null-safe inequality: two nulls are equal, but a null and a non-null differ."""
    return ~comparable(left, data_type).eqNullSafe(comparable(right, data_type))


def comparable(value: Column, data_type: DataType) -> Column:
    """Return the value, as JSON if it contains maps or variants, which Spark cannot compare."""
    type_name = data_type.simpleString()
    return (
        to_json(array(value))
        if "map<" in type_name or "variant" in type_name
        else value
    )


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching conditions in order, or '' if none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def first_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching condition, or `default` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(default))
