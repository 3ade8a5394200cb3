"""Type conversion with database INSERT semantics, which differ from Spark cast semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    length,
    map_from_arrays,
    map_keys,
    map_values,
    rint,
    rtrim,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructType,
)

from loadwright.errors import BindingError


def same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value to the target type, returning null if the conversion fails.

    A Spark cast to an integer truncates. Here floats round half to even and decimals round half
    away from zero. An array, map or struct becomes null if any nested value fails to convert.
    """
    if same_type(source_type, target_type):
        return value
    match source_type, target_type:
        case FloatType() | DoubleType(), IntegralType():
            return rint(value).try_cast(target_type)
        case DecimalType(), IntegralType():
            return F.round(value).try_cast(target_type)
        case ArrayType(), ArrayType():
            return _convert_list(
                value, source_type.elementType, target_type.elementType
            )
        case MapType(), MapType():
            return map_from_arrays(
                _convert_list(
                    map_keys(value), source_type.keyType, target_type.keyType
                ),
                _convert_list(
                    map_values(value), source_type.valueType, target_type.valueType
                ),
            )
        case StructType(), StructType():
            return _convert_struct(value, source_type, target_type)
    return value.try_cast(target_type)


def limit_length(text: Column, max_length: int) -> Column:
    """Truncate text to `max_length`, or return null if that drops more than trailing spaces."""
    return when(length(rtrim(text)) <= max_length, substring(text, 1, max_length))


def is_conversion_failure(original: Column, converted: Column) -> Column:
    return original.isNotNull() & converted.isNull()


def _convert_list(
    items: Column, source_type: DataType, target_type: DataType
) -> Column:
    converted = transform(items, lambda item: convert(item, source_type, target_type))
    all_valid = array_size(array_compact(converted)) == array_size(array_compact(items))
    return when(all_valid, converted)


def _convert_struct(
    value: Column, source_type: StructType, target_type: StructType
) -> Column:
    """Convert a struct, matching fields by name. A Spark cast would match them by position."""
    source_fields = {field.name.lower(): field for field in source_type}
    if set(source_fields) != {name.lower() for name in target_type.names}:
        raise BindingError(
            f"cannot bind {source_type.simpleString()} to {target_type.simpleString()}"
        )
    all_valid = value.isNotNull()
    converted_fields = []
    for field in target_type:
        source_field = source_fields[field.name.lower()]
        converted = convert(
            value[source_field.name], source_field.dataType, field.dataType
        )
        all_valid &= ~is_conversion_failure(value[source_field.name], converted)
        converted_fields.append(converted.alias(field.name))
    return when(all_valid, struct(*converted_fields))
