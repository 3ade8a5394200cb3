from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from loadwright import Field, Table
from loadwright.errors import BindingError
from loadwright.operators.binding import align, select_except, try_align
from tests.support import FARMS, multiset, make_df, collect_rows


def convert_values(spark, source_type: str, field: Field, *values) -> list:
    """Cast each value to the field's type, returning 'misfit' for those that fail conversion."""
    source_df = make_df(spark, f"v {source_type}", *((value,) for value in values))
    rows = try_align(source_df, Table("t", [field], key=None)).collect()
    return ["misfit" if row.misfits else row.v for row in rows]


def test_align_is_case_insensitive_and_defaults_only_omitted_columns(spark):
    aligned_df = align(
        make_df(spark, "Origin string, LABEL string, T_Id int", ("o", "l", 1)), FARMS
    )
    assert aligned_df.schema.simpleString() == FARMS.schema.simpleString()
    assert collect_rows(aligned_df, "t_id label origin note size") == multiset(
        (1, "l", "o", "n/a", None)
    )
    assert collect_rows(
        align(make_df(spark, "note string", (None,)), FARMS), "note"
    ) == multiset((None,))


@pytest.mark.parametrize("columns", ["t_id int, extra int", "t_id int, T_ID int"])
def test_align_raises_on_unknown_or_duplicate_columns(spark, columns):
    with pytest.raises(BindingError):
        align(make_df(spark, columns), FARMS)


def test_align_raises_on_value_exceeding_max_length(spark):
    with pytest.raises(SparkRuntimeException, match="farms.code"):
        align(make_df(spark, "code string", ("too long",)), FARMS).collect()


def test_select_except_ignores_case_and_unknown_names(spark, configure):
    configure({"spark.sql.caseSensitive": True})
    assert select_except(make_df(spark, "c int, b int, a int"), ["B", "z"]).columns == [
        "c",
        "a",
    ]


def test_floats_round_half_to_even(spark):
    values = (
        0.5,
        1.5,
        -2.5,
        32767.4,
        -32768.5,
        32767.5,
        float("nan"),
        float("-inf"),
        None,
    )
    expected = [0, 2, -2, 32767, -32768, "misfit", "misfit", "misfit", None]
    assert convert_values(spark, "double", Field("v", "smallint"), *values) == expected


def test_decimals_round_half_away_from_zero(spark):
    values = [Decimal(text) for text in ("2.5", "-2.5", "0.045", "99.995")]
    assert convert_values(spark, "decimal(9,3)", Field("v", "int"), *values) == [
        3,
        -3,
        0,
        100,
    ]
    narrowed = convert_values(
        spark, "decimal(9,3)", Field("v", "decimal(4,2)"), *values
    )
    assert narrowed == [Decimal("2.5"), Decimal("-2.5"), Decimal("0.05"), "misfit"]


def test_max_length_truncates_only_trailing_spaces(spark):
    values = "ab", "abc  ", "a    ", "abc\t", "abcd", "\U0001f4a7" * 3
    expected = ["ab", "abc", "a  ", "misfit", "misfit", "\U0001f4a7" * 3]
    assert (
        convert_values(spark, "string", Field("v", "string", max_length=3), *values)
        == expected
    )


def test_nested_cast_fails_if_any_element_overflows(spark):
    field = Field("v", "array<int>")
    arrays = convert_values(spark, "array<bigint>", field, [1, None], [], [2**40], None)
    assert arrays == [[1, None], [], "misfit", None]
    field = Field("v", "map<string,int>")
    maps = convert_values(spark, "map<string,bigint>", field, {"a": 1}, {"a": 2**40})
    assert maps == [{"a": 1}, "misfit"]


def test_struct_fields_bind_by_name(spark):
    field = Field("v", "struct<a:int,b:int>")
    values = {"b": 2, "a": 1}, {"b": 2**40, "a": 1}, {}, None
    structs = convert_values(spark, "struct<b:bigint,a:int>", field, *values)
    assert structs == [(1, 2), "misfit", (None, None), None]
    with pytest.raises(BindingError):
        convert_values(spark, "struct<a:int,c:int>", field)
