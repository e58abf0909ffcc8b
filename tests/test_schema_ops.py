"""Conforming, flattening, leg expansion and the column contract on hand-written rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from pixflat.operators import contract as CT
from pixflat.operators.conform import conform_types
from pixflat.operators.reshape import expand_leg_pairs, flatten_structs


def test_conform_casts_leaves_to_null_on_error(spark):
    df = spark.createDataFrame([("12",), ("x",), ("1.5",)], "v string")
    out = [r.v for r in conform_types(df, T.StructType.fromDDL("v int")).collect()]
    assert out == [12, None, None]


def test_conform_matches_struct_fields_by_name(spark):
    df = spark.createDataFrame([((1, 2),), (None,)], "s struct<a:int,b:int>")
    out = conform_types(df, T.StructType.fromDDL("s struct<b:int,a:int,c:string>")).collect()
    assert out[0].s.asDict() == {"b": 2, "a": 1, "c": None}
    assert out[1].s is None


def test_conform_requires_declared_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        conform_types(df, T.StructType.fromDDL("a int, b int"))


def test_conform_keeps_extra_columns_and_order(spark):
    df = spark.createDataFrame([("1", "x")], "a string, extra string")
    out = conform_types(df, T.StructType.fromDDL("a int"))
    assert out.columns == ["a", "extra"]
    assert out.schema["a"].dataType == T.IntegerType()


def test_flatten_order_and_arrays_kept(spark):
    df = spark.createDataFrame([], "id int, a struct<x:int,n:struct<y:int>>, b struct<z:int>, tags array<string>")
    assert flatten_structs(df).columns == ["id", "tags", "b_z", "a_x", "a_n_y"]


def test_flatten_rejects_name_collisions(spark):
    df = spark.createDataFrame([], "a_b int, a struct<b:int>")
    with pytest.raises(ValueError):
        flatten_structs(df)


LEG = "struct<literal:string>"
EVENTS = f"id string, txt_mens_trsf_spi_debitos array<{LEG}>, txt_mens_trsf_spi_creditos array<{LEG}>"


def _legs(n):
    return None if n is None else [(f"l{i}",) for i in range(n)]


@pytest.mark.parametrize("d, c, rows", [(1, 1, 1), (2, 3, 6), (0, 2, 2), (None, None, 1), (0, 0, 1)])
def test_leg_pairs_are_a_cross_product(spark, d, c, rows):
    df = spark.createDataFrame([("e", _legs(d), _legs(c))], EVENTS)
    out = expand_leg_pairs(df)
    assert out.count() == rows
    assert "txt_mens_trsf_spi_debitos_literal" in out.columns


def test_identical_legs_are_kept(spark):
    df = spark.createDataFrame([("e", [("same",), ("same",)], [("c",)])], EVENTS)
    assert expand_leg_pairs(df).count() == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=8))
def test_pair_count_property(spark, shapes):
    rows = [(str(i), _legs(d), _legs(c)) for i, (d, c) in enumerate(shapes)]
    expected = sum(max(1, d or 0) * max(1, c or 0) for d, c in shapes)
    assert expand_leg_pairs(spark.createDataFrame(rows, EVENTS)).count() == expected


def test_rename_fan_out_and_select_present(spark):
    df = spark.createDataFrame([("1", "k")], "a string, k string")
    mapping = [("x", "a"), ("y", "a"), ("z", "missing")]
    wide = CT.select_present(CT.rename_by_mapping(df, mapping, fan_out=True), mapping, ["k", "absent"])
    assert wide.columns == ["x", "y", "k"]
    narrow = CT.select_present(CT.rename_by_mapping(df, mapping, fan_out=False), mapping, ["k", "absent"])
    assert narrow.columns == ["x", "k"]


def test_contract_lists_69_columns():
    assert len(CT.WIDE_MAPPING) == 63
    assert len(CT.WIDE_PASSTHROUGH) == 6
