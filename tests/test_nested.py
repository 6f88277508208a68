"""Nested reshaping operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestload.operators import nested


def test_struct_add_field_makes_null_struct_non_null(spark):
    df = spark.createDataFrame([(("a", "b"),), (None,)], "s struct<x:string, y:string>")
    out = nested.struct_add_field(df, "s", "id", F.concat_ws("-", "s.x", "s.y"))
    rows = out.select(F.col("s").isNull().alias("n"), "s.id", "s.x").collect()
    assert [(r.n, r.id, r.x) for r in rows] == [(False, "a-b", "a"), (False, "", None)]
    assert out.schema["s"].dataType.fieldNames() == ["id", "x", "y"]


def test_drop_null_all_counts_empty_array_as_value(spark):
    df = spark.createDataFrame([(None, None), (None, []), ("a", None)], "a string, p array<string>")
    assert nested.drop_null_all(df).count() == 2


def test_drop_null_any_keeps_empty_strings(spark):
    df = spark.createDataFrame([("", 1), (None, 1), ("x", None)], "a string, b int")
    assert nested.drop_null_any(df, ["a", "b"]).collect()[0].a == ""


def test_nonempty_array_filter(spark):
    df = spark.createDataFrame([([1],), ([],), (None,)], "a array<int>")
    assert nested.nonempty_array_filter(df, "a").count() == 1


def test_explode_child_drops_or_keeps_empty_parents(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, a array<int>")
    assert nested.explode_child(df, "a", ["k"]).count() == 2
    assert nested.explode_child(df, "a", ["k"], keep_empty=True).count() == 4


def test_struct_to_foreign_key_keeps_position(spark):
    df = spark.createDataFrame([(1, ("m1", "x"), 5)], "k int, mls struct<id:string, n:string>, p int")
    out = nested.struct_to_foreign_key(df, ["mls"])
    assert out.columns == ["k", "mls_id", "p"] and out.first().mls_id == "m1"


def test_conform_schema_binds_by_name_and_narrows(spark):
    df = spark.createDataFrame([(10, 3, "d", "p1")], "price bigint, beds bigint, list_date string, property_id string")
    target = StructType.fromDDL("property_id string, list_date string, price bigint, beds int")
    out = nested.conform_schema(df, target)
    assert out.columns == ["property_id", "list_date", "price", "beds"]
    assert tuple(out.first()) == ("p1", "d", 10, 3)


def test_conform_schema_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "price bigint")
    with pytest.raises(nested.SchemaConformError):
        nested.conform_schema(df, StructType.fromDDL("price bigint, beds int"))


def test_conform_schema_overflow_fails(spark):
    df = spark.createDataFrame([(3_000_000_000,)], "beds bigint")
    with pytest.raises(Exception, match="out of range"):
        nested.conform_schema(df, StructType.fromDDL("beds int")).collect()
