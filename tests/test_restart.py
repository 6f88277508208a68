"""Loads that go on in a session that does not know the table yet, as after a restart."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from nestload.operators.merge import merge_or_create

SCHEMA = StructType().add("id", LongType()).add("value", StringType())


def load(spark, namespace, path, rows):
    batch = spark.createDataFrame(rows, SCHEMA)
    merge_or_create(spark, namespace, "t", batch, SCHEMA, ["id"], path, [F.col("value").desc()])
    return sorted(tuple(r) for r in spark.table(f"{namespace}.t").collect())


def test_a_table_unknown_to_the_session_is_found_by_its_path(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    first, second, third = (f"restart_{uuid.uuid4().hex[:8]}" for _ in range(3))
    assert load(spark, first, path, [(1, "a"), (2, "b")]) == [(1, "a"), (2, "b")]
    assert load(spark, second, path, [(2, "c"), (3, "d")]) == [(1, "a"), (2, "c"), (3, "d")]
    assert load(spark, third, path, [(4, "e")]) == [(1, "a"), (2, "c"), (3, "d"), (4, "e")]


def test_a_first_write_that_broke_off_is_repeated(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    os.makedirs(path + "/_temporary/0")
    with open(path + "/part-00000.parquet", "w") as part:
        part.write("made up for the test: half a file")
    assert load(spark, f"restart_{uuid.uuid4().hex[:8]}", path, [(1, "a")]) == [(1, "a")]
