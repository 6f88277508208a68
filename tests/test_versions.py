"""Bucketed table versions: partial rewrites, counts per version and restores."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from nestload.operators import versions
from nestload.operators.merge import merge_or_create

SCHEMA = StructType().add("id", LongType()).add("part", StringType()).add("value", StringType())
KEYS = ["id", "part"]


class Table:
    """A table under test and the rows it should hold, kept in a plain dictionary."""

    def __init__(self, spark):
        self.spark = spark
        self.path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
        self.namespace = "versions_" + uuid.uuid4().hex[:8]
        self.expected: dict[tuple, str] = {}

    def load(self, rows, bucket_bytes=2000):
        batch = self.spark.createDataFrame(rows, SCHEMA)
        written = merge_or_create(self.spark, self.namespace, "t", batch, SCHEMA, KEYS, self.path,
                                  [F.col("value").desc()], bucket_bytes=bucket_bytes)
        self.expected |= {(r[0], r[1]): r[2] for r in rows}
        return written

    def rows(self):
        return {(r.id, r.part): r.value for r in self.spark.table(f"{self.namespace}.t").collect()}

    def files(self):
        return set(glob.glob(self.path + "/_versions/*/*/*.parquet"))


@pytest.fixture
def grown(spark):
    """A table of 3,000 rows that its second load has split into buckets."""
    table = Table(spark)
    table.load([(i, None if i % 3 else "x", f"a{i}") for i in range(3000)])
    table.load([(i, None if i % 3 else "x", f"b{i}") for i in range(2900, 3100)])
    return table


def test_a_small_batch_writes_only_its_own_bucket(grown):
    version = versions.open_version(grown.spark, grown.path)
    assert version.n_buckets >= 8 and grown.rows() == grown.expected
    before = grown.files()
    grown.load([(1, None, "c")])
    after = versions.open_version(grown.spark, grown.path)
    changed = {b for b in after.folders if after.folders[b] != version.folders.get(b)}
    assert len(changed) == 1 and before < grown.files()
    assert {os.path.dirname(f) for f in grown.files() - before} == {after.folders[b].removeprefix("file:") for b in changed}
    assert grown.rows() == grown.expected


def test_null_key_parts_match_across_buckets(grown):
    grown.load([(None, None, "n1"), (4, None, "d"), (3, "x", "d")])
    grown.load([(None, None, "n2")])
    assert grown.rows() == grown.expected and grown.rows()[(None, None)] == "n2"


def test_history_counts_every_load(grown):
    grown.load([(1, None, "c"), (9000, None, "new")])
    assert grown.load([]) is False
    assert versions.version_history(grown.spark, grown.path) == [
        {"version": 0, "inserted": 3000, "replaced": 0, "row_count": 3000},
        {"version": 1, "inserted": 100, "replaced": 100, "row_count": 3100},
        {"version": 2, "inserted": 1, "replaced": 1, "row_count": 3101},
    ]


def test_every_version_opens_and_can_be_restored(grown):
    states = [None, dict(grown.expected)]
    for i in range(3):
        grown.load([(i + 1, None, f"s{i}"), (7000 + i, "y", "new")])
        states.append(dict(grown.expected))

    def at(number):
        return {(r.id, r.part): r.value for r in versions.read_version(grown.spark, grown.path, number).collect()}

    assert at(0)[(2950, None)] == "a2950"
    assert all(at(n) == states[n] for n in range(1, 5))
    for n in (3, 1):
        versions.restore_version(grown.spark, grown.path, n, KEYS)
        assert at(None) == states[n]
    assert at(4) == states[4]
    grown.expected = dict(states[1])
    grown.load([(1, None, "after")])
    assert grown.rows() == grown.expected
    with pytest.raises(ValueError):
        versions.read_version(grown.spark, grown.path, 99)


def test_many_partial_versions_are_followed_by_a_whole_one(grown, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    for i in range(4):
        grown.load([(i, "z", "v")])
    kinds = [os.path.basename(f).split("-")[1] for f in sorted(glob.glob(grown.path + "/_versions/v*"))]
    assert kinds == ["whole", "whole", "part", "part", "whole", "part"]
    assert grown.rows() == grown.expected


def test_a_load_writes_only_the_rows_of_its_batch(spark):
    table = Table(spark)
    table.load([(i, "x", "a") for i in range(500)], bucket_bytes=1 << 20)
    before = table.files()
    table.load([(i, "x", "b") for i in range(499, 502)], bucket_bytes=1 << 20)
    assert spark.read.parquet(*(table.files() - before)).count() == 3
    assert table.rows() == table.expected
