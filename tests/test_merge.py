"""Keyed upsert, merge-or-create and versioned tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from nestload.operators import merge as mg
from nestload.operators import tables
from nestload.operators.dedupe import dedupe_by_key, survivor_order
from nestload.plans import listing_model as model
from nestload.plans.staging import load_staging, staging_row_counts
from nestload.settings import new_run_dir
from tests.listing_rows import listing, listings_frame


def _ns() -> str:
    return "t_" + uuid.uuid4().hex[:10]


def test_null_safe_key_match(spark):
    t = spark.createDataFrame([("a", None), (None, None), ("b", 1)], "k string, n int")
    u = spark.createDataFrame([("a", None), (None, None), ("b", 2)], "k string, n int")
    got = sorted(mg.null_safe_key_match(t, u, ["k", "n"]).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", None), (None, None)], key=str)


def test_null_safe_join_is_an_equi_join(spark):
    t = spark.range(10).select(F.col("id").alias("k"))
    plan = t.join(t.alias("u"), mg.null_safe_condition(t, t.alias("u"), ["k"]), "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    target = spark.createDataFrame([("k1", 1, "old"), ("k2", 2, "keep")], "k string, v int, s string")
    updates = spark.createDataFrame([("k1", None, "new"), ("k3", 3, "add")], "k string, v int, s string")
    got = {tuple(r) for r in mg.upsert(target, updates, ["k"]).collect()}
    assert got == {("k1", None, "new"), ("k2", 2, "keep"), ("k3", 3, "add")}


def test_dedupe_newest_then_columns_with_null_keys(spark):
    df = spark.createDataFrame(
        [(None, "2022-01-01", "b"), (None, "2022-01-02", "a"), ("x", None, "a"), ("x", "2021-01-01", "z")],
        "k string, ts string, v string",
    ).withColumn("ts", F.col("ts").cast("date"))
    got = {tuple(r) for r in dedupe_by_key(df, ["k"], survivor_order(df, "ts", ["k"])).collect()}
    assert {(r[0], r[2]) for r in got} == {(None, "a"), ("x", "z")}


def test_merge_or_create_creates_upserts_and_is_idempotent(spark):
    ns, root = _ns(), new_run_dir(spark, "merge-test")
    schema = model.staging_schema("mls")
    a = listings_frame(spark, [listing(mls={"id": "m1", "name": "A"}), listing(mls={"id": "m2", "name": "B"})])
    b = listings_frame(spark, [listing(mls={"id": "m1", "name": "A2"}, last_update="2022-04-01")])

    def load(frame):
        rows = model.stage_mls(model.listing_base(frame), keep_newest=True)
        return mg.merge_or_create(spark, ns, "mls", rows, schema, ["mls_id"], f"{root}/mls", survivor_order(rows, model.NEWEST))

    assert load(a) is True
    assert load(b) is True
    first = {tuple(r) for r in spark.table(f"{ns}.mls").collect()}
    load(b)
    assert {tuple(r) for r in spark.table(f"{ns}.mls").collect()} == first
    assert {(r[1], r[2]) for r in first} == {("m1", "A2"), ("m2", "B")}


def test_empty_batch_creates_nothing(spark):
    ns, root = _ns(), new_run_dir(spark, "empty-test")
    empty = listings_frame(spark, [listing()]).where(F.lit(False))
    rows = model.stage_mls(model.listing_base(empty), keep_newest=True)
    assert mg.merge_or_create(spark, ns, "mls", rows, model.staging_schema("mls"), ["mls_id"], f"{root}/mls",
                              survivor_order(rows, model.NEWEST)) is False
    assert not tables.table_exists(spark, tables.qualified(ns, "mls"))


def test_properties_key_semantics(spark):
    ns, root = _ns(), new_run_dir(spark, "props-test")
    first = listing(price_reduced_date=None)
    load_staging(spark, listings_frame(spark, [first, first]), ns, root, only=["properties"])
    assert spark.table(f"{ns}.properties").count() == 1
    # A status change overwrites the row; a price change adds one.
    load_staging(spark, listings_frame(spark, [listing(prop_status="sold")]), ns, root, only=["properties"])
    rows = spark.table(f"{ns}.properties").collect()
    assert len(rows) == 1 and rows[0].prop_status == "sold"
    load_staging(spark, listings_frame(spark, [listing(price=200000)]), ns, root, only=["properties"])
    assert spark.table(f"{ns}.properties").count() == 2
    # An older update with null beds still overwrites.
    load_staging(spark, listings_frame(spark, [listing(beds=None, last_update="2020-01-01")]), ns, root, only=["properties"])
    beds = {r.price: r.beds for r in spark.table(f"{ns}.properties").collect()}
    assert beds[250000] is None


def test_newer_listing_wins_agent_name(spark):
    ns, root = _ns(), new_run_dir(spark, "agents-test")
    rows = [
        listing(feed="list-sold", agents=[{"id": "a1", "name": "Old Name"}], last_update="2022-04-01T00:00:00Z"),
        listing(feed="list-for-sale", agents=[{"id": "a1", "name": "New Name"}], last_update="2022-04-02T00:00:00Z"),
    ]
    load_staging(spark, listings_frame(spark, rows), ns, root, only=["agents"])
    assert [r.name for r in spark.table(f"{ns}.agents").collect()] == ["New Name"]


def test_reload_leaves_tables_unchanged_and_reopen(spark):
    ns, root = _ns(), new_run_dir(spark, "reload-test")
    frame = listings_frame(spark, [listing(), listing(property_id="2", agents=[{"id": "a2", "name": "B"}])])
    load_staging(spark, frame, ns, root)
    before = {t: sorted(map(str, spark.table(f"{ns}.{t}").collect())) for t in model.STAGING_TABLES}
    load_staging(spark, frame, ns, root)
    after = {t: sorted(map(str, spark.table(f"{ns}.{t}").collect())) for t in model.STAGING_TABLES}
    assert before == after
    counts = {r.table_name: r.row_count for r in staging_row_counts(spark, ns).collect()}
    assert counts["properties"] == 2
    reopened = tables.reopen_table(spark, _ns(), "properties", f"{root}/properties")
    assert reopened is not None and reopened.count() == 2
    assert tables.reopen_table(spark, _ns(), "nothing", f"{root}/nothing") is None
