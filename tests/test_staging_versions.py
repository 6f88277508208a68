"""Daily loads and their versions, loads resumed by a new process, and one table per batch."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from nestload.load_listings import lent_executors, load_in_new_process
from nestload.operators import tables, versions
from nestload.plans import staging
from nestload.settings import new_run_dir
from tests.listing_rows import listing, listings_frame


def _place(spark, purpose):
    return "s_" + uuid.uuid4().hex[:8], new_run_dir(spark, purpose)


def _days(spark):
    return listings_frame(spark, [
        listing(batch_date="2022-04-01", agents=[{"id": "a1", "name": "A"}, {"id": "a2", "name": "A"}]),
        listing(batch_date="2022-04-02", agents=[{"id": "a2", "name": "B"}, {"id": "a3", "name": "C"}], mls=None),
        listing(batch_date="2022-04-03", agents=[]),
        listing(batch_date="2022-04-04", agents=[{"id": "a1", "name": "D"}], office=None),
    ])


def test_each_day_makes_a_version_that_can_be_restored(spark):
    namespace, root = _place(spark, "days-test")
    report = staging.load_days(spark, _days(spark), namespace, root).collect()
    agents = sorted((r.version, r.batch_date.day, r.inserted, r.replaced, r.row_count) for r in report if r.table_name == "agents")
    assert agents[0] == (0, 1, 2, 0, 2) and [a[1] for a in agents] == [1, 2, 4]
    assert agents[1][3] == 1 and agents[2][2:4] == (0, 1)
    for r in report:
        stored = versions.read_version(spark, f"{root}/{r.table_name}", r.version)
        assert stored.count() == r.row_count
    versions.restore_version(spark, f"{root}/agents", 0, ["agent_id"])
    assert {r.agent_id for r in versions.read_version(spark, f"{root}/agents").collect()} == {"a1", "a2"}


def test_a_new_process_goes_on_with_the_stored_tables(spark):
    namespace, root = _place(spark, "resume-test")
    source = new_run_dir(spark, "resume-source")
    listings = _days(spark)
    listings.write.parquet(source)
    staging.load_staging(spark, listings.where("batch_date < DATE'2022-04-02'"), namespace, root, only=["agents", "mls"])
    found = load_in_new_process(spark, source, root, namespace, "2022-04-02")
    assert found["agents"] == 2 and found["mls"] == 1 and found["properties"] is None
    whole, whole_root = _place(spark, "resume-whole")
    staging.load_staging(spark, listings, whole, whole_root)
    after = staging.stored_row_counts(spark, root)
    assert after["agents"] == staging.stored_row_counts(spark, whole_root)["agents"]
    assert after["properties"] > 0


def test_an_empty_batch_gets_neither_table_nor_files(spark):
    namespace, root = _place(spark, "batches-test")
    planned = [("list-for-sale", dt.date(2022, 4, day)) for day in (1, 2, 5)] + [("list-sold", dt.date(2022, 4, 1))]
    report = staging.write_batches(spark, _days(spark), planned, ("feed", "batch_date"), namespace, root)
    assert [(r.rows, r.written) for r in report.collect()] == [(1, True), (1, True), (0, False), (0, False)]
    assert sorted(f for f in os.listdir(root.removeprefix("file:")) if not f.startswith(".")) == [
        "list_for_sale_2022_04_01", "list_for_sale_2022_04_02"]
    assert not tables.table_exists(spark, f"`{namespace}`.`list_sold_2022_04_01`")


def test_each_batch_is_written_in_one_pass_over_the_rows(spark):
    namespace, root = _place(spark, "batches-pass")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days = spark.range(10).selectExpr("'list-sold' AS feed", "date_add(DATE'2022-04-01', cast(id AS int)) AS batch_date")
    planned = [("list-sold", dt.date(2022, 4, day)) for day in range(1, 12)]
    report = staging.write_batches(
        spark, days.mapInArrow(counted, days.schema), planned, ("feed", "batch_date"), namespace, root).collect()
    assert [r.rows for r in report] == [1] * 10 + [0]
    assert spark.table(f"`{namespace}`.`list_sold_2022_04_03`").collect() == [("list-sold", dt.date(2022, 4, 3))]
    assert read.value <= 30


def test_executors_are_lent_to_the_new_process_and_asked_back():
    from types import SimpleNamespace

    said = []
    context = SimpleNamespace(
        isLocal=lambda: False, getExecutorIds=lambda: SimpleNamespace(size=lambda: 3),
        killExecutors=lambda ids: said.append("given"), requestExecutors=lambda n: said.append(n))
    session = SimpleNamespace(sparkContext=SimpleNamespace(
        _jsc=SimpleNamespace(sc=lambda: context), getConf=lambda: SimpleNamespace(get=lambda key, default: default)))
    with lent_executors(session):
        said.append("load")
    assert said == ["given", "load", 3]
