"""Stream state on arrivals out of order and far apart; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from nestload.streaming import listing_dedupe, response_stream, staging_stream


def test_repeats_far_apart_are_one_delivery(spark, tmp_path):
    day = dt.date(2024, 4, 1)
    ddl = "feed string, batch_date date, property_id string, last_update string, price bigint, arrived_at timestamp_ntz"
    first, counts = str(tmp_path / "first"), str(tmp_path / "counts")
    batches = [
        [("a", day, "1", None, 5, dt.datetime(2024, 4, 2)), ("a", day, "1", None, 5, dt.datetime(2024, 4, 1))],
        [("a", day, "2", "x", None, dt.datetime(2024, 4, 9))],
        [("a", day, "1", None, 5, dt.datetime(2024, 4, 30)), ("a", day, "2", "x", None, dt.datetime(2024, 5, 30))],
    ]
    for i, rows in enumerate([*batches, batches[2]]):  # the last micro-batch is replayed
        listing_dedupe.store_deliveries(spark.createDataFrame(rows, ddl), min(i, 2), first, counts)
    found = sorted((r.property_id, r.first_arrived_at, r.n_deliveries) for r in listing_dedupe.current_deliveries(spark, counts).collect())
    assert found == [("1", dt.datetime(2024, 4, 1), 3), ("2", dt.datetime(2024, 4, 9), 2)]
    assert sorted(r.property_id for r in spark.read.parquet(first).collect()) == ["1", "2"]


def test_a_late_lower_attempt_replaces_records_and_quarantine(spark, tmp_path):
    paths = response_stream.ResponseStreamPaths(str(tmp_path))
    requests = spark.createDataFrame([(1, "list-sold", dt.date(2024, 4, 1))], "request_id bigint, endpoint string, batch_date date")
    later = {"properties": [{"property_id": "p", "last_update": "2024-04-01"}, {"property_id": "q", "last_update": "soon"}]}
    ddl = "request_id bigint, attempt int, status int, body string"
    for attempt, body, records, faults in [(2, later, 1, 1), (1, {"properties": []}, 0, 0)]:
        batch = spark.createDataFrame([(1, attempt, 200, json.dumps(body))], ddl)
        response_stream.process_response_batch(spark, batch, requests, paths)
        assert response_stream.stream_records(spark, paths).count() == records
        assert sum(r.n_items for r in response_stream.quarantine_counts(spark, paths).collect()) == faults


def _damaged_date(folder):
    """A date of a stream's state that cannot be read; the file is made up for the test."""
    other = folder / "batch_date=2024-03-01"
    other.mkdir(parents=True)
    (other / "part-00000.parquet").write_text("not a Parquet file")


def _answer(spark, paths, body):
    requests = spark.createDataFrame([(1, "list-sold", dt.date(2024, 4, 1))], "request_id bigint, endpoint string, batch_date date")
    batch = spark.createDataFrame([(1, 1, 200, json.dumps(body))], "request_id bigint, attempt int, status int, body string")
    response_stream.process_response_batch(spark, batch, requests, paths)


def test_accepted_state_has_no_bodies_and_only_its_own_dates_are_read(spark, tmp_path):
    paths = response_stream.ResponseStreamPaths(str(tmp_path))
    for state in ("accepted", "records"):
        _damaged_date(tmp_path / state)
    noise = random.Random(1).randbytes(200_000).hex()
    _answer(spark, paths, {"properties": [{"property_id": "p", "last_update": "2024-04-01", "note": noise}]})
    stored = [f.stat().st_size for f in (tmp_path / "accepted" / "batch_date=2024-04-01").glob("*.parquet")]
    assert stored and sum(stored) < 20_000


def test_quarantine_counts_read_only_the_dates_of_a_micro_batch(spark, tmp_path):
    paths = response_stream.ResponseStreamPaths(str(tmp_path))
    _damaged_date(tmp_path / "quarantine")
    for _ in range(2):  # the micro-batch is replayed
        _answer(spark, paths, {"properties": [{"property_id": "q", "last_update": "soon"}]})
    assert [tuple(r) for r in response_stream.quarantine_counts(spark, paths).collect()] == [("bad_date", 1)]


def test_each_staging_table_reads_only_its_columns_of_a_micro_batch(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("p", 1, "x" * 50), ("q", 2, "y" * 50)], "property_id string, price bigint, thumbnail string")
    source = str(tmp_path / "new [1] 50% {a}")
    rows.write.parquet(source)
    plans, found = [], []

    def load(session, listings, namespace, root):
        plans.append(listings.select("price")._jdf.queryExecution().executedPlan().toString())
        found.extend(tuple(r) for r in listings.collect())

    monkeypatch.setattr(staging_stream, "load_staging", load)
    pattern = source.replace("[", "\\[").replace("]", "\\]").replace("{", "\\{").replace("}", "\\}")
    staging_stream.start_staging_stream(spark, pattern, rows.schema, str(tmp_path / "checkpoint"), "unused", "unused").awaitTermination()
    assert sorted(found) == sorted(tuple(r) for r in rows.collect())
    assert len(plans) == 1 and "ReadSchema: struct<price:bigint>" in plans[0]
