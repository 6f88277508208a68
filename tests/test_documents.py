"""Documents, records, typed reads and quarantine."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from nestload.plans import listing_model as model
from nestload.sources.documents import parse_documents, read_typed, unwrap_records
from nestload.sources.responses import accepted_responses, attempt_outcomes
from tests.conftest import tables_dir

# Payloads below are made up for the tests.
GOOD = {"meta": {"build": "1.0"}, "properties": [
    {"property_id": "1", "price": 10, "last_update": "2022-04-02T10:00:00Z"},
    {"property_id": "2", "price": "high", "last_update": "2022-04-02T10:00:00Z"},
    {"property_id": "3", "price": 30, "last_update": "soon"},
    {"property_id": "4", "price": 40},
]}


def _payloads(spark, bodies):
    rows = [(i, "list-sold", "2022-04-02", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, endpoint string, batch_date string, body string").withColumn(
        "batch_date", F.to_date("batch_date")
    )


def test_unwrap_handles_missing_key_bare_array_and_garbage(spark):
    bodies = [json.dumps(GOOD), json.dumps({"meta": {}}), json.dumps([{"a": 1}]), '{"properties": [{"a": 1}',
              json.dumps({"properties": []})]
    recs = unwrap_records(_payloads(spark, bodies), ["request_id"]).collect()
    assert sorted((r.request_id, r.pos) for r in recs) == [(0, 0), (0, 1), (0, 2), (0, 3)]
    bare = unwrap_records(_payloads(spark, bodies), ["request_id"], data_key=None).collect()
    assert [(r.request_id, r.pos) for r in bare] == [(2, 0)]


def test_kind_of_documents(spark):
    bodies = [json.dumps(GOOD), json.dumps([1]), "{oops"]
    kinds = [r.kind for r in parse_documents(_payloads(spark, bodies)).orderBy("request_id").collect()]
    assert kinds == ["object", "array", "invalid"]


def test_records_of_a_payload_over_128_mib_are_all_read(spark):
    record = F.concat(F.lit('{"last_update":"2022-04-02","note":"'), F.repeat(F.lit("long text "), 1 << 17), F.lit('"}'))
    body = F.concat(F.lit('{"properties":['), F.array_join(F.array_repeat(record, 104), ","), F.lit("]}"))
    docs = spark.range(1).select(F.col("id").alias("request_id"), body.alias("body"))
    assert docs.select(F.octet_length("body")).first()[0] > 130 << 20
    recs = unwrap_records(docs, ["request_id"]).agg(F.count("*"), F.min("date"), F.min(F.length("record"))).first()
    assert tuple(recs) == (104, "2022-04-02", 10 * (1 << 17) + 38)


def test_typed_read_flags_wrong_types_only(spark):
    recs = unwrap_records(_payloads(spark, [json.dumps(GOOD)]), ["request_id"])
    typed = read_typed(recs, model.listing_schema()).orderBy("pos").collect()
    assert [r.schema_mismatch for r in typed] == [False, True, False, False]
    assert typed[1].typed.price is None and typed[1].typed.property_id == "2"


def test_accepted_is_lowest_successful_attempt_within_limit(spark):
    rows = [
        (1, 10, 1, 500, None), (2, 10, 2, 200, "second"), (3, 10, 3, 200, "third"),
        (4, 11, 1, 503, ""), (5, 11, 6, 200, "late"),
        (6, 12, 1, 200, "first"),
    ]
    responses = spark.createDataFrame(rows, "response_id bigint, request_id bigint, attempt int, status int, body string")
    got = {r.request_id: (r.attempt, r.body) for r in accepted_responses(responses).collect()}
    assert got == {10: (2, "second"), 12: (1, "first")}
    requests = spark.createDataFrame([(10, "e", None), (11, "e", None), (12, "e", None), (13, "e", None)],
                                     "request_id bigint, endpoint string, batch_date date")
    out = {r.request_id: (r.attempts, r.status, r.succeeded, r.late_success)
           for r in attempt_outcomes(requests, responses).collect()}
    assert out[10] == (2, 200, True, False)
    assert out[11] == (5, None, False, True)
    assert out[13] == (5, None, False, False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_scan_plus_mismatches_equal_records(spark, scale):
    from nestload import entrypoints

    folder = tables_dir(scale)
    typed = entrypoints.typed_json_scan(spark, folder).count()
    quarantine = entrypoints.bad_record_quarantine(spark, folder)
    mismatched = quarantine.where(F.col("reason") == "schema_mismatch").count()
    assert typed + mismatched == entrypoints.envelope_unwrap(spark, folder).count()


def test_large_payloads_reach_python_a_few_at_a_time(spark):
    import pyarrow as pa

    from nestload.settings import apply_recommended_conf

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    apply_recommended_conf(spark)
    bodies = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) AS body")
    found = [r.size for r in bodies.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 10_000_000
