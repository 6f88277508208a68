"""Quarantine reasons and unwrapped records equal an independent Python classification."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructType

from nestload import entrypoints
from nestload.plans import listing_model as model
from tests.conftest import tables_dir

DATE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?$")


def _date_ok(text) -> bool:
    if not isinstance(text, str):
        return False
    m = DATE.match(text.strip())
    if not m:
        return False
    try:
        dt.date.fromisoformat(m.group(1))
        if m.group(2):
            dt.time.fromisoformat(m.group(2))
    except ValueError:
        return False
    return True


def _fits(value, dtype) -> bool:
    """Whether a parsed JSON value reads into ``dtype`` (null always does)."""
    if value is None:
        return True
    if isinstance(dtype, StringType):
        return True
    if isinstance(dtype, LongType):
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if isinstance(dtype, DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    if isinstance(dtype, StructType):
        return isinstance(value, dict) and all(_fits(value.get(f.name), f.dataType) for f in dtype.fields)
    raise TypeError(dtype)


def _expected(folder: str, schema: StructType):
    rows = duckdb.connect().execute(
        f"""SELECT request_id, arg_min(body, attempt) FROM read_parquet('{folder}/fetch_responses.parquet')
            WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id"""
    ).fetchall()
    reasons, records = {}, {}
    for request_id, body in rows:
        if body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            reasons[(request_id, None)] = "malformed_json"
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("properties"), list):
            continue
        for pos, rec in enumerate(doc["properties"]):
            records[(request_id, pos)] = rec
            if not _fits(rec, schema):
                reasons[(request_id, pos)] = "schema_mismatch"
            elif not _date_ok(rec.get("last_update")):
                reasons[(request_id, pos)] = "bad_date"
    return reasons, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_and_unwrap_match_python(spark, scale):
    folder = tables_dir(scale)
    reasons, records = _expected(folder, model.listing_schema())
    got = {(r.request_id, r.pos): r.reason for r in entrypoints.bad_record_quarantine(spark, folder).collect()}
    assert got == reasons
    unwrapped = {(r.request_id, r.pos): (r.property_id, json.loads(r.record))
                 for r in entrypoints.envelope_unwrap(spark, folder).collect()}
    assert unwrapped == {k: (None if v.get("property_id") is None else str(v["property_id"]), v)
                         for k, v in records.items()}
