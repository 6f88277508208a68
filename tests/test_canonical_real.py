"""Canonical text and fingerprints of every real record equal an independent Python computation."""

from __future__ import annotations

import hashlib
import json

import duckdb
import pytest

from nestload import entrypoints
from tests.conftest import tables_dir


def _fix(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _fix(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_fix(x) for x in v]
    return v


def _python_canonical(folder: str) -> dict[tuple[int, int], str]:
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT request_id, arg_min(body, attempt) FROM read_parquet('{folder}/fetch_responses.parquet')
            WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id"""
    ).fetchall()
    out = {}
    for request_id, body in rows:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("properties"), list):
            continue
        for pos, rec in enumerate(doc["properties"]):
            out[(request_id, pos)] = json.dumps(_fix(rec), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_canonical_and_fingerprint_match_python(spark, scale):
    folder = tables_dir(scale)
    expected = _python_canonical(folder)
    got = {(r.request_id, r.pos): r.canonical for r in entrypoints.canonical_json(spark, folder).collect()}
    assert got == expected
    fps = {(r.request_id, r.pos): r.fingerprint for r in entrypoints.cdc_fingerprint(spark, folder).collect()}
    assert fps == {k: int(hashlib.md5(v.encode("utf-8")).hexdigest()[:15], 16) for k, v in expected.items()}
