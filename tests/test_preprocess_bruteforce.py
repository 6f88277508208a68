"""The preprocessing job equals an independent Python computation over the raw tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import Counter

import duckdb
import pytest

from nestload import entrypoints
from tests.conftest import tables_dir

DATE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?$")


def _parse(text):
    if not isinstance(text, str):
        return None
    m = DATE.match(text.strip())
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        clock = dt.time.fromisoformat(m.group(2)) if m.group(2) else dt.time()
    except ValueError:
        return None
    return dt.datetime.combine(day, clock).replace(microsecond=int((m.group(3) or "0").ljust(6, "0")))


def _fix(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _fix(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_fix(x) for x in v]
    return v


def _fingerprint(rec) -> int:
    text = json.dumps(_fix(rec), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preprocess_matches_python(spark, scale):
    folder = tables_dir(scale)
    con = duckdb.connect()
    docs = con.execute(
        f"""WITH acc AS (SELECT request_id, arg_min(body, attempt) AS body FROM read_parquet('{folder}/fetch_responses.parquet')
                         WHERE status = 200 AND attempt BETWEEN 1 AND 5 GROUP BY request_id)
            SELECT a.request_id, a.body,
                   (SELECT max(g.started_at) FROM read_parquet('{folder}/run_log.parquet') g
                     WHERE g.state = 'success' AND g.endpoint = r.endpoint AND g.logical_date < r.batch_date) AS cutoff
            FROM acc a JOIN read_parquet('{folder}/fetch_requests.parquet') r USING (request_id)
            WHERE a.body IS NOT NULL"""
    ).fetchall()
    expected = Counter()
    for request_id, body, cutoff in docs:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("properties"), list):
            continue
        for pos, rec in enumerate(doc["properties"]):
            ts = _parse(rec.get("last_update")) if isinstance(rec, dict) else None
            if ts is None or (cutoff is not None and not ts > cutoff):
                continue
            pid = rec.get("property_id")
            expected[(request_id, pos, None if pid is None else str(pid), ts, _fingerprint(rec))] += 1
    got = Counter(tuple(r) for r in entrypoints.preprocess_raw_batches(spark, folder).collect())
    assert got == expected
