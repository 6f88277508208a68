"""Property tests: canonical text, date parsing and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nestload import entrypoints
from nestload import functions as fn
from tests.conftest import tables_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Floats whose shortest repr has no exponent, as JSON writers emit for ordinary values.
plain_floats = (
    st.floats(min_value=1e-4, max_value=1e15, exclude_max=True)
    | st.floats(min_value=-1e15, max_value=-1e-4, exclude_min=True)
    | st.just(0.0)
)
scalars = st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | plain_floats | st.text(max_size=12)
json_values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=6), inner, max_size=4),
    max_leaves=12,
)


def _canonical(value) -> str:
    def fix(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: fix(x) for k, x in v.items()}
        if isinstance(v, list):
            return [fix(x) for x in v]
        return v

    return json.dumps(fix(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@SETTINGS
@given(st.lists(st.dictionaries(st.text(max_size=6), json_values, max_size=5), min_size=1, max_size=20))
def test_canonical_json_matches_python(spark, records):
    texts = [json.dumps(r, ensure_ascii=bool(i % 2)) for i, r in enumerate(records)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", fn.canonical_json("t").alias("c")).collect()}
    assert got == {i: _canonical(r) for i, r in enumerate(records)}


DATE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?$")


def _python_parse(text):
    if text is None:
        return None
    m = DATE.match(text.strip())
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        clock = dt.time.fromisoformat(m.group(2)) if m.group(2) else dt.time()
    except ValueError:
        return None
    micros = int((m.group(3) or "0").ljust(6, "0"))
    return dt.datetime.combine(day, clock).replace(microsecond=micros)


date_texts = st.builds(
    lambda d, t, frac, sep, zone, pad: f"{pad}{d.isoformat()}{sep}{t.strftime('%H:%M:%S') if t else ''}"
    f"{('.' + frac) if (t and frac) else ''}{zone}{pad}",
    st.dates(dt.date(1970, 1, 1), dt.date(2100, 12, 31)),
    st.none() | st.times(),
    st.none() | st.text("0123456789", min_size=1, max_size=7),
    st.sampled_from(["T", " "]),
    st.sampled_from(["", "Z", "-05:00", "+07:00", "z", "+0700"]),
    st.sampled_from(["", " "]),
) | st.text(max_size=25)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=30))
def test_parse_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", fn.parse_timestamp_utc("t").alias("ts")).collect()}
    assert got == {i: _python_parse(t) for i, t in enumerate(texts)}


def test_results_do_not_depend_on_partitioning(spark):
    folder = tables_dir("sf0.01")
    jobs = ["office_listing_counts", "property_change_capture", "stage_agents", "dedupe_by_key", "cdc_fingerprint"]
    before = {j: Counter(map(tuple, getattr(entrypoints, j)(spark, folder).collect())) for j in jobs}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {j: Counter(map(tuple, getattr(entrypoints, j)(spark, folder).collect())) for j in jobs}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after
