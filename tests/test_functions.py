"""Column functions: date parsing, keys, canonical JSON and fingerprints."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from nestload import functions as fn


def test_parse_timestamp_utc_forms(spark):
    cases = {
        "2022-04-02T10:00:00-05:00": dt.datetime(2022, 4, 2, 10, 0),
        "2022-04-02T10:00:00Z": dt.datetime(2022, 4, 2, 10, 0),
        "2022-04-02 10:00:00": dt.datetime(2022, 4, 2, 10, 0),
        "2022-04-02T10:00:00.123Z": dt.datetime(2022, 4, 2, 10, 0, 0, 123000),
        "2022-04-02T10:00:00.123456+07:00": dt.datetime(2022, 4, 2, 10, 0, 0, 123456),
        "2022-04-02": dt.datetime(2022, 4, 2),
        "  2022-04-02T00:05:00Z ": dt.datetime(2022, 4, 2, 0, 5),
        "2022-04-02T10:00:00.1234567Z": None,
        "soon": None,
        "": None,
        "   ": None,
        "2022-02-30": None,
        "2022-04-02T25:00:00": None,
        "20220402": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", fn.parse_timestamp_utc("t").alias("ts")).collect()}
    assert got == cases


def test_composite_key_skips_nulls(spark):
    df = spark.createDataFrame(
        [("1 Elm St", "Ames", None, "50010"), (None, None, None, None), ("", "Ames", "Story", "1")],
        "line string, city string, county string, postal string",
    )
    got = [r.k for r in df.select(fn.composite_key("-", "line", "city", "county", "postal").alias("k")).collect()]
    assert got == ["1 Elm St-Ames-50010", "", "-Ames-Story-1"]


def test_join_ids_order_and_nulls(spark):
    df = spark.createDataFrame(
        [([("a",), ("b",)],), ([("a",), (None,)],), ([],), (None,)], "n array<struct<id:string>>"
    )
    assert [r.j for r in df.select(fn.join_ids("n").alias("j")).collect()] == ["a|b", "a|null", None, None]


def test_first_element_field_is_safe_on_empty(spark):
    df = spark.createDataFrame(
        [([("yard", 0.4), ("house", 0.9)],), ([],), (None,)], "tags array<struct<label:string, probability:double>>"
    )
    assert [r.t for r in df.select(fn.first_element_field("tags", "label").alias("t")).collect()] == ["yard", None, None]


def test_batch_key(spark):
    df = spark.createDataFrame([(dt.date(2022, 4, 1), "list-for-sale")], "d date, e string")
    row = df.select(fn.batch_date_text("d").alias("d"), fn.feed_name("e").alias("f")).first()
    assert (row.d, row.f) == ("2022-04-01", "list_for_sale")


def _python_canonical(value) -> str:
    """Canonical text computed independently in Python (keys sorted, compact, raw UTF-8)."""

    def fix(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: fix(x) for k, x in v.items()}
        if isinstance(v, list):
            return [fix(x) for x in v]
        return v

    return json.dumps(fix(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_canonical_json_matches_independent_serialiser(spark):
    records = [
        '{"b": 1, "a": {"d": [3, 1.5, null], "c": "x"}}',
        '{ "a" : { "c" : "x", "d" : [3, 1.50, null] }, "b" : 1.0 }',
        '{"s": "caf\\u00e9 \\u00f1and\\u00fa", "n": null, "t": true, "f": false}',
        '{"ctl": "a\\u0001b\\u001fc\\u000bd\\n\\t\\"\\\\"}',
        '{"lat": 46.967478, "p": 0.87, "neg": -12.25, "big": 12345678901234}',
        '{"nested": [{"z": 1, "y": [{"b": 2, "a": 1}]}]}',
    ]
    df = spark.createDataFrame([(r,) for r in records], "r string")
    got = [row.c for row in df.select(fn.canonical_json("r").alias("c")).collect()]
    assert got == [_python_canonical(json.loads(r)) for r in records]
    assert got[0] == got[1]


def test_fingerprint_is_md5_prefix_and_ignores_key_order(spark):
    a = '{"x": 1, "y": {"b": 2, "a": [1, 2]}}'
    b = '{"y": {"a": [1, 2], "b": 2}, "x": 1}'
    c = '{"y": {"a": [1, 2], "b": 3}, "x": 1}'
    df = spark.createDataFrame([(a,), (b,), (c,)], "r string")
    fps = [row.f for row in df.select(fn.cdc_fingerprint(fn.canonical_json("r")).alias("f")).collect()]
    expected = int(hashlib.md5(_python_canonical(json.loads(a)).encode("utf-8")).hexdigest()[:15], 16)
    assert fps[0] == fps[1] == expected
    assert fps[2] != fps[0]
    assert all(0 <= f < 2**60 for f in fps)


def test_canonical_key_order_is_by_code_point_beyond_the_bmp(spark):
    # A private-use character (U+E000) sorts before a supplementary-plane one (U+10000).
    records = ['{"\\ud800\\udc00": 1, "\\ue000": 2}', '{"b": {"\\ud800\\udc00": 1, "\\ue000": [1.0]}, "a": null}']
    df = spark.createDataFrame([(r,) for r in records], "r string")
    got = [row.c for row in df.select(fn.canonical_json("r").alias("c")).collect()]
    assert got == [_python_canonical(json.loads(r)) for r in records]
    assert got[0] == '{"":2,"\U00010000":1}'


def test_canonical_numbers_do_not_depend_on_how_they_are_written(spark):
    records = [
        '{"p": 1e-05, "q": [2.5E+20, 1e2], "r": 123456789012345678901234567890123456789012}',
        '{"p": 0.00001, "q": [250000000000000000000, 100.0], "r": 123456789012345678901234567890123456789012}',
        '{"a": 0.1234567890123456789, "b": -0.0, "c": [100.50, 1E400]}',
        '{"id": "a1e5", "s": "x:1e5, 2.0", "n": 0.0006}',
    ]
    df = spark.createDataFrame([(r,) for r in records], "r string")
    got = [row.c for row in df.select(fn.canonical_json("r").alias("c")).collect()]
    assert got[0] == got[1]
    assert got[0] == '{"p":0.00001,"q":[250000000000000000000,100],"r":123456789012345678901234567890123456789012}'
    assert got[2] == '{"a":0.12345678901234568,"b":0,"c":[100.5,1E400]}'
    assert got[3] == '{"id":"a1e5","n":0.0006,"s":"x:1e5, 2.0"}'
