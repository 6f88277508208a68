"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["feed_config", "run_log", "fetch_requests", "fetch_responses", "listings", "listing_contacts"]


def normalise(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, duck: list[tuple], name: str) -> None:
    left = Counter(normalise(tuple(r)) for r in spark_rows)
    right = Counter(normalise(tuple(r)) for r in duck)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(
            f"{name}: spark {sum(left.values())} rows, duckdb {sum(right.values())} rows\n"
            f"  only in spark: {only_left}\n  only in duckdb: {only_right}"
        )
