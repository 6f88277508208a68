"""Approximate jobs stay within their stated error of exact answers computed by brute force."""

from __future__ import annotations

import bisect
import math

import duckdb
import pytest

from nestload import entrypoints
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_properties_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = dict(
        ((f, d), n)
        for f, d, n in duckdb.connect().execute(
            f"SELECT feed, batch_date, count(DISTINCT property_id) FROM read_parquet('{folder}/listings.parquet') GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.feed, r.batch_date): r.approx_properties for r in entrypoints.approx_distinct_properties(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    rows = duckdb.connect().execute(
        f"""SELECT feed, lower(regexp_replace(address.city, '^\\s+|\\s+$', '', 'g')) AS city_key, list(price ORDER BY price)
            FROM read_parquet('{folder}/listings.parquet')
            WHERE price IS NOT NULL AND address.city IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    exact = {(f, c): prices for f, c, prices in rows}
    got = {(r.feed, r.city_key): r for r in entrypoints.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, prices in exact.items():
        n = len(prices)
        row = got[key]
        assert row.n_prices == n
        tolerance = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.median_price), (0.9, row.p90_price)):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(prices, value) + 1, bisect.bisect_right(prices, value)
            assert lo <= hi, (key, value)  # the estimate is one of the group's prices
            assert lo - tolerance <= target <= hi + tolerance, (key, q, value, target, lo, hi)
