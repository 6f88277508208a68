"""Market reports against direct computations over small rows built here."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest

from nestload.plans import market
from tests.listing_rows import listing, listings_frame


def _km(a, b):
    """Distance from the angle between two unit vectors, a way of its own to the same length."""
    def unit(p):
        lat, lon = map(math.radians, p)
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])
    u, v = unit(a), unit(b)
    return market.EARTH_RADIUS_KM * math.atan2(np.linalg.norm(np.cross(u, v)), float(u @ v))


def _nearest(rows):
    sold = [r for r in rows if r["feed"] == "list-sold"]
    out = {}
    for s in rows:
        if s["feed"] != "list-for-sale":
            continue
        found = []
        for c in sold:
            km = _km((s["address"]["lat"], s["address"]["lon"]), (c["address"]["lat"], c["address"]["lon"]))
            if c["prop_type"] == s["prop_type"] and abs(c["beds"] - s["beds"]) <= 1 and km <= 5:
                found.append((round(km, 6), c["property_id"]))
        for rank, (km, comp) in enumerate(sorted(found)[:5], 1):
            out[s["property_id"], rank] = (comp, km)
    return out


@pytest.mark.parametrize("centre", [(40.0, -75.0), (10.0, 179.999), (89.9, 20.0), (-33.9, 0.0)])
def test_comparable_sales_equal_brute_force(spark, centre):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        # Most lie in a crowded block of about 100 m, some exactly at its centre, the rest within about 10 km.
        spread = rng.choice([0.0, 0.001, 0.001, 0.1])
        lat = centre[0] + rng.uniform(-spread, spread)
        lon = centre[1] + rng.uniform(-spread, spread)
        rows.append(listing(
            property_id=f"{i:04d}", feed=rng.choice(["list-sold", "list-for-sale"]), price=1000 + i,
            beds=rng.choice([1, 2, 2, 4]), prop_type=rng.choice(["condo", "house"]),
            address={"lat": lat, "lon": lon if lon <= 180 else lon - 360},
        ))
    frame = listings_frame(spark, rows + rows[:50])
    got = {(r.property_id, r.rank): (r.comp_id, round(r.distance_km, 6)) for r in market.comparable_sales(frame).collect()}
    assert got == _nearest(rows) and len(got) > 300


def test_comparable_sales_search_has_no_cross_join(spark):
    plan = market.comparable_sales(listings_frame(spark, [listing()]))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _sales(property_id, *sales):
    return listing(property_id=property_id, sold_history=[json.dumps({"date": d, "price": p}) for d, p in sales])


def test_price_index_equals_a_direct_solution(spark):
    rng = random.Random(3)
    histories = {
        f"p{i}": sorted((f"{rng.randint(1995, 2005)}-0{rng.randint(1, 9)}-1{i % 9}", rng.randint(90, 900) * 1000)
                        for _ in range(rng.randint(1, 5)))
        for i in range(60)
    }
    pairs = []
    for history in histories.values():
        best = {}
        for day, price in history:
            best[day] = max(price, best.get(day, 0))
        days = sorted(best)
        pairs += [(int(a[:4]), int(b[:4]), math.log(best[b] / best[a])) for a, b in zip(days, days[1:]) if a[:4] != b[:4]]
    years = sorted({y for p in pairs for y in p[:2]})
    design = np.zeros((len(pairs), len(years)))
    for i, (a, b, _) in enumerate(pairs):
        design[i, years.index(a)], design[i, years.index(b)] = -1, 1
    levels = np.linalg.lstsq(design[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]
    rows = [_sales(p, *history) for p, history in histories.items()]
    got = {r.year: (r.n_pairs, r.price_index) for r in market.repeat_sales_index(listings_frame(spark, rows + rows[:9])).collect()}
    assert sorted(got) == years
    for year, level in zip(years, [0.0, *levels]):
        assert got[year][0] == sum(year in p[:2] for p in pairs)
        assert got[year][1] == pytest.approx(100 * math.exp(level))


def test_price_index_of_unlinked_years_is_null_and_bad_entries_are_ignored(spark):
    rows = [
        _sales("a", ("2000-01-01", 100), ("2001-01-01", 110), ("2001-13-01", 5), ("2002-01-01", 0), ("soon", 7)),
        _sales("b", ("2010-01-01", 100), ("2010-06-01", 150), ("2011-01-01", 300)),
        _sales(None, ("2000-01-01", 1), ("2001-01-01", 900)),
        listing(property_id="c", sold_history=["not json", None, "{}"]),
        listing(property_id="d", sold_history=None),
    ]
    got = {r.year: (r.n_pairs, r.price_index) for r in market.repeat_sales_index(listings_frame(spark, rows)).collect()}
    assert got == {2000: (1, 100.0), 2001: (1, pytest.approx(110.0)), 2010: (1, None), 2011: (1, None)}
    assert market.repeat_sales_index(listings_frame(spark, rows).where("false")).collect() == []


def test_returns_to_a_former_office_are_changes(spark):
    def seen(day, office, *agents):
        return listing(batch_date=day, office={"id": office}, agents=[{"id": a} for a in agents])

    rows = [
        seen("2022-04-01", "o1", "a", "b"), seen("2022-04-01", "o2", "a"),
        seen("2022-04-03", "o1", "a", None), seen("2022-04-03", None, "b"),
        seen("2022-04-05", "o2", "a", "b"), seen("2022-04-05", "o1", "a"),
    ]
    got = {tuple(map(str, r)) for r in market.office_agent_changes(listings_frame(spark, rows + rows)).collect()}
    assert got == {
        ("a", "2022-04-05", "o2", "2022-04-03", "['o1']"),
        ("b", "2022-04-05", "o2", "2022-04-01", "['o1']"),
    }
