"""Market reports: status timelines, time to sale, office changes, comparable sales and a price index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUS_ORDER = ["listed", "reduced", "pending", "sold"]
EARTH_RADIUS_KM = 6371.0088


def _trimmed(text: str) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def property_status_timeline(listings: DataFrame) -> DataFrame:
    """Each property's status changes, with the days since the change before.

    A day's status is the furthest one any of its rows shows, so repeated rows and
    their order do not matter.  Windows run over one row per property and day.
    """
    prop_status = F.lower(_trimmed("prop_status"))
    step = (
        F.when((F.col("feed") == "list-sold") | (prop_status == "sold"), 3)
        .when(prop_status == "pending", 2)
        .when(F.length(_trimmed("price_reduced_date")) > 0, 1)
        .otherwise(0)
    )
    daily = listings.where("property_id IS NOT NULL").groupBy("property_id", "batch_date").agg(F.max(step).alias("step"))
    by_day = Window.partitionBy("property_id").orderBy("batch_date")
    name = F.array(*[F.lit(s) for s in STATUS_ORDER])
    changes = daily.withColumn("before", F.lag("step").over(by_day)).where("before IS NULL OR before != step")
    return changes.select(
        "property_id", "batch_date",
        F.get(name, F.col("step")).alias("status"),
        F.get(name, F.col("before")).alias("previous_status"),
        F.datediff("batch_date", F.lag("batch_date").over(by_day)).alias("days_since_change"),
    )


def market_velocity_report(listings: DataFrame) -> DataFrame:
    """Per city: properties offered for sale, how many of them were sold later, and the median days it took."""
    offered_on = F.min(F.when(F.col("feed") == "list-for-sale", F.col("batch_date")))
    sold_dates = F.collect_set(F.when(F.col("feed") == "list-sold", F.col("batch_date")))
    per_property = (
        listings.where("property_id IS NOT NULL AND address.city IS NOT NULL AND address.state_code IS NOT NULL")
        .groupBy(
            F.lower(_trimmed("address.city")).alias("city"),
            F.lower(_trimmed("address.state_code")).alias("state_code"),
            "property_id",
        )
        .agg(offered_on.alias("offered"), sold_dates.alias("sold_dates"))
        .where("offered IS NOT NULL")
    )
    sold_on = F.array_min(F.filter("sold_dates", lambda day: day > F.col("offered")))
    days = F.datediff(sold_on, F.col("offered"))
    return per_property.select("city", "state_code", days.alias("days")).groupBy("city", "state_code").agg(
        F.count(F.lit(1)).alias("n_offered"),
        F.count("days").alias("n_sold"),
        (F.count("days") / F.count(F.lit(1))).alias("sold_share"),
        F.percentile("days", F.lit(0.5)).alias("median_days"),
    )


def office_agent_changes(contacts: DataFrame) -> DataFrame:
    """Agents at an office where they were not on the latest earlier date they were seen.

    All offices of a date are compared as a set, so an agent working for several
    offices changes only where one is new.
    """
    daily = (
        contacts.where("office.id IS NOT NULL")
        .select(F.explode("agents.id").alias("agent_id"), "batch_date", F.col("office.id").alias("office_id"))
        .where("agent_id IS NOT NULL")
        .groupBy("agent_id", "batch_date")
        .agg(F.array_sort(F.collect_set("office_id")).alias("offices"))
    )
    by_day = Window.partitionBy("agent_id").orderBy("batch_date")
    compared = daily.select(
        "agent_id", "batch_date", "offices",
        F.lag("batch_date").over(by_day).alias("previous_date"),
        F.lag("offices").over(by_day).alias("previous_offices"),
    ).where("previous_date IS NOT NULL")
    return compared.select(
        "agent_id", "batch_date", F.explode(F.array_except("offices", "previous_offices")).alias("office_id"),
        "previous_date", "previous_offices",
    )


# --- comparable sales -------------------------------------------------------------------------


def _latest_per_feed(listings: DataFrame) -> DataFrame:
    """One usable row per property and feed: the newest, then the smallest values."""
    lat, lon = F.col("address.lat").cast("double"), F.col("address.lon").cast("double")
    finite = [F.abs(c) < F.lit(float("inf")) for c in (lat, lon)]
    arrived = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', arrived_at)")
    newest = F.struct(
        (-F.datediff("batch_date", F.lit("1970-01-01").cast("date"))).alias("day"), (-arrived).alias("arrived"),
        "price", "beds", "prop_type", lat.alias("lat"), lon.alias("lon"),
    )
    return (
        listings.where("property_id IS NOT NULL AND price IS NOT NULL AND beds IS NOT NULL AND prop_type IS NOT NULL")
        .where(finite[0] & finite[1])
        .groupBy("property_id", "feed")
        .agg(F.min(newest).alias("row"))
        .select("property_id", "feed", "row.price", "row.beds", "row.prop_type", "row.lat", "row.lon")
    )


def _with_position(points: DataFrame) -> DataFrame:
    """Add x, y, z in kilometres from the centre of the earth.

    Cells of this space have no seam at the 180th meridian and do not shrink
    towards the poles, and a straight line is never longer than the way on the ground.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    })


def _cell(level: Column, side: Column) -> Column:
    return F.struct(level.alias("level"), *[F.floor(F.col(c) / side).alias(c) for c in "xyz"])


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Haversine distance on a sphere."""
    half_lat, half_lon = F.radians(F.col(lat2) - F.col(lat1)) / 2, F.radians(F.col(lon2) - F.col(lon1)) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def comparable_sales(listings: DataFrame, nearest: int = 5, max_km: float = 5.0, levels: int = 10) -> DataFrame:
    """The nearest comparable sold properties of every property on offer.

    Sold properties are placed in nested grids whose cells halve from level to
    level.  A property on offer is looked up at the finest level whose own cell
    already holds enough comparables: none of its nearest can be farther than that
    cell's diagonal, which two cells of the next coarser level cover.  So crowded
    areas are searched in small cells and sparse ones up to ``max_km``.

    Properties at one point (the flats of a building) are equally far from
    everything: of those alike only the first ``nearest`` ids can be returned, and
    alike properties on offer share one search.
    """
    alike = ["lat", "lon", "prop_type", "beds"]
    rows = _latest_per_feed(listings)
    ever_sold = listings.where("feed = 'list-sold'").select("property_id").distinct()
    subjects = rows.where("feed = 'list-for-sale'").join(ever_sold, "property_id", "left_anti")
    in_id_order = Window.partitionBy(*alike).orderBy("property_id")
    sold = (
        rows.where("feed = 'list-sold'")
        .withColumn("place", F.row_number().over(in_id_order)).where(F.col("place") <= nearest)
        .select(F.col("property_id").alias("comp_id"), F.col("price").alias("comp_price"), *alike)
    )

    widest = max_km * (1 + 1e-9)
    each_level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    side = F.lit(widest) / F.pow(F.lit(2.0), F.col("level"))
    gridded = _with_position(sold).select("*", each_level).withColumn("cell", _cell(F.col("level"), side))
    enough = (
        gridded.groupBy("prop_type", "beds", "cell").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= nearest).drop("n")
    )

    points = _with_position(subjects.select(*alike).distinct())
    own_cells = points.select("*", each_level).withColumn("cell", _cell(F.col("level"), side))
    finest = own_cells.join(enough.withColumn("full", F.col("cell.level")), ["prop_type", "beds", "cell"], "left").groupBy(
        *alike, "x", "y", "z").agg(F.max("full").alias("full"))
    # The diagonal of a full cell bounds the search; the widest cells bound it by the distance allowed.
    searched = finest.withColumn("level", F.greatest(F.coalesce(F.col("full"), F.lit(0)) - 1, F.lit(0))).withColumn(
        "reach", F.least(F.lit(widest), F.coalesce(
            F.lit(widest * 3**0.5 * (1 + 1e-9)) / F.pow(F.lit(2.0), F.col("full")), F.lit(widest))))
    for axis in "xyz":
        low, high = [F.floor((F.col(axis) + sign * F.col("reach")) / side) for sign in (-1, 1)]
        searched = searched.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high)))
    cell = F.struct("level", *[F.col(f"cell_{axis}").alias(axis) for axis in "xyz"])
    searched = searched.select(*[F.col(c).alias(f"s_{c}") for c in alike], cell.alias("cell"))

    candidates = gridded.select("comp_id", "comp_price", *alike, "cell")
    near = (
        searched.join(candidates, (searched["cell"] == candidates["cell"]) & (F.col("s_prop_type") == F.col("prop_type"))
                      & (F.abs(F.col("s_beds") - F.col("beds")) <= 1))
        .withColumn("distance_km", great_circle_km("s_lat", "s_lon", "lat", "lon"))
        .where(F.col("distance_km") <= max_km)
    )
    point = [f"s_{c}" for c in alike]
    ranked = near.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*point).orderBy("distance_km", "comp_id"))
    ).where(F.col("rank") <= nearest)
    offered = subjects.select("property_id", *[F.col(c).alias(f"s_{c}") for c in alike])
    return offered.join(ranked, point).select("property_id", "rank", "comp_id", "distance_km", "comp_price")


# --- repeat sales -----------------------------------------------------------------------------


def solve_year_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares price index from sums per pair of years (``earlier``, ``later``, ``n``, ``log_ratio``).

    Years that no chain of pairs links to the earliest year have no level (NaN).
    """
    years = sorted(set(pairs["earlier"]) | set(pairs["later"]))
    place = {year: i for i, year in enumerate(years)}
    links = np.zeros((len(years), len(years)))
    gains = np.zeros(len(years))
    for p in pairs.itertuples():
        a, b = place[p.earlier], place[p.later]
        links[a, b] += p.n
        links[b, a] += p.n
        gains[a] -= p.log_ratio
        gains[b] += p.log_ratio
    linked, frontier = {0}, [0]
    while frontier:
        reached = set(np.flatnonzero(links[frontier.pop()]).tolist()) - linked
        linked |= reached
        frontier.extend(reached)
    free = sorted(linked - {0})
    normal = np.diag(links.sum(axis=1)) - links
    index = np.full(len(years), np.nan)
    index[0] = 100.0
    index[free] = 100.0 * np.exp(np.linalg.solve(normal[np.ix_(free, free)], gains[free]))
    return pd.DataFrame({"year": years, "n_pairs": links.sum(axis=1).astype("int64"), "price_index": index})


def repeat_sales_index(listings: DataFrame) -> DataFrame:
    """Yearly price index from consecutive sales of the same property.

    Spark reduces all pairs of sales to one row per pair of calendar years; the
    equations solved from those sums have one unknown per year, whatever the data's size.
    """
    sale = F.from_json("entry", "date string, price double")
    valid_date = F.when(F.col("sale.date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.expr("try_cast(sale.date AS date)"))
    sales = (
        listings.where("property_id IS NOT NULL")
        .select("property_id", F.explode("sold_history").alias("entry"))
        .select("property_id", sale.alias("sale"))
        .select("property_id", valid_date.alias("day"), F.col("sale.price").alias("price"))
        .where((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("day").isNotNull())
        .groupBy("property_id", "day").agg(F.max("price").alias("price"))
    )
    by_day = Window.partitionBy("property_id").orderBy("day")
    sums = (
        sales.select(
            F.year(F.lag("day").over(by_day)).alias("earlier"), F.year("day").alias("later"),
            F.log(F.col("price") / F.lag("price").over(by_day)).alias("log_ratio"),
        )
        .where("earlier < later")
        .groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("log_ratio").alias("log_ratio"))
    )
    solved = sums.withColumn("market", F.lit(0)).groupBy("market").applyInPandas(
        solve_year_levels, "year int, n_pairs bigint, price_index double")
    return solved.withColumn("price_index", F.nanvl("price_index", F.lit(None).cast("double")))
