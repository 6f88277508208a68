"""Reports over listings and the scheduler history.

Each report is a declarative aggregate.  Groups that could be large (a hot
office, a prolific agent) are reduced with combinable aggregates, so partial
aggregation shrinks them on the map side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestload.functions import parse_timestamp_utc
from nestload.plans.listing_model import address_id


def _micros(ts_col: str):
    """Microseconds since the epoch of a timestamp_ntz, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts_col})")


def run_cutoffs(run_log: DataFrame) -> DataFrame:
    """Each run's cutoff: the latest start of an earlier successful run of the same endpoint.

    Columns: run_id, endpoint, logical_date, state, cutoff (null when there is none).
    """
    ordered = run_log.withColumn("_start_us", _micros("started_at"))
    w = Window.partitionBy("endpoint").orderBy("_start_us").rangeBetween(Window.unboundedPreceding, -1)
    cutoff = F.max(F.when(F.col("state") == "success", F.col("started_at"))).over(w)
    return ordered.select("run_id", "endpoint", "logical_date", "state", cutoff.alias("cutoff"))


def batch_cutoffs(batches: DataFrame, run_log: DataFrame, feed_col: str = "feed", date_col: str = "batch_date") -> DataFrame:
    """Cutoff of each (feed, batch date): start of the latest successful run of that
    endpoint whose logical date is before the batch date; null when absent.

    ``batches`` must already be distinct (feed, batch_date) pairs; the join is an
    equi-join on the endpoint with a range condition on the date.
    """
    runs = run_log.where(F.col("state") == "success").select(
        F.col("endpoint").alias("_endpoint"), F.col("logical_date").alias("_logical_date"), "started_at"
    )
    cond = (F.col(feed_col) == F.col("_endpoint")) & (F.col("_logical_date") < F.col(date_col))
    return (
        batches.join(runs, cond, "left")
        .groupBy(feed_col, date_col)
        .agg(F.max("started_at").alias("cutoff"))
    )


def listings_after_cutoff(listings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per feed and batch date: rows, kept (after the cutoff), at_cutoff, unparsed, cutoff."""
    ts = parse_timestamp_utc("last_update")
    by_ts = listings.groupBy("feed", "batch_date", ts.alias("ts")).agg(F.count(F.lit(1)).alias("n"))
    cutoffs = batch_cutoffs(by_ts.select("feed", "batch_date").distinct(), run_log)
    joined = by_ts.join(cutoffs, ["feed", "batch_date"])
    kept = F.when(F.col("cutoff").isNull(), F.col("ts").isNotNull()).otherwise(F.col("ts") > F.col("cutoff"))
    return joined.groupBy("feed", "batch_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("ts") == F.col("cutoff"), F.col("n")).otherwise(0)).alias("at_cutoff"),
        F.sum(F.when(F.col("ts").isNull(), F.col("n")).otherwise(0)).alias("unparsed"),
        F.max("cutoff").alias("cutoff"),
    )


def property_change_capture(listings: DataFrame) -> DataFrame:
    """Classify each property's daily snapshot as 'new', 'changed' or 'unchanged'.

    The snapshot state is the set of distinct (price, prop_status) pairs of the
    day across feeds.  After aggregation each property has one row per date, so
    the window over a property is small even for a hot property.
    """
    daily = (
        listings.where(F.col("property_id").isNotNull())
        .groupBy("property_id", "batch_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set(F.struct("price", "prop_status"))).alias("state"),
        )
    )
    prev = F.lag("state").over(Window.partitionBy("property_id").orderBy("batch_date"))
    change = (
        F.when(prev.isNull(), F.lit("new"))
        .when(prev.eqNullSafe(F.col("state")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return daily.select("property_id", "batch_date", "n_rows", change.alias("change"))


def property_price_history(listings: DataFrame) -> DataFrame:
    """Each property's distinct prices with the first and last batch date seen."""
    return (
        listings.where(F.col("property_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("property_id", "price")
        .agg(
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def listing_status_transitions(listings: DataFrame, feeds: list[str]) -> DataFrame:
    """Properties seen in one feed and later in another, per ordered pair of feeds.

    ``feeds`` is the configured feed list.  Each property is reduced to the
    first and last date in every feed (one pivoted row), then every ordered
    pair is a conditional count: no self-join and no pairs per property.
    """
    per_property = (
        listings.where(F.col("property_id").isNotNull() & F.col("feed").isin(feeds))
        .groupBy("property_id")
        .pivot("feed", feeds)
        .agg(F.min("batch_date").alias("first"), F.max("batch_date").alias("last"))
    )
    pairs = [(a, b) for a in feeds for b in feeds if a != b]
    counts = per_property.agg(
        *[
            F.count(F.when(F.col(f"`{a}_first`") < F.col(f"`{b}_last`"), F.lit(1))).alias(f"p{i}")
            for i, (a, b) in enumerate(pairs)
        ]
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("from_feed"), F.lit(b).alias("to_feed"), F.col(f"p{i}").alias("n_properties"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("t")
    ).select("t.*")
    return stacked.where(F.col("n_properties") > 0)


def price_reductions(listings: DataFrame) -> DataFrame:
    """Properties whose price fell below the highest price of their earliest dated day."""
    priced = listings.where(F.col("property_id").isNotNull() & F.col("price").isNotNull())
    agg = priced.groupBy("property_id").agg(
        F.min(F.struct(F.col("batch_date"), (-F.col("price")).alias("neg_price"))).alias("first"),
        F.min("price").alias("min_price"),
    )
    first_price = -F.col("first.neg_price")
    return (
        agg.select("property_id", first_price.alias("first_price"), "min_price")
        .where(F.col("min_price") < F.col("first_price"))
        .withColumn(
            "reduction_pct",
            F.try_divide(100.0 * (F.col("first_price") - F.col("min_price")), F.col("first_price").cast("double")),
        )
    )


def dropped_listings_no_agents(listings: DataFrame) -> DataFrame:
    """Listings that no staging table receives because they carry no agent."""
    reason = F.when(F.col("agents").isNull(), F.lit("null")).when(F.size("agents") == 0, F.lit("empty"))
    return listings.select("property_id", "feed", "batch_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def batch_load_summary(listings: DataFrame) -> DataFrame:
    """Per feed and batch date: rows, distinct properties, rows without agents, properties rows."""
    n_agents = F.when(F.col("agents").isNull(), F.lit(0)).otherwise(F.size("agents"))
    return listings.groupBy("feed", "batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("property_id").alias("properties"),
        F.sum(F.when(n_agents == 0, 1).otherwise(0)).cast("bigint").alias("no_agent_rows"),
        F.sum(n_agents).cast("bigint").alias("property_rows"),
    )


def cross_feed_duplicates(listings: DataFrame) -> DataFrame:
    """Properties delivered in more than one feed on the same batch date."""
    return (
        listings.where(F.col("property_id").isNotNull())
        .groupBy("property_id", "batch_date")
        .agg(F.array_sort(F.collect_set("feed")).alias("feeds"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("feeds") >= 2)
    )


def normalise_name(name) -> F.Column:
    """Trim, collapse inner white space to one space, lower-case."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def agent_name_conflicts(listings: DataFrame) -> DataFrame:
    """Agent ids that appear under more than one exact name.

    Names are made distinct per agent first (a partial aggregate), so the
    per-agent lists hold distinct names only.
    """
    names = (
        listings.select(F.explode("agents").alias("a"))
        .select(F.col("a.id").alias("agent_id"), F.col("a.name").alias("name"))
        .where(F.col("agent_id").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    return (
        names.groupBy("agent_id")
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.count(F.lit(1)).cast("int").alias("n_names"),
            F.count_distinct(normalise_name(F.col("name"))).cast("int").alias("n_normalised"),
        )
        .where(F.col("n_names") >= 2)
    )


def address_id_collisions(listings: DataFrame) -> DataFrame:
    """Address keys shared by addresses that differ in line, unit, city, county, state code or postal code."""
    variants = (
        listings.where(F.col("address").isNotNull())
        .select(
            address_id().alias("address_id"),
            F.struct("address.line", "address.unit", "address.city", "address.county",
                     "address.state_code", "address.postal_code").alias("variant"),
        )
        .distinct()
    )
    return variants.groupBy("address_id").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") >= 2)


def late_arrival_report(listings: DataFrame) -> DataFrame:
    """Per feed and batch date: rows, rows landing more than a day late, and the worst delay."""
    days_late = F.datediff(F.to_date("arrived_at"), F.col("batch_date"))
    return listings.groupBy("feed", "batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(days_late > 1, F.lit(1))).alias("late_rows"),
        F.max(days_late).cast("int").alias("max_days_late"),
    )


def office_listing_counts(listings: DataFrame) -> DataFrame:
    """Rows, distinct properties and distinct agents per office, with each office's share of rows.

    Distinct counts are planned as two-level aggregates keyed by (office, value)
    first, which spreads a hot office over many tasks.  The total is a scalar
    subquery rather than a single-partition window.
    """
    office = F.col("office.id").alias("office_id")
    rows = listings.groupBy(office).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("property_id").alias("n_properties")
    )
    agents = (
        listings.select(office, F.explode("agents.id").alias("agent_id"))
        .groupBy("office_id")
        .agg(F.count_distinct("agent_id").alias("n_agents"))
    )
    total = listings.agg(F.count(F.lit(1))).scalar()
    joined = rows.join(agents, rows["office_id"].eqNullSafe(agents["office_id"]), "left").select(
        rows["office_id"], "n_rows", "n_properties", F.coalesce(agents["n_agents"], F.lit(0)).alias("n_agents")
    )
    return joined.withColumn("row_share", F.col("n_rows") / total)


def neighborhood_listing_counts(listings: DataFrame) -> DataFrame:
    """Listing rows and distinct properties per neighborhood id (a row counts once per id)."""
    ids = F.array_distinct(F.filter(F.col("address.neighborhoods.id"), lambda x: x.isNotNull()))
    return (
        listings.select("property_id", F.explode(ids).alias("neighborhood_id"))
        .groupBy("neighborhood_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("property_id").alias("n_properties"))
    )


def approx_distinct_properties(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct properties per feed and batch date."""
    return listings.groupBy("feed", "batch_date").agg(
        F.approx_count_distinct("property_id", rsd).cast("double").alias("approx_properties")
    )


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile price per feed and normalised city, from mergeable sketches."""
    city_key = F.lower(F.regexp_replace(F.col("address.city"), r"^\s+|\s+$", ""))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        listings.select("feed", city_key.alias("city_key"), "price")
        .where(F.col("price").isNotNull() & F.col("city_key").isNotNull())
        .groupBy("feed", "city_key")
        .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
        .select(
            "feed", "city_key", "n_prices",
            F.col("q")[0].cast("double").alias("median_price"),
            F.col("q")[1].cast("double").alias("p90_price"),
        )
    )


def orphan_foreign_keys(base: DataFrame) -> DataFrame:
    """Null and dangling references from properties staging rows to their parent tables.

    One row per link: fk_column, null_refs, missing_refs, distinct_missing.
    References are counted per value before joining the distinct parent keys,
    so the join sees one row per value; adaptive execution broadcasts a side
    only when its measured size is small.
    """
    from nestload.plans import listing_model as model

    props = model.stage_properties(base)
    links = [
        ("address_id", model.stage_addresses(base).select("address_id")),
        ("agent_id", model.stage_agents(base).select("agent_id")),
        ("mls_id", model.stage_mls(base).select("mls_id")),
        ("office_id", model.stage_offices(base).select("office_id")),
    ]
    parts = []
    for fk, parent in links:
        keys = parent.where(F.col(fk).isNotNull()).distinct().withColumn("_found", F.lit(True))
        # Count references per value first: a hot value (a large office) becomes one
        # row before the join, so no join task receives a large share of the rows.
        refs = props.groupBy(F.col(fk).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        matched = refs.join(keys, F.col("ref") == keys[fk], "left")
        dangling = F.col("ref").isNotNull() & F.col("_found").isNull()
        parts.append(
            matched.agg(
                F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
                F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).alias("missing_refs"),
                F.count(F.when(dangling, F.lit(1))).alias("distinct_missing"),
            ).select(
                F.lit(fk).alias("fk_column"),
                F.col("null_refs").cast("bigint"), F.col("missing_refs").cast("bigint"), "distinct_missing",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
