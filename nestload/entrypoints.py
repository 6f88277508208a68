"""Named jobs: each takes a SparkSession and the folder holding the input tables.

Every function reads the whole input tables (``<tables_dir>/<name>.parquet``),
runs one job of the library over them and returns its result as a DataFrame.
Jobs that write (zones, staging tables, stream checkpoints) write below the
shared folder named by ``spark.checkpoint.dir``, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestload import functions as fn
from nestload.load_listings import load_in_new_process
from nestload.operators import dedupe as dd
from nestload.operators import merge as mg
from nestload.operators import nested, tables
from nestload.plans import daily, ingest, market, preprocess, reports, staging
from nestload.plans import listing_model as model
from nestload.settings import new_run_dir
from nestload.sources import api
from nestload.sources.documents import parse_documents, typed_derivation, unwrap_records
from nestload.sources.raw_zone import land_payloads, scan_batch, scan_zone
from nestload.sources.responses import accepted_with_batch, attempt_outcomes
from nestload.sources.tables import read_table

SPLIT_DATE = dt.date(2022, 4, 15)
LISTING_FEEDS = ["list-sold", "list-for-rent", "list-for-sale"]


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def _feeds(spark: SparkSession, tables_dir: str) -> list[str]:
    """Configured endpoints, in configuration order (a handful of rows)."""
    return [r.endpoint for r in read_table(spark, tables_dir, "feed_config").select("endpoint").collect()]


# --- nested reshaping over listings -----------------------------------------------------------


def struct_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address fields promoted to top-level columns, one row per listing."""
    return nested.struct_expand(_listings(spark, tables_dir), "address", keep=["property_id", "batch_date"])


def nested_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested struct paths selected under flat names; null parents give null leaves."""
    return nested.nested_project(
        _listings(spark, tables_dir),
        {
            "property_id": "property_id",
            "office_id": "office.id",
            "office_photo_href": "office.photo.href",
            "mls_id": "mls.id",
            "raw_status": "raw.status",
            "building_size": "building_size.size",
            "building_units": "building_size.units",
            "virtual_tour_href": "virtual_tour.href",
            "presentation_status": "client_display_flags.presentation_status",
        },
    )


def explode_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per office phone, carrying the listing's property id, batch date and office id."""
    rows = nested.explode_child(
        _listings(spark, tables_dir),
        "office.phones",
        {"property_id": "property_id", "batch_date": "batch_date", "office_id": "office.id"},
        element="p",
    )
    return rows.select("property_id", "batch_date", "office_id", "p.number", "p.primary", "p.type")


def struct_add_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rebuilt with its key as the first field; a null address becomes a struct of nulls."""
    rebuilt = nested.struct_add_field(_listings(spark, tables_dir), "address", "id", model.address_id())
    return rebuilt.select(
        "property_id",
        F.col("address.id").alias("address_id"),
        F.col("address.city").alias("city"),
        F.col("address.unit").alias("unit"),
        F.col("address").isNull().alias("address_null"),
    )


def drop_null_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings lacking property id, price or list date removed."""
    cols = _listings(spark, tables_dir).select("property_id", "feed", "batch_date", "price", "beds", "list_date")
    return nested.drop_null_any(cols, ["property_id", "price", "list_date"])


def drop_null_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office projections with every value null removed; an empty phone list is a value."""
    offices = _listings(spark, tables_dir).select(
        "office.advertiser_id", "office.email", F.col("office.href").alias("website"),
        F.col("office.id").alias("office_id"), "office.name", "office.phones",
        F.col("office.photo.href").alias("photo_href"),
    )
    kept = nested.drop_null_all(offices)
    return kept.select(
        "advertiser_id", "email", "website", "office_id", "name", "photo_href",
        F.when(F.col("phones").isNotNull(), F.size("phones")).alias("phone_count"),
    )


def nonempty_array_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos that carry at least one tag, with their tag count."""
    photos = nested.explode_child(_listings(spark, tables_dir), "photos", ["property_id"], element="ph")
    return nested.nonempty_array_filter(photos, "ph.tags").select(
        "property_id", "ph.href", F.size("ph.tags").alias("tag_count")
    )


def struct_to_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLS and office structs replaced by their ids in place."""
    cols = _listings(spark, tables_dir).select("property_id", "mls", "office", "price")
    return nested.struct_to_foreign_key(cols, ["mls", "office"])


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing columns bound by name to a target schema, beds narrowed to int (overflow fails)."""

    target = StructType.fromDDL("property_id string, list_date string, price bigint, beds int")
    cols = _listings(spark, tables_dir).select("price", "beds", "list_date", "property_id")
    return nested.conform_schema(cols, target)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings without the photos array, which moves to its own child table."""
    return nested.drop_columns(_listings(spark, tables_dir), ["photos"])


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row distinct over scalar, struct and array columns."""
    return dd.distinct_rows(_listings(spark, tables_dir).select("property_id", "feed", "batch_date", "price", "agents"))


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per property id: newest parsed last_update, then latest arrival, lowest price, first feed."""
    rows = _listings(spark, tables_dir).select(
        "property_id", fn.parse_timestamp_utc("last_update").alias("last_update_ts"), "arrived_at", "price", "feed"
    )
    order = [
        F.col("last_update_ts").desc_nulls_last(),
        F.col("arrived_at").desc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("feed").asc_nulls_last(),
    ]
    return dd.dedupe_by_key(rows, ["property_id"], order)


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address key of every listing."""
    return _listings(spark, tables_dir).select("property_id", "batch_date", model.address_id().alias("address_id"))


def join_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood ids of every listing joined with '|'."""
    return _listings(spark, tables_dir).select(
        "property_id", "batch_date", fn.join_ids("address.neighborhoods").alias("neighborhoods")
    )


def first_element_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photo's first tag label."""
    photos = nested.explode_child(_listings(spark, tables_dir), "photos", ["property_id"], element="ph")
    return photos.select("property_id", "ph.href", fn.first_element_field("ph.tags", "label").alias("tag"))


def parse_timestamp_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct last_update text with its parsed wall-clock timestamp."""
    texts = _listings(spark, tables_dir).select("last_update").where(F.col("last_update").isNotNull()).distinct()
    return texts.select("last_update", fn.parse_timestamp_utc("last_update").alias("ts"))


def batch_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone partition names of every planned batch: ISO date and feed folder name."""
    pairs = read_table(spark, tables_dir, "fetch_requests").select("batch_date", "endpoint").distinct()
    return pairs.select(fn.batch_date_text("batch_date").alias("batch_date_text"), fn.feed_name("endpoint").alias("feed"))


# --- the listing model ------------------------------------------------------------------------


def listing_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (listing, agent) with display flags, sizes, status and tour link promoted."""
    return model.listing_base(_listings(spark, tables_dir)).drop(model.NEWEST)


def _stage(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    base = model.listing_base(_listings(spark, tables_dir))
    return model.STAGE_BUILDERS[table](base)


def stage_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses staging rows of all listings."""
    return _stage(spark, tables_dir, "addresses")


def stage_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighborhoods staging rows of all listings."""
    return _stage(spark, tables_dir, "neighborhoods")


def stage_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices staging rows of all listings."""
    return _stage(spark, tables_dir, "offices")


def stage_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phones staging rows of all listings."""
    return _stage(spark, tables_dir, "phones")


def stage_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct agents staging rows of all listings."""
    return _stage(spark, tables_dir, "agents")


def stage_mls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct MLS staging rows of all listings."""
    return _stage(spark, tables_dir, "mls")


def stage_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tagged photos staging rows of all listings."""
    return _stage(spark, tables_dir, "photos")


def stage_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties staging rows of all listings: one per (listing, agent), foreign keys in place."""
    return _stage(spark, tables_dir, "properties")


def null_safe_key_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office (id, advertiser id) pairs seen both before and from the split date, null matching null."""
    listings = _listings(spark, tables_dir)
    pairs = listings.select(F.col("office.id").alias("office_id"), F.col("office.advertiser_id").alias("advertiser_id"), "batch_date")
    target = pairs.where(F.col("batch_date") < F.lit(SPLIT_DATE)).drop("batch_date").distinct()
    updates = pairs.where(F.col("batch_date") >= F.lit(SPLIT_DATE)).drop("batch_date").distinct()
    return mg.null_safe_key_match(target, updates, ["office_id", "advertiser_id"])


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents loaded before the split date, then upserted with agents from the split date on."""
    listings = _listings(spark, tables_dir)
    early = model.listing_base(listings.where(F.col("batch_date") < F.lit(SPLIT_DATE)))
    late = model.listing_base(listings.where(F.col("batch_date") >= F.lit(SPLIT_DATE)))

    def one_per_agent(b: DataFrame) -> DataFrame:
        rows = model.stage_agents(b, keep_newest=True)
        return dd.dedupe_by_key(rows, ["agent_id"], dd.survivor_order(rows, model.NEWEST)).drop(model.NEWEST)

    return mg.upsert(one_per_agent(early), one_per_agent(late), ["agent_id"])


# --- reports ----------------------------------------------------------------------------------


def cutoff_from_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's cutoff from the scheduler history."""
    return reports.run_cutoffs(read_table(spark, tables_dir, "run_log"))


def listings_after_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and batch date, listings after, at and without a usable date against the cutoff."""
    return reports.listings_after_cutoff(_listings(spark, tables_dir), read_table(spark, tables_dir, "run_log"))


def property_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed or unchanged daily snapshot per property."""
    return reports.property_change_capture(_listings(spark, tables_dir))


def property_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct asking prices per property with first and last batch date."""
    return reports.property_price_history(_listings(spark, tables_dir))


def listing_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties moving from one feed to another on a later date, per ordered feed pair.

    The feeds are the configured endpoints plus any other feed name present in the
    listings (a handful of distinct names), so no transition is dropped.
    """
    listings = _listings(spark, tables_dir)
    present = [r.feed for r in listings.select("feed").distinct().collect()]
    feeds = list(dict.fromkeys(_feeds(spark, tables_dir) + sorted(f for f in present if f is not None)))
    return reports.listing_status_transitions(listings, feeds)


def price_reductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties priced below their first seen price, with the size of the cut."""
    return reports.price_reductions(_listings(spark, tables_dir))


def dropped_listings_no_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that reach no staging table for lack of agents."""
    return reports.dropped_listings_no_agents(_listings(spark, tables_dir))


def batch_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and batch date: rows, properties, rows lost for lack of agents, properties rows."""
    return reports.batch_load_summary(_listings(spark, tables_dir))


def cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties delivered in several feeds on one batch date."""
    return reports.cross_feed_duplicates(_listings(spark, tables_dir))


def agent_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent ids appearing under several names."""
    return reports.agent_name_conflicts(_listings(spark, tables_dir))


def address_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address keys shared by different addresses."""
    return reports.address_id_collisions(_listings(spark, tables_dir))


def orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from properties staging rows to addresses, agents, MLS boards and offices that dangle."""
    return reports.orphan_foreign_keys(model.listing_base(_listings(spark, tables_dir)))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings landing more than a day after their batch date."""
    return reports.late_arrival_report(_listings(spark, tables_dir))


def office_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, properties and agents per office, with each office's share."""
    return reports.office_listing_counts(_listings(spark, tables_dir))


def neighborhood_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct properties per neighborhood id."""
    return reports.neighborhood_listing_counts(_listings(spark, tables_dir))


def approx_distinct_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct properties per feed and batch date."""
    return reports.approx_distinct_properties(_listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile price per feed and city."""
    return reports.approx_price_quantiles(_listings(spark, tables_dir))


def property_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of each property (listed, reduced, pending, sold) with their dates."""
    return market.property_status_timeline(_listings(spark, tables_dir))


def market_velocity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the properties offered, those sold later and the median days to sale."""
    return market.market_velocity_report(_listings(spark, tables_dir))


def office_agent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents who appear under another office than on their last date."""
    return market.office_agent_changes(read_table(spark, tables_dir, "listing_contacts"))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest comparable sold properties of every property on offer."""
    return market.comparable_sales(_listings(spark, tables_dir))


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price index from properties sold more than once."""
    return market.repeat_sales_index(_listings(spark, tables_dir))


# --- staging tables ---------------------------------------------------------------------------


def _run_namespace(run_dir: str) -> str:
    """A catalog namespace private to one run, so runs in one session never collide."""
    return "staging_" + run_dir.rsplit("-", 1)[-1]


def load_staging_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings normalised and upserted into eight fresh staging tables; row count per table."""

    root = new_run_dir(spark, "staging")
    namespace = _run_namespace(root)
    staging.load_staging(spark, _listings(spark, tables_dir), namespace, root)
    return staging.staging_row_counts(spark, namespace)


def merge_or_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLS rows loaded as batch A (before the split date), then B, then B again; the final table."""

    root = new_run_dir(spark, "mls")
    namespace = _run_namespace(root)
    listings = _listings(spark, tables_dir)
    batches = [
        listings.where(F.col("batch_date") < F.lit(SPLIT_DATE)),
        listings.where(F.col("batch_date") >= F.lit(SPLIT_DATE)),
        listings.where(F.col("batch_date") >= F.lit(SPLIT_DATE)),
    ]
    for part in batches:
        rows = model.stage_mls(model.listing_base(part), keep_newest=True)
        mg.merge_or_create(
            spark, namespace, "mls", rows, model.staging_schema("mls"), model.STAGING_KEYS["mls"],
            f"{root}/mls", dd.survivor_order(rows, model.NEWEST), namespace_location=root,
        )
    return spark.table(f"`{namespace}`.`mls`")


def table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLS staging rows written and registered as <namespace>.mls at a path; read back by name."""

    root = new_run_dir(spark, "tables")
    namespace = _run_namespace(root)
    rows = model.stage_mls(model.listing_base(_listings(spark, tables_dir)))
    tables.create_table(spark, namespace, "mls", rows, f"{root}/staging/mls", namespace_location=f"{root}/staging")
    tables.ensure_namespace(spark, namespace)  # a second request for the namespace is harmless
    return spark.table(f"`{namespace}`.`mls`")


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence and row count of the MLS table before and after it is created."""

    root = new_run_dir(spark, "tables")
    namespace = _run_namespace(root)
    path = f"{root}/staging/mls"

    def probe(label: str) -> DataFrame:
        found = tables.reopen_table(spark, namespace, "mls", path)
        if found is None:
            return spark.range(1).select(
                F.lit(label).alias("probe"), F.lit(False).alias("exists"), F.lit(None).cast("bigint").alias("row_count")
            )
        counted = found.agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(F.lit(label).alias("probe"), F.lit(True).alias("exists"), "row_count")

    # The 'before' probe is one row; it is taken now, before the table exists.
    before = probe("before")
    before_rows = before.collect()
    rows = model.stage_mls(model.listing_base(_listings(spark, tables_dir)))
    tables.create_table(spark, namespace, "mls", rows, path, namespace_location=f"{root}/staging")
    after = probe("after")
    return spark.createDataFrame(before_rows, before.schema).unionByName(after)


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """April's planned batches, each written to its own table if it has rows; what was written."""

    root = new_run_dir(spark, "batches")
    planned = [(feed, dt.date(2022, 4, day)) for feed in LISTING_FEEDS for day in range(1, 30)]
    return staging.write_batches(
        spark, _listings(spark, tables_dir), planned, ("feed", "batch_date"), _run_namespace(root), root
    )


def staging_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that daily loads make of the staging tables, with its row counts."""

    root = new_run_dir(spark, "versions")
    return staging.load_days(spark, _listings(spark, tables_dir), _run_namespace(root), root)


def resume_staging_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings before the split date loaded here, the others by a new process that finds the tables by path."""

    root = new_run_dir(spark, "resumed")
    namespace = _run_namespace(root)
    staging.load_staging(spark, _listings(spark, tables_dir).where(F.col("batch_date") < F.lit(SPLIT_DATE)), namespace, root)
    found = load_in_new_process(
        spark, f"{tables_dir.rstrip('/')}/listings.parquet", root, namespace, SPLIT_DATE.isoformat()
    )
    after = staging.stored_row_counts(spark, root)
    rows = [(t, n is not None, n or 0, after[t] or 0) for t, n in found.items()]
    return spark.createDataFrame(rows, "table_name string, found boolean, rows_before bigint, row_count bigint")


def staging_daily_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The properties table left by loading each batch date in turn, a later day replacing matched rows."""

    rows = staging.daily_property_rows(_listings(spark, tables_dir))
    within_day = [
        F.col(model.NEWEST).desc_nulls_last(),
        F.col("prop_status").asc_nulls_last(),
        F.col("last_update").asc_nulls_last(),
    ]
    keys = model.STAGING_KEYS["properties"]
    return staging.latest_rows_by_day(rows, keys, "batch_date", within_day).select(
        *keys, "prop_status", "last_update", "batch_date"
    )


# --- API payloads: fetch, raw zone, documents and records ---------------------------------------

CUTOFF_EXAMPLE = dt.datetime(2022, 4, 15, 0, 5, 0)
BATCH_EXAMPLE = (dt.date(2022, 4, 15), "list-for-sale")
# Replay waits are scaled down: the recorded API answers instantly.
REPLAY_BACKOFF_SECONDS = 0.001
REPLAY_RATE_LIMIT = 5000.0


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_requests")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_responses")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted bodies with endpoint and batch date: request_id, endpoint, batch_date, body."""

    return accepted_with_batch(_requests(spark, tables_dir), _responses(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str, **derived: bool) -> DataFrame:
    """Every record of every accepted object body, with its canonical text or fingerprint if asked for."""

    return unwrap_records(_accepted(spark, tables_dir), ["request_id", "endpoint", "batch_date"], **derived)


def _land_accepted(spark: SparkSession, tables_dir: str, purpose: str) -> str:

    root = new_run_dir(spark, purpose) + "/raw"
    land_payloads(_accepted(spark, tables_dir).where(F.col("body").isNotNull()), root)
    return root


def api_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned request run against the recorded API, up to five attempts each."""

    requests = api.with_recorded_attempts(_requests(spark, tables_dir), _responses(spark, tables_dir))
    return api.fetch(
        requests,
        api.ReplayTransport(),
        parallelism=spark.sparkContext.defaultParallelism,
        rate_limit=REPLAY_RATE_LIMIT,
        backoff_base=REPLAY_BACKOFF_SECONDS,
    )


def fetch_and_land_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every planned request, keep the outcomes, and land each 200 body in the raw zone."""

    run = new_run_dir(spark, "fetch")
    requests = api.with_recorded_attempts(_requests(spark, tables_dir), _responses(spark, tables_dir))
    return ingest.fetch_and_land(
        spark, requests, api.ReplayTransport(), run,
        parallelism=spark.sparkContext.defaultParallelism,
        rate_limit=REPLAY_RATE_LIMIT, backoff_base=REPLAY_BACKOFF_SECONDS,
    )


def raw_landing_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payloads landed in the raw zone (one gzip file each), then read back file by file.

    Landing is idempotent: a request landed again replaces its own file only.
    """

    root = _land_accepted(spark, tables_dir, "landing")
    return scan_zone(spark, root).select("batch_date", "feed", "request_id", "body")


def raw_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-zone files decompressed and parsed without a schema: kind and record count per file."""

    files = parse_documents(scan_zone(spark, _land_accepted(spark, tables_dir, "rawscan")))
    bare = F.size(F.from_json(F.col("body"), "array<string>"))
    n_records = F.when(F.col("kind") == "array", bare).when(F.col("records").isNotNull(), F.size("records"))
    return files.select("request_id", "batch_date", "feed", "kind", n_records.cast("int").alias("n_records"))


def batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day of one feed read from the raw zone, listing only that partition's folder."""

    root = _land_accepted(spark, tables_dir, "batchscan")
    day, endpoint = BATCH_EXAMPLE
    return scan_batch(spark, root, day, endpoint).select("request_id", "body")


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records under the data key of every accepted object body, with positions."""

    return _records(spark, tables_dir).select("request_id", "pos", "property_id", "record")


def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose parsed last_update is strictly after the example cutoff."""

    dated = lambda x: {"last_update_ts": fn.parse_timestamp_utc(x.getField("date"))}
    facts = unwrap_records(_accepted(spark, tables_dir), ["request_id"], derive=[dated])
    return facts.where(F.col("last_update_ts") > F.lit(CUTOFF_EXAMPLE).cast("timestamp_ntz")).select(
        "request_id", "pos", "property_id", "last_update_ts"
    )


def explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every accepted envelope; a wrongly typed field reads as null."""

    typed = unwrap_records(_accepted(spark, tables_dir), ["request_id"], derive=typed_derivation(model.listing_schema()))
    return typed.select("request_id", "pos", "typed.property_id", "typed.price")


def typed_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read against the declared listing schema; records with a wrongly typed field are left out."""

    typed = unwrap_records(_accepted(spark, tables_dir), ["request_id"], derive=typed_derivation(model.listing_schema()))
    return typed.where(~F.col("schema_mismatch")).select(
        "request_id", "pos", "typed.property_id", "typed.price", "typed.beds", "typed.last_update",
        F.size("typed.agents").alias("agent_count"),
        F.size("typed.photos").alias("photo_total"),
    ).withColumn("agent_count", F.when(F.col("agent_count") >= 0, F.col("agent_count"))).withColumn(
        "photo_total", F.when(F.col("photo_total") >= 0, F.col("photo_total"))
    )


def bad_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined documents and records, written to a side location, with good records loaded apart."""

    run = new_run_dir(spark, "quarantine")
    split = ingest.split_good_and_quarantine(_accepted(spark, tables_dir), model.listing_schema())
    return ingest.write_split(spark, split, run).select("request_id", "pos", "reason", "raw")


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined items replayed once price and beds may hold text; how many load now."""

    run = new_run_dir(spark, "replay")
    split = ingest.split_good_and_quarantine(_accepted(spark, tables_dir), model.listing_schema())
    quarantine = ingest.write_split(spark, split, run)
    return ingest.replay_quarantine(
        spark, quarantine, model.listing_schema(), ["price", "beds"], _run_namespace(run), f"{run}/replayed"
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined items per batch date, endpoint and reason."""

    split = ingest.split_good_and_quarantine(_accepted(spark, tables_dir), model.listing_schema())
    return split.quarantine.groupBy("batch_date", "endpoint", "reason").agg(F.count(F.lit(1)).alias("n_items"))


def canonical_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical JSON text of every record."""
    return _records(spark, tables_dir, canonical=True).select("request_id", "pos", "canonical")


def cdc_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 60-bit fingerprint of every record's canonical JSON."""
    return _records(spark, tables_dir, fingerprint=True).select("request_id", "pos", "fingerprint")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level record fields the declared listing schema does not know."""
    keys = _records(spark, tables_dir).select("batch_date", F.explode(F.json_object_keys("record")).alias("field"))
    unknown = keys.where(~F.col("field").isin(model.listing_fields()))
    return unknown.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("batch_date").alias("first_batch_date")
    )


def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, successes, failures, attempts and retries per endpoint and batch date."""

    out = attempt_outcomes(_requests(spark, tables_dir), _responses(spark, tables_dir))
    return out.groupBy("endpoint", "batch_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("succeeded"), F.lit(1))).alias("succeeded"),
        F.count(F.when(~F.col("succeeded"), F.lit(1))).alias("failed"),
        F.sum("attempts").cast("bigint").alias("attempts_made"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried"),
        F.count(F.when(F.col("late_success"), F.lit(1))).alias("given_up_late"),
    )


def envelope_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving records put back into their envelopes, written to the preprocessed zone and read back."""

    keep = ["request_id", "endpoint", "batch_date"]
    # Cache the slim facts: the rewrite filters on them, and a filter on an
    # uncached computed column would be evaluated below its projection as well.
    facts = preprocess.record_facts(_accepted(spark, tables_dir)).persist()
    root = new_run_dir(spark, "rewrite") + "/preprocessed"
    try:
        land_payloads(preprocess.rewrapped_documents(facts, keep), root)
    finally:
        facts.unpersist()
    # Parse each stored document once (a column of its own), then read from the variant.
    docs_back = scan_zone(spark, root).select("request_id", F.try_parse_json("body").alias("doc"))
    props = F.try_variant_get(F.col("doc"), "$.properties", "array<variant>")
    return docs_back.select(
        "request_id", props.alias("props"), F.try_variant_get(F.col("doc"), "$.meta.build", "string").alias("meta_build")
    ).select(
        "request_id",
        F.size("props").alias("n_records"),
        F.transform("props", lambda r: F.try_variant_get(r, "$.property_id", "string")).alias("property_ids"),
        "meta_build",
    )


def preprocess_raw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads preprocessed with each feed's cutoff from the run history; the kept records."""

    run = new_run_dir(spark, "preprocess")
    raw = run + "/raw"

    land_payloads(_accepted(spark, tables_dir).where(F.col("body").isNotNull()), raw)
    return ingest.preprocess_zone(
        spark, raw, run + "/preprocessed", run + "/quarantine",
        ingest.batch_settings(_requests(spark, tables_dir), read_table(spark, tables_dir, "run_log")),
    ).drop("endpoint")


def backfill_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful run of the history replayed with its own cutoff; record counts per run."""

    run = new_run_dir(spark, "backfill")
    return ingest.backfill_runs(
        spark, _accepted(spark, tables_dir), read_table(spark, tables_dir, "run_log"), run + "/preprocessed"
    )


def daily_listings_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run for all configured feeds: fetch, land, preprocess, typed read with quarantine, upsert."""

    run = new_run_dir(spark, "daily")
    requests = _requests(spark, tables_dir)
    day = requests.agg(F.max("batch_date")).first()[0]
    return daily.run_daily(
        spark,
        requests=api.with_recorded_attempts(requests, _responses(spark, tables_dir)),
        transport=api.ReplayTransport(),
        feed_config=read_table(spark, tables_dir, "feed_config"),
        run_log=read_table(spark, tables_dir, "run_log"),
        day=day,
        root=run,
        namespace=_run_namespace(run),
        parallelism=spark.sparkContext.defaultParallelism,
        rate_limit=REPLAY_RATE_LIMIT,
        backoff_base=REPLAY_BACKOFF_SECONDS,
    )
