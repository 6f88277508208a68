"""The listing model: declared schemas and the normalisation into eight staging tables.

A listing is a nested record with 44 top-level fields.  ``listing_base`` turns
listings into one row per (listing, agent) with the display flags, sizes,
status and tour link promoted and an address id added; each ``stage_*``
function derives one staging table from that base.  A listing without agents
contributes to no table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestload.functions import composite_key, first_element_field, join_ids, parse_timestamp_utc
from nestload.operators.dedupe import distinct_rows, survivor_order
from nestload.operators.nested import (
    drop_columns,
    drop_null_all,
    drop_null_any,
    explode_child,
    nonempty_array_filter,
    struct_add_field,
    struct_to_foreign_key,
)

# The declared listing record: 44 fields, as delivered by the listings API.
# `lising_status` is the upstream spelling.
LISTING_DDL = """
address struct<city: string, country: string, county: string, county_needed_for_uniq: boolean,
  fips_code: string, lat: double, line: string, lon: double, neighborhood_name: string,
  neighborhoods: array<struct<city: string, id: string, level: string, name: string, state_code: string>>,
  postal_code: string, state: string, state_code: string, street: string,
  street_number: string, street_suffix: string, time_zone: string, unit: string>,
agents array<struct<advertiser_id: string, id: string, name: string, photo: struct<href: string>, primary: boolean>>,
baths bigint, baths_full bigint, baths_half bigint, beds bigint,
branding struct<listing_office: struct<list_item: struct<accent_color: string, link: string, name: string,
  phone: string, photo: string, show_realtor_logo: boolean, slogan: string>>, state_license: string>,
broker struct<advertiser_id: bigint, name: string>,
building_size struct<size: bigint, units: string>,
client_display_flags struct<flip_the_market_enabled: boolean, has_open_house: boolean, has_specials: boolean,
  is_apartmentlist: boolean, is_co_broke_email: boolean, is_co_broke_phone: boolean, is_co_star: boolean,
  is_contingent: boolean, is_foreclosure: boolean, is_mls_rental: boolean, is_new_construction: boolean,
  is_new_listing: boolean, is_new_plan: boolean, is_office_standard_listing: boolean, is_pending: boolean,
  is_recently_sold: boolean, is_rental_community: boolean, is_rental_unit: boolean, is_short_sale: boolean,
  is_showcase: boolean, is_showcase_choice_enabled: boolean, is_turbo: boolean,
  lead_form_phone_required: boolean, presentation_status: string, price_change: bigint,
  price_reduced: boolean, show_contact_a_lender_in_lead_form: boolean,
  show_veterans_united_in_lead_form: boolean, suppress_map_pin: boolean,
  suppress_phone_call_lead_event: boolean>,
data_source_name string, fingerprint bigint, garage string, is_new_construction boolean,
last_update string, list_date string,
lead_forms struct<cashback_enabled: boolean, flip_the_market_enabled: boolean,
  form: struct<email: struct<minimum_character_count: bigint, required: boolean>,
    message: struct<minimum_character_count: bigint, required: boolean>,
    move_in_date: struct<default_date: string, maximum_days_from_today: bigint,
      minimum_days_from_today: bigint, required: boolean>,
    name: struct<minimum_character_count: bigint, required: boolean>,
    phone: struct<maximum_character_count: bigint, minimum_character_count: bigint, required: boolean>,
    show: boolean>,
  form_type: string, is_lcm_enabled: boolean, lead_type: string, local_phone: string,
  local_phones: struct<comm_console_mweb: string>,
  show_agent: boolean, show_broker: boolean, show_builder: boolean, show_contact_a_lender: boolean,
  show_management: boolean, show_provider: boolean, show_text_leads: boolean,
  show_veterans_united: boolean, smarthome_enabled: boolean>,
list_tracking string, listing_id string,
listing_provider_url struct<level: string, type: string, url: string>,
lising_status string,
lot_size struct<size: bigint, units: string>,
mls struct<abbreviation: string, id: string, name: string, plan_id: string, type: string>,
office struct<advertiser_id: bigint, email: string, href: string, id: string, name: string,
  phones: array<struct<number: string, primary: boolean, type: string>>, photo: struct<href: string>>,
page_no bigint, photo_count bigint,
photos array<struct<description: string, href: string, tags: array<struct<label: string, probability: double>>,
  title: string, type: string>>,
price bigint, price_reduced_date string, products array<string>,
prop_status string, prop_type string, prop_sub_type string, property_id string, rank bigint,
raw struct<status: string>,
rdc_app_url string, rdc_web_url string, sold_history array<string>, source string,
tax_history array<string>, thumbnail string,
virtual_tour struct<href: string>,
year_built bigint
"""



def _compact(ddl: str) -> str:
    return " ".join(ddl.split())


@lru_cache(maxsize=None)
def listing_schema() -> StructType:
    """The declared listing record as a StructType (needs an active session)."""
    return StructType.fromDDL(_compact(LISTING_DDL))


def listing_fields() -> list[str]:
    return listing_schema().fieldNames()

# Staging table schemas; columns are bound by name when loading.
STAGING_DDL = {
    "addresses": """city string, country string, county string, county_needed_for_uniq boolean,
        fips_code string, latitude double, address_line string, longitude double, neighborhood_name string,
        neighborhoods string, postal_code string, state string, state_code string, street string,
        street_number string, street_suffix string, time_zone string, unit string, address_id string""",
    "agents": "advertiser_id string, agent_id string, name string, photo_href string, primary boolean",
    "offices": """advertiser_id bigint, email string, website string, office_id string, name string,
        photo_href string""",
    "mls": "abbreviation string, mls_id string, name string, plan_id string, type string",
    "neighborhoods": "city string, neighborhood_id string, level string, name string, state_code string",
    "photos": "property_id string, description string, href string, title string, type string, tag string",
    "phones": "office_id string, number string, primary boolean, type string",
    "properties": """address_id string, agent_id string, baths bigint, baths_full bigint, baths_half bigint,
        beds int, building_size bigint, building_units string,
        flip_the_market_enabled boolean, has_open_house boolean, has_specials boolean,
        is_apartmentlist boolean, is_co_broke_email boolean, is_co_broke_phone boolean, is_co_star boolean,
        is_contingent boolean, is_foreclosure boolean, is_mls_rental boolean, is_new_construction boolean,
        is_new_listing boolean, is_new_plan boolean, is_office_standard_listing boolean, is_pending boolean,
        is_recently_sold boolean, is_rental_community boolean, is_rental_unit boolean,
        is_short_sale boolean, is_showcase boolean, is_showcase_choice_enabled boolean, is_turbo boolean,
        lead_form_phone_required boolean, presentation_status string, price_change bigint,
        price_reduced boolean, show_contact_a_lender_in_lead_form boolean,
        show_veterans_united_in_lead_form boolean, suppress_map_pin boolean,
        suppress_phone_call_lead_event boolean,
        data_source_name string, garage string, last_update string, list_date string, list_tracking string,
        listing_id string, lot_size bigint, lot_units string, mls_id string, office_id string,
        page_no bigint, photo_count bigint, price bigint, price_reduced_date string, products array<string>,
        prop_status string, prop_type string, prop_sub_type string, property_id string, rank bigint,
        raw_status string, rdc_app_url string, rdc_web_url string, sold_history array<string>,
        source string, tax_history array<string>, thumbnail string, virtual_tour_href string,
        year_built bigint""",
}



@lru_cache(maxsize=None)
def staging_schema(table: str) -> StructType:
    """The declared schema of a staging table (needs an active session)."""
    return StructType.fromDDL(_compact(STAGING_DDL[table]))

# Primary key of each staging table; null parts match nulls.
STAGING_KEYS: dict[str, list[str]] = {
    "addresses": ["address_id"],
    "agents": ["agent_id"],
    "offices": ["office_id", "advertiser_id"],
    "mls": ["mls_id"],
    "neighborhoods": ["neighborhood_id"],
    "photos": ["property_id", "href"],
    "phones": ["office_id", "number"],
    "properties": ["agent_id", "office_id", "property_id", "list_date", "price", "price_reduced_date"],
}

STAGING_TABLES = ["addresses", "agents", "mls", "neighborhoods", "offices", "phones", "photos", "properties"]

# Helper column carried from the listing into every staging row: the parsed
# last_update, used to pick the newest row per key and dropped before writing.
NEWEST = "_last_update_ts"

ADDRESS_KEY_PARTS = ["line", "city", "county", "postal_code"]


def address_id(address: str = "address") -> Column:
    """Address key: line, city, county and postal code joined with '-', nulls skipped."""
    return composite_key("-", *[F.col(f"{address}.{p}") for p in ADDRESS_KEY_PARTS])


def listing_base(listings: DataFrame, keep_listings_without_agents: bool = False) -> DataFrame:
    """One row per (listing, agent): the parent of all staging tables.

    Promotes the display flags, building and lot size and units, raw status and
    virtual tour link, and rebuilds ``address`` with its key as the first field.
    Listings with null or empty ``agents`` give no row unless
    ``keep_listings_without_agents`` is set.  Adds the helper ``_last_update_ts``.
    """
    flags = [f.name for f in listing_schema()["client_display_flags"].dataType.fields]
    with_address = struct_add_field(listings, "address", "id", address_id())
    agent = F.explode_outer("agents") if keep_listings_without_agents else F.explode("agents")
    return with_address.select(
        "address",
        agent.alias("agent"),
        "baths", "baths_full", "baths_half", "beds",
        F.col("building_size.size").alias("building_size"),
        F.col("building_size.units").alias("building_units"),
        *[F.col(f"client_display_flags.{f}").alias(f) for f in flags],
        "data_source_name", "garage", "last_update", "list_date", "list_tracking", "listing_id",
        F.col("lot_size.size").alias("lot_size"),
        F.col("lot_size.units").alias("lot_units"),
        "mls", "office", "page_no", "photo_count", "photos", "price", "price_reduced_date", "products",
        "prop_status", "prop_type", "prop_sub_type", "property_id", "rank",
        F.col("raw.status").alias("raw_status"),
        "rdc_app_url", "rdc_web_url", "sold_history", "source", "tax_history", "thumbnail",
        F.col("virtual_tour.href").alias("virtual_tour_href"),
        "year_built",
        parse_timestamp_utc("last_update").alias(NEWEST),
    )


def _finish(df: DataFrame, keep_newest: bool) -> DataFrame:
    """Staging rows as a table batch (helper kept, no distinct: the load dedupes by key)
    or as the distinct rows of the table."""
    return df if keep_newest else distinct_rows(df.drop(NEWEST))


def stage_addresses(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """Addresses with coordinates and line renamed and neighborhood ids joined; all key parts required."""
    rows = base.select(
        "address.city", "address.country", "address.county", "address.county_needed_for_uniq",
        "address.fips_code",
        F.col("address.lat").alias("latitude"),
        F.col("address.line").alias("address_line"),
        F.col("address.lon").alias("longitude"),
        "address.neighborhood_name",
        join_ids("address.neighborhoods").alias("neighborhoods"),
        "address.postal_code", "address.state", "address.state_code", "address.street",
        "address.street_number", "address.street_suffix", "address.time_zone", "address.unit",
        F.col("address.id").alias("address_id"),
        NEWEST,
    )
    return _finish(drop_null_any(rows, ["address_line", "city", "county", "postal_code"]), keep_newest)


def stage_neighborhoods(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """Every neighborhood element of the addresses, even of addresses rejected elsewhere."""
    rows = explode_child(base, "address.neighborhoods", [NEWEST], element="n").select(
        "n.city", F.col("n.id").alias("neighborhood_id"), "n.level", "n.name", "n.state_code", NEWEST
    )
    return _finish(drop_null_any(rows, ["neighborhood_id", "city", "name", "state_code"]), keep_newest)


def stage_offices(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """Offices with href as website; an office holding only phones survives as an all-null row."""
    rows = base.select(
        "office.advertiser_id", "office.email",
        F.col("office.href").alias("website"),
        F.col("office.id").alias("office_id"),
        "office.name", "office.phones",
        F.col("office.photo.href").alias("photo_href"),
        NEWEST,
    )
    if keep_newest:
        return drop_columns(drop_null_all(rows, ignore=[NEWEST]), ["phones"])
    return drop_columns(drop_null_all(distinct_rows(rows.drop(NEWEST))), ["phones"])


def stage_phones(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """Office phone numbers, carrying the office id (which may be null)."""
    rows = explode_child(base, "office.phones", {"office_id": "office.id", NEWEST: NEWEST}, element="p").select(
        "office_id", "p.number", "p.primary", "p.type", NEWEST
    )
    return _finish(drop_null_any(rows, ["number"]), keep_newest)


def stage_agents(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """Agents with an id and a name."""
    rows = base.select(
        "agent.advertiser_id",
        F.col("agent.id").alias("agent_id"),
        "agent.name",
        F.col("agent.photo.href").alias("photo_href"),
        "agent.primary",
        NEWEST,
    )
    return _finish(drop_null_any(rows, ["agent_id", "name"]), keep_newest)


def stage_mls(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """MLS boards with an id."""
    rows = base.select(
        "mls.abbreviation", F.col("mls.id").alias("mls_id"), "mls.name", "mls.plan_id", "mls.type", NEWEST
    )
    return _finish(drop_null_any(rows, ["mls_id"]), keep_newest)


def stage_photos(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """Tagged photos of each property, labelled with the first tag in array order."""
    photos = explode_child(base, "photos", ["property_id", NEWEST], element="ph")
    rows = nonempty_array_filter(photos, "ph.tags").select(
        "property_id", "ph.description", "ph.href", "ph.title", "ph.type",
        first_element_field("ph.tags", "label").alias("tag"),
        NEWEST,
    )
    return _finish(drop_null_any(rows, ["property_id", "href"]), keep_newest)


def stage_properties(base: DataFrame, keep_newest: bool = False) -> DataFrame:
    """One row per (listing, agent) with foreign keys in place of the referenced structs.

    No null filter and no distinct: the load keeps one row per key.
    """
    rows = drop_columns(struct_to_foreign_key(base, ["address", "agent", "mls", "office"]), ["photos"])
    return rows if keep_newest else rows.drop(NEWEST)


STAGE_BUILDERS = {
    "addresses": stage_addresses,
    "agents": stage_agents,
    "mls": stage_mls,
    "neighborhoods": stage_neighborhoods,
    "offices": stage_offices,
    "phones": stage_phones,
    "photos": stage_photos,
    "properties": stage_properties,
}


@dataclass(frozen=True)
class StagingBatch:
    """One staging table's candidate rows together with how to load them."""

    table: str
    rows: DataFrame
    schema: StructType
    keys: list[str]

    def survivor_order(self) -> list[Column]:
        return survivor_order(self.rows, NEWEST)


def staging_batches(base: DataFrame) -> list[StagingBatch]:
    """Candidate rows of all eight staging tables, each carrying the helper column."""
    return [
        StagingBatch(t, STAGE_BUILDERS[t](base, keep_newest=True), staging_schema(t), STAGING_KEYS[t])
        for t in STAGING_TABLES
    ]
