"""The one-pass daily upsert equals loading each day in turn (a brute-force replay)."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestload.operators.merge import merge_or_create
from nestload.plans import listing_model as model
from nestload.plans.staging import daily_property_rows, latest_rows_by_day
from nestload.settings import new_run_dir
from tests.listing_rows import listing, listings_frame

KEYS = model.STAGING_KEYS["properties"]
SCHEMA_DDL = (
    "agent_id string, office_id string, property_id string, list_date string, price bigint, "
    "price_reduced_date string, prop_status string, last_update string, batch_date date"
)


def _rows():
    a1 = [{"id": "a1", "name": "A"}]
    both = [{"id": "a1", "name": "A"}, {"id": None, "name": "N"}]
    return [
        listing(batch_date="2022-04-01", agents=a1, prop_status="for_sale", last_update="2022-04-01T01:00:00Z"),
        listing(batch_date="2022-04-01", agents=a1, prop_status="pending", last_update="2022-04-01T02:00:00Z"),
        listing(batch_date="2022-04-01", agents=both, office=None, price_reduced_date=None, last_update="soon"),
        listing(batch_date="2022-04-02", agents=a1, prop_status="sold", last_update="2022-03-01"),
        listing(batch_date="2022-04-02", agents=a1, prop_status="sold", last_update="2022-03-01"),
        listing(batch_date="2022-04-02", agents=both, office=None, price=None, last_update=None),
        listing(batch_date="2022-04-03", agents=[], property_id="9"),
        listing(batch_date="2022-04-03", agents=a1, property_id=None, prop_status="a", last_update="2022-04-03"),
        listing(batch_date="2022-04-03", agents=a1, property_id=None, prop_status="b", last_update="2022-04-03"),
    ]


def test_one_pass_equals_day_by_day(spark):
    schema = StructType.fromDDL(SCHEMA_DDL)
    rows = daily_property_rows(listings_frame(spark, _rows()))
    within_day = [F.col(model.NEWEST).desc_nulls_last(), F.col("prop_status").asc_nulls_last(),
                  F.col("last_update").asc_nulls_last()]
    one_pass = latest_rows_by_day(rows, KEYS, "batch_date", within_day).select(*schema.fieldNames())

    ns, root = "daily_" + uuid.uuid4().hex[:8], new_run_dir(spark, "daily-upserts")
    for (day,) in rows.select("batch_date").distinct().orderBy("batch_date").collect():
        merge_or_create(spark, ns, "properties", rows.where(F.col("batch_date") == day), schema, KEYS,
                        f"{root}/properties", within_day, namespace_location=root)
    replayed = spark.table(f"{ns}.properties")
    assert Counter(map(tuple, one_pass.collect())) == Counter(map(tuple, replayed.collect()))
