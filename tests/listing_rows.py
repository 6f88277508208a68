"""Small hand-built listings for the tests; every value is made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, DateType, TimestampNTZType

from nestload.plans.listing_model import listing_schema


def listings_schema() -> StructType:
    meta = [
        StructField("feed", StringType()),
        StructField("batch_date", DateType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
    return StructType(meta + list(listing_schema().fields))


def listing(**fields) -> dict:
    """A listing with sensible defaults; keyword arguments override fields."""
    base = {
        "feed": "list-for-sale",
        "batch_date": "2022-04-02",
        "arrived_at": "2022-04-03T01:00:00",
        "property_id": "100000000001",
        "price": 250000,
        "beds": 3,
        "last_update": "2022-04-02T10:00:00Z",
        "list_date": "2022-03-01T00:00:00Z",
        "prop_status": "for_sale",
        "address": {"line": "1 Elm St", "city": "Ames", "county": "Story", "postal_code": "50010",
                    "neighborhoods": [{"id": "n1", "city": "Ames", "name": "North", "state_code": "IA", "level": "neighborhood"}]},
        "agents": [{"id": "a1", "name": "Ann Agent", "advertiser_id": "9", "primary": True}],
        "office": {"id": "o1", "advertiser_id": 7, "name": "Office One",
                   "phones": [{"number": "555-0100", "primary": True, "type": "Office"}]},
        "mls": {"id": "m1", "abbreviation": "MLS", "name": "Board"},
        "photos": [{"href": "img/1.jpg", "title": "Front", "type": "jpg",
                    "tags": [{"label": "yard", "probability": 0.4}, {"label": "house", "probability": 0.9}]}],
    }
    base.update(fields)
    return base


def listings_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    text = spark.createDataFrame([(json.dumps(r),) for r in rows], "j string")
    return text.select(F.from_json("j", listings_schema()).alias("r")).select("r.*")
