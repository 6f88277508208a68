"""Column functions: keys, timestamps, canonical JSON and fingerprints."""

from nestload.functions.json_text import canonical_json, cdc_fingerprint
from nestload.functions.keys import batch_date_text, composite_key, feed_name, first_element_field, join_ids
from nestload.functions.timestamps import parse_timestamp_utc

__all__ = [
    "batch_date_text",
    "canonical_json",
    "cdc_fingerprint",
    "composite_key",
    "feed_name",
    "first_element_field",
    "join_ids",
    "parse_timestamp_utc",
]
