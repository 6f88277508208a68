"""The daily run: fetch, land, preprocess, typed read with quarantine, and staging upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.plans import ingest, staging
from nestload.plans import listing_model as model
from nestload.sources import api
from nestload.sources.raw_zone import scan_zone


def run_daily(
    spark: SparkSession,
    requests: DataFrame,
    transport: api.Transport,
    feed_config: DataFrame,
    run_log: DataFrame,
    day: dt.date,
    root: str,
    namespace: str,
    parallelism: int,
    rate_limit: float | None = None,
    backoff_base: float = 1.0,
    feeds: list[str] | None = None,
    use_run_history: bool = True,
) -> DataFrame:
    """One scheduled day for the given feeds (default: every enabled feed).

    1. fetch the day's planned requests and land 200 bodies in ``<root>/raw``;
    2. preprocess them into ``<root>/preprocessed`` with each feed's own keys and its
       cutoff from the run history (no cutoff when ``use_run_history`` is false: a full
       reload), quarantining malformed payloads and records without a usable date in
       ``<root>/quarantine``;
    3. read the preprocessed records against the listing schema, quarantining
       wrongly typed ones to ``<root>/typed``;
    4. upsert the eight staging tables under ``<root>/staging``.
    Returns the row count of every staging table after the run.
    """
    enabled = feed_config.where(F.col("enabled"))
    if feeds is not None:
        enabled = enabled.where(F.col("endpoint").isin(feeds))
    todays = requests.where(F.col("batch_date") == F.lit(day)).join(
        enabled.select("endpoint"), "endpoint", "left_semi"
    )
    ingest.fetch_and_land(spark, todays, transport, root, parallelism, rate_limit, backoff_base).count()
    settings = ingest.batch_settings(todays, run_log if use_run_history else None, enabled)
    ingest.preprocess_zone(spark, f"{root}/raw", f"{root}/preprocessed", f"{root}/quarantine", settings)
    pre = ingest.with_settings(scan_zone(spark, f"{root}/preprocessed"), settings)
    split = ingest.split_good_and_quarantine(pre, model.listing_schema(), F.col("data_key"), F.col("date_field_key"))
    ingest.write_split(spark, split, f"{root}/typed")
    good = spark.read.parquet(f"{root}/typed/good").select(
        F.col("endpoint").alias("feed"), "batch_date", F.current_timestamp().cast("timestamp_ntz").alias("arrived_at"),
        *model.listing_fields(),
    )
    staging.load_staging(spark, good, namespace, f"{root}/staging")
    return staging.staging_row_counts(spark, namespace)
