"""Fetch-and-land reruns and the daily run, over the smallest tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from nestload.plans import daily
from nestload.plans.staging import load_staging, staging_row_counts
from nestload.settings import new_run_dir
from nestload.sources import api
from tests.conftest import tables_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_daily_run_loads_the_days_records(spark):
    folder = tables_dir("sf0.01")
    requests = spark.read.parquet(f"{folder}/fetch_requests.parquet")
    responses = spark.read.parquet(f"{folder}/fetch_responses.parquet")
    day = requests.agg(F.max("batch_date")).first()[0]
    run = new_run_dir(spark, "daily-test")
    namespace = "daily_" + run.rsplit("-", 1)[-1]
    counts = daily.run_daily(
        spark,
        requests=api.with_recorded_attempts(requests, responses),
        transport=api.ReplayTransport(),
        feed_config=spark.read.parquet(f"{folder}/feed_config.parquet"),
        run_log=spark.read.parquet(f"{folder}/run_log.parquet"),
        day=day,
        root=run,
        namespace=namespace,
        parallelism=4,
        backoff_base=0.0,
        use_run_history=False,
    )
    got = {r.table_name: r.row_count for r in counts.collect()}
    # The same day's good records, loaded directly, give the same tables.
    good = spark.read.parquet(f"{run}/typed/good").select(
        F.col("endpoint").alias("feed"), "batch_date", F.lit(None).cast("timestamp_ntz").alias("arrived_at"), "*"
    ).drop("endpoint", "request_id", "pos")
    direct = "direct_" + run.rsplit("-", 1)[-1]
    load_staging(spark, good, direct, new_run_dir(spark, "daily-direct"))
    assert got == {r.table_name: r.row_count for r in staging_row_counts(spark, direct).collect()}
    assert got["properties"] > 0
