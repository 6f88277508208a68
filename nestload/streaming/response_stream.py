"""API responses as a stream: accept, preprocess and quarantine payloads as they arrive.

Responses may arrive late and out of attempt order, so the accepted attempt
of a request (the lowest within the limit with status 200) is kept as
keyed state, without its body; whenever it changes, that request's records, preprocessed
envelope and quarantined items are replaced.  The final state equals the batch
result whatever the micro-batch boundaries, and a restart resumes from the
checkpoint without loss or duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nestload.plans import ingest, preprocess
from nestload.plans import listing_model as model
from nestload.sources.raw_zone import land_payloads
from nestload.sources.responses import MAX_ATTEMPTS
from nestload.streaming import keyed_state

ACCEPTED_DDL = "request_id bigint, attempt int, endpoint string, batch_date date"
RECORDS_DDL = (
    "request_id bigint, pos int, property_id string, last_update_ts timestamp_ntz, fingerprint bigint, "
    "endpoint string, batch_date date"
)
QUARANTINE_DDL = "request_id bigint, pos int, reason string, raw string, endpoint string, batch_date date"
COUNTS_DDL = "reason string, n_items bigint, batch_date date"


@dataclass(frozen=True)
class ResponseStreamPaths:
    """Where the response stream keeps its state and outputs, all below one root."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quarantine_counts(self) -> str:
        return f"{self.root}/quarantine_counts"

    @property
    def preprocessed(self) -> str:
        return f"{self.root}/preprocessed"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def process_response_batch(
    spark: SparkSession,
    responses: DataFrame,
    requests: DataFrame,
    paths: ResponseStreamPaths,
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Apply one micro-batch of responses to the state and outputs."""
    accepted_schema = StructType.fromDDL(ACCEPTED_DDL)
    candidates = (
        responses.where((F.col("status") == 200) & F.col("attempt").between(1, max_attempts))
        .select("request_id", "attempt", "body")
        .join(requests.select("request_id", "endpoint", "batch_date"), "request_id")
    )
    changed = keyed_state.keep_lowest(
        spark, paths.accepted, accepted_schema, candidates, "request_id", "attempt", "batch_date"
    )
    if changed.isEmpty():
        return
    keep = ["request_id", "endpoint", "batch_date"]
    # One row without a position or reason stands for each answered request, so that a
    # newly accepted response without records or faults also replaces the earlier rows.
    answered = changed.select(*keep)
    facts = preprocess.record_facts(changed).persist()
    try:
        records = preprocess.kept_records(facts, keep).select(*StructType.fromDDL(RECORDS_DDL).fieldNames())
        records = records.unionByName(answered, allowMissingColumns=True)
        keyed_state.replace_keys(
            spark, paths.records, StructType.fromDDL(RECORDS_DDL), records, ["request_id"], "batch_date", answered
        )
        land_payloads(preprocess.rewrapped_documents(facts, keep), paths.preprocessed)
    finally:
        facts.unpersist()
    split = ingest.split_good_and_quarantine(changed, model.listing_schema())
    q_schema = StructType.fromDDL(QUARANTINE_DDL)
    quarantine = split.quarantine.select(*q_schema.fieldNames()).unionByName(answered, allowMissingColumns=True)
    keyed_state.replace_keys(spark, paths.quarantine, q_schema, quarantine, ["request_id"], "batch_date", answered)
    # Running counts: recount only the batch dates this micro-batch touched.
    touched = changed.select("batch_date").distinct()
    counts = (
        keyed_state.read_partitions_of(spark, paths.quarantine, q_schema, "batch_date", touched)
        .where(F.col("reason").isNotNull())
        .groupBy("batch_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    keyed_state.replace_keys(
        spark, paths.quarantine_counts, StructType.fromDDL(COUNTS_DDL),
        counts.unionByName(touched.select(F.lit(None).cast("string").alias("reason"),
                                          F.lit(0).cast("bigint").alias("n_items"), "batch_date")),
        ["batch_date"], "batch_date",
    )


def start_response_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    requests: DataFrame,
    paths: ResponseStreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream response files from ``source_dir`` through ``process_response_batch``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_response_batch(batch.sparkSession, batch, requests, paths)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_records(spark: SparkSession, paths: ResponseStreamPaths) -> DataFrame:
    """Current preprocessed records: request_id, pos, property_id, fingerprint."""
    records = keyed_state.read_state(spark, paths.records, StructType.fromDDL(RECORDS_DDL), "batch_date")
    return records.where(F.col("pos").isNotNull()).select("request_id", "pos", "property_id", "fingerprint")


def quarantine_counts(spark: SparkSession, paths: ResponseStreamPaths) -> DataFrame:
    """Running count of quarantined items per reason, from the per-date counts kept by the stream."""
    counts = keyed_state.read_state(spark, paths.quarantine_counts, StructType.fromDDL(COUNTS_DDL), "batch_date")
    return (
        counts.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("n_items").cast("bigint").alias("n_items"))
        .where(F.col("n_items") > 0)
    )
