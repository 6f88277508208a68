"""Dropping repeated deliveries from the listings stream.

A delivery is identified by (feed, batch_date, property_id, last_update,
price), nulls matching nulls; all rows of one identity are repeats of one
delivery, however far apart they arrive.  Each micro-batch stores its counts per
identity and, once, the identities that no earlier micro-batch held.  Both go
to a folder of the micro-batch, so its replay after a failure rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nestload.operators.merge import null_safe_condition
from nestload.streaming.keyed_state import read_state

IDENTITY = ["feed", "batch_date", "property_id", "last_update", "price"]
FIRST_DDL = (
    "feed string, batch_date date, property_id string, last_update string, price bigint, "
    "first_arrived_at timestamp_ntz"
)
RESULT_DDL = FIRST_DDL + ", n_deliveries bigint"


def _stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return read_state(spark, path, StructType.fromDDL(ddl + ", batch bigint"), "batch")


def store_deliveries(batch: DataFrame, batch_id: int, first_arrivals_path: str, deliveries_path: str) -> None:
    """Store one micro-batch: its counts per identity, and the identities seen for the first time.

    Earlier identities are read only for the batch dates that the micro-batch spans.
    """
    spark = batch.sparkSession
    counts_path = f"{deliveries_path}/batch={batch_id}"
    batch.groupBy(*IDENTITY).agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("n_deliveries")
    ).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.schema(RESULT_DDL).parquet(counts_path)
    low, high = counts.agg(F.min("batch_date"), F.max("batch_date")).first()
    earlier = _stored(spark, first_arrivals_path, FIRST_DDL).where(
        (F.col("batch") < batch_id) & (F.col("batch_date").between(F.lit(low), F.lit(high)) | F.col("batch_date").isNull())
    )
    counts.join(earlier, null_safe_condition(counts, earlier, IDENTITY), "left_anti").drop("n_deliveries").write.mode(
        "overwrite"
    ).parquet(f"{first_arrivals_path}/batch={batch_id}")


def start_dedupe_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    first_arrivals_path: str,
    deliveries_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream listing files; write each identity once at its first arrival, and count its deliveries."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, batch_id, first_arrivals_path, deliveries_path)

    return (
        reader.parquet(source_dir).select(*IDENTITY, "arrived_at").writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_deliveries(spark: SparkSession, deliveries_path: str) -> DataFrame:
    """First arrival and number of deliveries of every identity across all micro-batches."""
    return _stored(spark, deliveries_path, RESULT_DDL).groupBy(*IDENTITY).agg(
        F.min("first_arrived_at").alias("first_arrived_at"), F.sum("n_deliveries").alias("n_deliveries")
    )
