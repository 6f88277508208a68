"""Listings as a stream: every micro-batch is normalised and upserted into the eight staging tables."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nestload.plans.staging import load_staging


def files_of(batch: DataFrame) -> list[str]:
    """The paths of the files named in ``file_path``, as a batch reader takes them."""
    named = [r.file_path for r in batch.select("file_path").distinct().collect()]
    # File metadata gives a path as a URI; a reader would take its special characters for a pattern.
    return sorted(re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(path)) for path in named)


def start_staging_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    namespace: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet listing files from ``source_dir`` into the staging tables under ``root``.

    Files are taken in arrival order.  Each micro-batch goes through the same
    normalisation and null-safe upsert as a batch load, so a later micro-batch
    replaces matched rows.  The load is idempotent, so a micro-batch replayed
    after a stop repairs a load that ended between tables; progress is kept in
    ``checkpoint``.  With ``available_now`` the query processes what is
    present and stops.

    The rows of a micro-batch cannot be read by column, so the stream itself carries only
    the names of the files that have arrived.  The load opens these, and each of the eight
    tables reads the columns that it needs.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).select("_metadata.file_path")

    def load(batch: DataFrame, batch_id: int) -> None:
        files = files_of(batch)
        if files:
            session = batch.sparkSession
            load_staging(session, session.read.schema(schema).parquet(*files), namespace, root)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
