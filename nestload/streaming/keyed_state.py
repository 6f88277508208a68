"""Keyed state kept as Parquet partitioned by a date column, updated one micro-batch at a time.

A micro-batch touches few dates, so each update reads and rewrites only the
partitions of these: it merges the batch in, cuts the lineage with a
reliable checkpoint (in ``spark.checkpoint.dir``) and overwrites just those
partitions.  Every update is a pure function of the stored rows and the
batch, so replaying a micro-batch after a failure gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _has_partitions(spark: SparkSession, path: str, partition_col: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith(partition_col + "=") for st in fs.listStatus(hpath))


def read_state(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> DataFrame:
    """The stored state, or an empty frame of ``schema`` when nothing is stored yet."""
    if not _has_partitions(spark, path, partition_col):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_partitions_of(
    spark: SparkSession, path: str, schema: StructType, partition_col: str, rows: DataFrame
) -> DataFrame:
    """The stored state of the dates that occur in ``rows``.

    The dates come to the driver, one value for each day, so that files of other dates
    are never opened and stored rows stay where they were read.
    """
    dates = [r[0] for r in rows.select(partition_col).distinct().collect()]
    wanted = F.col(partition_col).isin([d for d in dates if d is not None])
    if None in dates:
        wanted = wanted | F.col(partition_col).isNull()
    return read_state(spark, path, schema, partition_col).where(wanted)


def replace_keys(
    spark: SparkSession,
    path: str,
    schema: StructType,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    replaced: DataFrame | None = None,
) -> None:
    """Replace every stored row whose key occurs in ``updates`` by the update rows for it.

    Rows of a key are replaced as a group (a key may own several rows).  Keys
    must not move between partitions.  Only the partitions ``updates`` touches
    are read and rewritten.  ``replaced`` may give the same keys with their partitions
    where that costs less than deriving them from ``updates``.
    """
    updates = updates.select(*schema.fieldNames())
    replaced = updates if replaced is None else replaced
    current = read_partitions_of(spark, path, schema, partition_col, replaced)
    kept = current.join(replaced.select(*keys).distinct(), list(keys), "left_anti")
    merged = kept.unionByName(updates).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def keep_lowest(
    spark: SparkSession,
    path: str,
    schema: StructType,
    candidates: DataFrame,
    key: str,
    rank_col: str,
    partition_col: str,
) -> DataFrame:
    """Store, per key, the lowest ``rank_col`` seen so far.

    Of the candidates' columns the state keeps those in ``schema``; the others, such as
    the payloads, are only in what is returned, so the state stays small.
    Returns this batch's winning candidates whose key is new, ranks lower than
    the stored row, or ranks equal to it.  Equal ranks are returned so that a
    micro-batch replayed after a failure re-derives every output of its
    candidates, even when the failure came after the state was stored.
    """
    from nestload.operators.dedupe import dedupe_by_key

    best = dedupe_by_key(candidates, [key], [F.col(rank_col).asc()])
    # Keys never move between partitions, so only the touched partitions are read.
    stored = read_partitions_of(spark, path, schema, partition_col, candidates).select(
        key, F.col(rank_col).alias("_stored_rank")
    )
    changed = (
        best.join(stored, key, "left")
        .where(F.col("_stored_rank").isNull() | (F.col(rank_col) <= F.col("_stored_rank")))
        .drop("_stored_rank")
        .checkpoint(eager=True)
    )
    if not changed.isEmpty():
        replace_keys(spark, path, schema, changed, [key], partition_col)
    return changed
