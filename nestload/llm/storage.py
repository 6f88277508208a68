"""Intermediate tables in the shared folder, and numbering of rows, mixed or in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestload.settings import new_run_dir

NUMBERING_BUCKETS = 1024


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet below the shared folder and read it back.

    The result has no lineage: a lost executor costs a read, not a recomputation.
    """
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: list[str], keys: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in a repeatable mixed order.

    A group may hold most of the rows: it is divided into buckets by a hash of
    ``keys``, the buckets' counts give each bucket its first number, and only the
    rows of one bucket are ever sorted together.  Rows equal in all ``keys`` are
    interchangeable.  Null group values form a group of their own.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(NUMBERING_BUCKETS)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        bucketed.groupBy(*groups, "_bucket").count()
        .withColumn("_first", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_bucket").alias("_b"), "_first")
    )
    same: Column = reduce(
        lambda a, b: a & b,
        [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)],
        F.col("_bucket") == F.col("_b"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.xxhash64(*keys), *keys)
    return (
        bucketed.withColumn("_row", F.row_number().over(within) - 1)
        .join(firsts, same)
        .withColumn(name, F.col("_first") + F.col("_row"))
        .select(*df.columns, name)
    )


def ranked(spark: SparkSession, df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in ``order``.

    Rows are dealt to partitions by ranges of the order and sorted there; the sizes
    of the partitions before it give each its first number.  No task sees all rows.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id that Spark gives rows holds the partition above the row's place in it.
    placed = stored(spark, sorted_rows.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    firsts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(firsts), part == F.col("_part")).select(*df.columns, (F.col("_before") + row + 1).alias(name))
