"""Placing rows in shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, with no ring
table.  Growing from n to n + 1 shards moves one row in n + 1, always into the
new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import numbered

# A key jumps about ln(shards) times: past this many jumps it stays where it is,
# for every shard count alike, so growing still moves rows into the new shard only.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key.

    The key's hash seeds a sequence of uniform numbers.  From bucket b the key
    jumps to floor((b + 1) / u); the last bucket below ``shards`` is its shard.
    A null key has one fixed shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        further = F.least(F.floor((state["next"] + 1) / uniform), F.lit(1 << 40)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), further.alias("next"))
        ).otherwise(state)

    steps = F.array(*[F.lit(i) for i in range(min(shards, MAX_JUMPS))])
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(steps, start, jump, lambda s: s["at"]).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, tie_columns: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``
    (the shard once there is one more).

    Columns of these names in the input are replaced.  Rows with equal keys share
    a shard; ``tie_columns`` order them.  An empty table gives an empty result.
    """
    placed = (
        df.drop("shard", "slot", "grown_shard")
        .withColumn("shard", jump_shard(F.col(key), shards))
        .withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
    )
    return numbered(placed, ["shard"], [key, *tie_columns], "slot")
