from collections import Counter

from pyspark.sql import functions as F

from nestload.llm.sharding import assign_shards, jump_shard


def test_growing_moves_rows_only_into_the_new_shard(spark):
    ids = spark.range(20_000)
    for shards in (1, 2, 8, 100):
        rows = ids.select(jump_shard(F.col("id"), shards).alias("old"), jump_shard(F.col("id"), shards + 1).alias("new")).collect()
        assert all(r["new"] in (r["old"], shards) for r in rows)
        assert set(r["old"] for r in rows) == set(range(shards))
        share = sum(r["new"] == shards for r in rows) / len(rows)
        assert abs(share - 1 / (shards + 1)) < 0.02
        sizes = Counter(r["old"] for r in rows).values()
        assert max(sizes) - min(sizes) < 6 * (20_000 / shards) ** 0.5


def test_slots_are_gapless_for_repeated_null_and_clashing_rows(spark):
    rows = [(i % 50, "s") for i in range(400)] + [(None, "t")] * 3
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, slot string"), "doc_id", 4)
    assert placed.columns == ["doc_id", "shard", "grown_shard", "slot"]
    found = placed.collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(spark.createDataFrame([], "doc_id long"), "doc_id", 4).count() == 0
