import math

import numpy as np
from pyspark.sql import functions as F

from nestload.llm.vector_search import top_k, whole_vector
from tests.conftest import tables_dir


def expected(rows, every, k):
    kept = {i: np.floor(np.array(v, dtype=np.float64) * 64) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in kept if i % every == 0):
        scores = sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


def search(df, every, k):
    vectors = df.select("vec_id", whole_vector(F.col("embedding")).alias("vector"), F.lit(1).alias("score"))
    return sorted(map(tuple, top_k(vectors, F.col("vec_id") % every == 0, k).collect()))


def test_equals_brute_force_on_the_given_vectors(spark):
    df = spark.read.parquet(tables_dir("sf0.01") + "/embeddings.parquet")
    assert search(df, 20, 20) == expected([(r["vec_id"], r["embedding"]) for r in df.collect()], 20, 20)


def test_equals_brute_force_with_ties_small_annuli_and_odd_rows(spark, monkeypatch):
    for name, value in (("ANNULUS_ROWS", 16), ("QUERY_ROWS", 8), ("PIVOTS", 5)):
        monkeypatch.setattr(f"nestload.llm.vector_search.{name}", value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = [(i, [float(x) for x in centres[i % 4] + 0.2 * draw.normal(size=6)]) for i in range(200)]
    rows += [(i, [0.5] * 6) for i in range(200, 300)] + [(i, [0.0] * 6) for i in range(300, 310)]
    rows += [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    plain = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    assert search(df.union(df.limit(50)), 5, 7) == expected(plain, 5, 7)
    assert search(df.limit(3), 1, 7) == expected(plain[:3], 1, 7)
    assert search(df.limit(0), 1, 7) == []
