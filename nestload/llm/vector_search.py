"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it; vectors of one
pivot within a range of distances form an annulus.  By the triangle inequality a
query's distances to the pivots bound its score with anything in an annulus.  A
query first searches the annuli with the best bounds, which gives it k scores to
beat, and then the remaining annuli whose bounds reach the k-th of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestload.llm.storage import stored

PIVOTS = 32
PIVOT_SAMPLE = 1024
RINGS = 64
ANNULUS_ROWS = 4096
QUERY_ROWS = 8192


def whole_vector(vector: Column, scale: int = 64) -> Column:
    """The components as floor(scale * x); null for a vector that is null or holds a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: list | pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(-1, width)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * (x @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def _spread_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS vectors, each the farthest from those before it."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < PIVOTS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _annuli(rings: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring rings of a pivot to annuli of about ANNULUS_ROWS rows; part what is larger."""
    rings = rings.sort_values(["pivot", "ring"]).reset_index(drop=True)
    labels, label, room, pivot = [], -1, 0, None
    for p, n in zip(rings["pivot"], rings["n"], strict=True):
        if p != pivot or n > room:
            label, room, pivot = label + 1, ANNULUS_ROWS, p
        labels.append(label)
        room -= n
    rings["annulus"] = labels
    of = rings.groupby("annulus")
    whole = of.agg(pivot=("pivot", "first"), near=("near", "min"), far=("far", "max"), norm=("norm", "max"), n=("n", "sum"))
    whole["parts"] = np.ceil(whole["n"] / ANNULUS_ROWS).astype(int)
    return rings[["pivot", "ring", "annulus"]].merge(whole.drop(columns="pivot"), left_on="annulus", right_index=True)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` has vec_id and vector (array of double, whole numbers for exact
    scores); ``is_query`` selects the queries among them.  Returns query_id, rank
    from 1, vec_id and score, best first, ties to the smaller vec_id; a query never
    finds its own vec_id, and finds fewer rows where there are fewer.  Rows with a
    null vec_id or vector take no part.  Of rows sharing a vec_id the smallest
    vector counts.  A shorter vector counts as ending in zeros.
    """
    spark = vectors.sparkSession
    rows = (
        vectors.where("vec_id is not null and vector is not null")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
        .withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    )
    rows = stored(spark, rows, "vectors")
    facts = rows.agg(F.max(F.size("vector")).alias("width"), F.sum(F.col("is_query").cast("long")).alias("queries")).first()
    found = "query_id long, vec_id long, score double"
    width = max(facts["width"] or 0, 1)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    padded = lambda v: np.pad(np.asarray(v, dtype=np.float64), (0, width - len(v)))
    pivots = _spread_pivots(np.stack([padded(r["vector"]) for r in sample]))
    apart = _distances(pivots, pivots)
    ring_width = float(np.median(apart[apart > 0])) * 2 / RINGS if len(pivots) > 1 else 1.0

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([padded(v) for v in batch.column("vector").to_pylist()])
            distance = _distances(x, pivots)
            pivot = distance.argmin(1)
            nearest = distance[np.arange(len(x)), pivot]
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "is_query": batch.column("is_query"),
                "pivot": pa.array(pivot.astype(np.int32)),
                "ring": pa.array(np.minimum(nearest / ring_width, RINGS - 1).astype(np.int32)),
                "distance": pa.array(nearest), "norm": pa.array(np.sqrt((x * x).sum(1))),
                "vector": pa.array([v.tobytes() for v in x], type=pa.binary()),
            })

    index = stored(spark, rows.mapInArrow(
        keyed, "vec_id long, is_query boolean, pivot int, ring int, distance double, norm double, vector binary"
    ), "vector-index")
    rings = _annuli(pd.DataFrame(
        [r.asDict() for r in index.groupBy("pivot", "ring").agg(
            F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm")
        ).collect()]
    ))
    annuli = rings.drop_duplicates("annulus").sort_values("annulus")
    query_parts = max(1, -(-(facts["queries"] or 0) // QUERY_ROWS))
    slack = 1e-9 * float(annuli["norm"].max() ** 2 + 1)

    def choose(first: bool):
        """The annuli each query searches: those with the best bounds, or the others that may still matter."""
        pivot, near, far = annuli["pivot"].to_numpy(), annuli["near"].to_numpy(), annuli["far"].to_numpy()
        norm, n, parts = annuli["norm"].to_numpy(), annuli["n"].to_numpy(), annuli["parts"].to_numpy()

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                q = _matrix(batch.column("vector").to_pylist(), width)
                distance = _distances(q, pivots)[:, pivot]
                own = np.sqrt((q * q).sum(1))[:, None]
                gap = np.maximum(0, np.maximum(distance - far, near - distance))
                bound = np.minimum((own**2 + norm**2 - gap**2) / 2, own * norm) + slack
                order = np.argsort(-bound, axis=1, kind="stable")
                enough = np.cumsum(n[order], axis=1) - n[order] <= k
                begun = np.zeros_like(enough)
                np.put_along_axis(begun, order, enough, axis=1)
                least = np.array(batch.column("least").to_pylist(), dtype=np.float64)
                at, annulus = np.nonzero(begun if first else ~begun & (bound >= least[:, None]))
                times = parts[annulus]
                at, annulus = np.repeat(at, times), np.repeat(annulus, times)
                part = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                for i in range(0, len(at), 20_000):
                    take = pa.array(at[i:i + 20_000])
                    yield pa.RecordBatch.from_pydict({
                        "annulus": pa.array(annulus[i:i + 20_000].astype(np.int32)),
                        "part": pa.array(part[i:i + 20_000].astype(np.int32)),
                        "query_part": batch.column("query_part").take(take), "query_id": batch.column("vec_id").take(take),
                        "least": batch.column("least").take(take), "vector": batch.column("vector").take(take),
                    })

        return route

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            left = left.sort_values("vec_id")
            ids, x = left["vec_id"].to_numpy(), _matrix(left["vector"], width)
            behind = np.arange(len(ids))
            for i in range(0, len(right), 512):
                some = right.iloc[i:i + 512]
                scores = _matrix(some["vector"], width) @ x.T
                scores[some["query_id"].to_numpy()[:, None] == ids] = -np.inf
                # Among equal scores the smaller vec_id, earlier here, comes first.
                order = scores * len(ids) - behind
                best = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
                kept = np.take_along_axis(scores, best, 1)
                row, column = np.nonzero((kept >= some["least"].to_numpy()[:, None]) & np.isfinite(kept))
                out.append(pd.DataFrame({
                    "query_id": some["query_id"].to_numpy()[row], "vec_id": ids[best[row, column]], "score": kept[row, column]
                }))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    places = F.broadcast(spark.createDataFrame(rings[["pivot", "ring", "annulus", "parts"]].astype(int)))
    candidates = (
        index.join(places, ["pivot", "ring"])
        .select(F.col("annulus").cast("int").alias("annulus"),
                F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
                F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"), "vec_id", "vector")
        .groupBy("annulus", "part", "query_part")
    )
    queries = index.where("is_query").select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int").alias("query_part")
    )
    routed = "annulus int, part int, query_part int, query_id long, least double, vector binary"

    def search(asked: DataFrame, first: bool) -> DataFrame:
        chosen = asked.mapInArrow(choose(first), routed).groupBy("annulus", "part", "query_part")
        return candidates.cogroup(chosen).applyInPandas(score, found)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    begun = stored(spark, search(queries.withColumn("least", F.lit(float("-inf"))), True), "first-scores")
    kth = begun.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    rest = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "query_part", F.coalesce("kth", F.lit(float("-inf"))).alias("least")
    )
    return (
        begun.unionByName(search(rest, False)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )
