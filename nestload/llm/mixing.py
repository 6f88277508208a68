"""Mixing document sources to target weights by entropy balancing.

Each source gets a target in words.  Among all document rates that meet it and
keep the source's mean document length, entropy balancing takes the ones closest
to taking every document alike: exponentially tilted rates exp(a + b * size).
Newton's method solves the convex dual for a and b.  The dual needs only the
count of documents by source and size, so each source is solved in a task of its
own over its distinct sizes, however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import numbered

MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: Sequence[float], cap: float = MAX_COPIES) -> dict[str | None, float]:
    """Targets that sum to all sizes, in proportion to the weights, none above cap * size.

    Sources take the weights in turn, by code point, null last, repeating them.
    What a source cannot take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    targets, free, rest = {}, list(order), float(sum(sizes.values()))
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > cap * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        for s in full:
            targets[s] = float(cap * sizes[s])
            rest -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def tilted_rates(size: np.ndarray, count: np.ndarray, share: float) -> np.ndarray:
    """Rates exp(x . a) for which the sums of rate and of rate * size are ``share`` of all."""
    x = np.stack([np.ones(len(size)), size / max(np.average(size, weights=count), 1e-9)], axis=1)
    goal = share * (count @ x)
    dual = np.zeros(2)
    value = lambda a: count @ np.exp(np.minimum(x @ a, 50.0)) - a @ goal
    for _ in range(100):
        rate = np.exp(np.minimum(x @ dual, 50.0))
        gradient = (count * rate) @ x - goal
        if np.abs(gradient).max() <= 1e-9 * max(goal.max(), 1e-300):
            break
        hessian = x.T @ (x * (count * rate)[:, None])
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
        length, now = 1.0, value(dual)
        while length > 1e-6 and value(dual - length * step) > now - 1e-4 * length * (gradient @ step):
            length /= 2
        dual = dual - length * step
    return np.exp(np.minimum(x @ dual, 50.0))


def whole_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray, cap: int) -> np.ndarray:
    """Copies to take of all documents of each size, from the longest to the shortest.

    Words that rounding adds or leaves are carried to the next shorter size, so the
    total misses the target by less than one short document.
    """
    copies, owed = np.zeros(len(size), dtype=np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        owed += count[i] * rate[i] * size[i]
        wanted = owed / size[i] if size[i] else count[i] * rate[i]
        copies[i] = min(max(round(wanted), 0), cap * count[i])
        owed -= copies[i] * size[i]
    return copies


def mix_sources(docs: DataFrame, weights: Sequence[float], max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (words of the source) and ``copies``.

    ``copies`` says how often the mix takes the document, 0 to ``max_copies``.  The
    choice among documents of one source and size follows a hash of doc_id, so
    reruns agree.  A null source is a source of its own; a null or empty text has
    size 0.  Columns of these names are replaced.  The driver gets one total for
    each source, the list that the weights are stated for.
    """
    spark = docs.sparkSession
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    by_size = sized.groupBy("source", "size").agg(F.count("*").alias("n")).persist()
    totals = {r["source"]: int(r["total"]) for r in by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()}
    targets = share_out(totals, weights, max_copies)
    goals = spark.createDataFrame(
        [(s, totals[s], targets[s]) for s in totals], "goal_source string, source_size long, target double"
    )

    def solve(groups: pd.DataFrame) -> pd.DataFrame:
        size, count = groups["size"].to_numpy(float), groups["n"].to_numpy(np.int64)
        total, target = float(groups["source_size"].iloc[0]), float(groups["target"].iloc[0])
        rate = tilted_rates(size, count, target / total) if total and target else np.zeros(len(size))
        return groups.assign(taken=whole_copies(size, count, np.minimum(rate, max_copies), max_copies))

    plan = (
        by_size.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("goal_source")))
        .select("source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(solve, "source string, size long, n long, source_size long, target double, taken long")
        .select(
            F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target",
            F.floor(F.col("taken") / F.col("n")).alias("_each"), (F.col("taken") % F.col("n")).alias("_more"),
        )
    )
    return (
        numbered(sized, ["source", "size"], ["doc_id"], "_number")
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .withColumn("copies", (F.col("_each") + (F.col("_number") < F.col("_more")).cast("int")).cast("int"))
        .select(*sized.columns, "source_size", "target", "copies")
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes of a document."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("_copy")
