"""Drawing the documents that resemble a target collection.

Both collections become bags of hashed features, the runs of one to three words.  A
bucket's gain is the logarithm of how much likelier it is in the target than among
the documents, a document's weight is the sum of the gains of its features, and
noise from the Gumbel distribution, fixed by the document's key, turns the highest
scores into a random draw without repeats in proportion to the weights.

Words come with their offsets from an untrained regular-expression split; pairs of
offsets mark the runs to hash, so no run is put together again.  The bucket numbers
are stored once as 16-bit values and serve both the histogram and the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import ranked, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in ASCII-lowered text: 0-9, a-z and all that is not ASCII
LONGEST_RUN = 3
BUCKETS = 10_000


def feature_buckets(docs: DataFrame, key: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """(key, n_words, buckets): the bucket of every run of one to three words of ``text``.

    Buckets are little-endian 16-bit numbers, first those of single words, then of
    pairs, then of triples, repeats included.  Null texts have no words.
    """
    if buckets > 1 << 16:
        raise ValueError("buckets are stored as 16-bit numbers")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        split = Split(Regex(WORD), behavior="removed", invert=True)

        def runs(text: str) -> tuple[int, bytes]:
            lowered = text.encode().lower()  # bytes are lowered in ASCII only
            words = split.pre_tokenize_str(lowered.decode())
            line = " ".join([word for word, _ in words]).encode()
            lengths = np.fromiter((end - start for _, (start, end) in words), np.int64, len(words))
            if len(line) != lengths.sum() + max(len(words) - 1, 0):  # offsets count characters, not bytes
                lengths = np.fromiter((len(word.encode()) for word, _ in words), np.int64, len(words))
            ends = np.cumsum(lengths + 1) - 1
            starts = (ends - lengths).tolist()
            ends = ends.tolist()
            sums = [crc32(line[a:b]) for n in range(LONGEST_RUN) for a, b in zip(starts, ends[n:])]
            return len(words), (np.array(sums, dtype=np.uint32) % buckets).astype("<u2").tobytes()

        for batch in batches:
            found = [runs(text.as_py() or "") for text in batch.column("text")]
            columns = {key: batch.column(key)} if key else {}
            columns["n_words"] = pa.array([n for n, _ in found], pa.int64())
            columns["buckets"] = pa.array([b for _, b in found], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kept = f"`{key}` {docs.schema[key].dataType.simpleString()}, " if key else ""
    return docs.select(*([key] if key else []), "text").mapInArrow(hashed, kept + "n_words long, buckets binary")


def histogram(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features lie in each bucket; every partition sends at most one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled), "n": pa.array(total[filled])})

    counted = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    sizes = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # one row a bucket
        sizes[row["bucket"]] = row["n"]
    return sizes


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's shares, each count raised by one, rounded down."""
    return np.array([
        np.floor(1000 * np.log((t + 1.0) * (documents.sum() + len(documents)) / ((s + 1.0) * (target.sum() + len(target)))))
        for s, t in zip(documents.tolist(), target.tolist())
    ], dtype=np.int64)


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = 5, min_words: int = 20,
    seed: int = 42, buckets: int = BUCKETS,
) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank): how every document fared in the draw.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn (rounded down), the highest scores first, ties to the smaller key; ``rank``
    counts them from 1 and is null for all others.  Documents without words weigh 0.
    Rows that repeat are documents of their own; a null key comes last among ties.
    An empty target still gives gains.  To get the drawn documents, join on the key.
    """
    spark = docs.sparkSession
    features = stored(spark, feature_buckets(docs, key, buckets), "features")
    gain = spark.sparkContext.broadcast(gains(histogram(features, buckets), histogram(feature_buckets(target, buckets=buckets), buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_py(), "<u2") for row in batch.column("buckets")]
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key), "n_words": batch.column("n_words"),
                "n_features": pa.array([len(f) for f in found], pa.int64()),
                "weight": pa.array([int(gain.value[f].sum()) for f in found], pa.int64()),
            })

    kind = docs.schema[key].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"`{key}` {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = stored(spark, weighed.withColumn("score", F.col("weight") + noise), "scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    limit = percent * eligible.count() // 100
    order = [F.col("score").desc(), F.col(key).asc_nulls_last()]
    places = ranked(spark, eligible, order, "rank")
    drawn_rank = F.when(F.col("rank") <= limit, F.col("rank")).alias("rank")
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return places.select(*scored.columns, drawn_rank).unionByName(others)
