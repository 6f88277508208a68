"""A text quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector and describes a word
by the sum of the vectors of its neighbours over the whole corpus.  A document is
the mean and spread of its words' vectors.  A two-layer network learns quality
from labelled documents, and a temperature fitted on labels it did not see
calibrates its probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import stored

SLOTS = 8192  # words share context vectors by hash, which bounds the model at any corpus size
WIDTH = 32
SIGNS = 4  # non-zero components of a random vector
REACH = 2  # neighbours on either side
MEMO_WORDS = 1 << 18
CHUNK_WORDS = 1 << 18
MAX_LABELS = 20_000  # labelled rows to learn from, the ones with the smallest hash of doc_id
FEATURES = 2 * WIDTH + 3


class _Words(dict):
    """Slots of a word and of its form, as one number: 'THE!!' is the word 'the' in the form 'AA!!'."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        core = "".join(c for c in text if c.isalnum()).lower()
        form, last = [], ""
        for c in text:
            kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
            if kind != last or len(form) < 2:
                form.append(kind)
            last = kind
        slot = zlib.crc32(b"w" + core.encode()) % SLOTS * SLOTS + zlib.crc32(b"f" + "".join(form[:8]).encode()) % SLOTS
        self[word] = slot
        return slot


def _units(text: bytes | None, memo: _Words) -> np.ndarray:
    """Word and form slots in text order, two for each word."""
    if not text:
        return np.zeros(0, dtype=np.int64)
    both = np.array([memo[w] for w in text.split()], dtype=np.int64)
    return np.stack([both // SLOTS, both % SLOTS], axis=1).reshape(-1)


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero components of every slot's random vector."""
    draw = np.random.default_rng(7)
    return draw.integers(0, WIDTH, (SLOTS, SIGNS)), draw.choice([-1.0, 1.0], (SLOTS, SIGNS))


def context_vectors(docs: DataFrame) -> np.ndarray:
    """One vector per slot: its neighbours' random vectors summed over all documents, to unit length."""
    places, signs = random_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total, waiting, size = _Words(), np.zeros(SLOTS * WIDTH), [], 0
        gap = np.full(REACH * 2, -1, dtype=np.int64)

        def add() -> None:
            units = np.concatenate(waiting)
            for offset in range(1, REACH * 2 + 1):
                for slot, other in ((units[offset:], units[:-offset]), (units[:-offset], units[offset:])):
                    real = (slot >= 0) & (other >= 0)
                    slot, other = slot[real] * WIDTH, other[real]
                    for i in range(SIGNS):
                        np.add(total, np.bincount(slot + places[other, i], signs[other, i], SLOTS * WIDTH), out=total)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                waiting += [_units(text, memo), gap]
                size += len(waiting[-2])
                if size >= CHUNK_WORDS:
                    add()
                    waiting, size = [], 0
        if waiting:
            add()
        table = total.reshape(SLOTS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *(pa.array(table[used, i].astype(np.float32)) for i in range(WIDTH))],
            names=["slot", *(f"v{i}" for i in range(WIDTH))],
        )

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(
        count, "slot int, " + ", ".join(f"v{i} float" for i in range(WIDTH))
    )
    vectors = np.zeros((SLOTS, WIDTH), dtype=np.float32)
    for row in parts.groupBy("slot").agg(*[F.sum(f"v{i}") for i in range(WIDTH)]).collect():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(units: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors, the mean's length, how often two of the text's words
    are the same, and the logarithm of the number of words."""
    if not len(units):
        return np.zeros(FEATURES, dtype=np.float32)
    count = np.bincount(units, minlength=SLOTS)
    slots = np.flatnonzero(count)
    weight, held = count[slots] / len(units), vectors[slots]
    mean = weight @ held
    spread = np.sqrt(np.maximum(weight @ (held * held) - mean * mean, 0))
    return np.concatenate([mean, spread, [np.linalg.norm(mean), np.sqrt(weight @ weight), np.log1p(len(units) / 2) / 8]]).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features) of every document row; zeros for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Words()
        for batch in batches:
            made = [pooled(_units(t, memo), shared.value).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "features": pa.array(made, type=pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        pool, "doc_id long, features binary"
    )


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> Callable[[np.ndarray], np.ndarray]:
    """Train the network and its temperature; returns a function from features to probabilities.

    With labels of one kind only, or none, every probability is the share of label
    1 (a half without labels).
    """
    if len(np.unique(y)) < 2:
        constant = float(y.mean()) if len(y) else 0.5
        return lambda rows: np.full(len(rows), constant)
    draw = np.random.default_rng(11)
    order = draw.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    center, scale = x[used].mean(0), x[used].std(0) + 1e-6
    near = lambda rows: np.clip((rows - center) / scale, -5, 5)  # texts unlike any labelled one stay in known ground
    z = near(x)
    net = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
           draw.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    batch = 128
    for _ in range(max(epochs, 3000 * batch // len(used))):
        for rows in np.array_split(draw.permutation(used), max(1, len(used) // batch)):
            layer = np.maximum(z[rows] @ net[0] + net[1], 0)
            error = (_sigmoid(layer @ net[2] + net[3]) - y[rows]) / len(rows)
            back = np.outer(error, net[2]) * (layer > 0)
            slopes = [z[rows].T @ back + 1e-4 * net[0], back.sum(0), layer.T @ error + 1e-4 * net[2], error.sum(keepdims=True)]
            step += 1
            for p, m, v, g in zip(net, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logit = lambda rows: np.maximum(near(rows) @ net[0] + net[1], 0) @ net[2] + net[3]
    temperature = 1.0
    if len(held):
        raw = logit(x[held])
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(y[held] > 0, -raw, raw) / t).mean() for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
    return lambda rows: _sigmoid(logit(rows) / temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """(doc_id, score) for every document row; the score is the probability of label 1.

    ``labels`` has doc_id and label (0 or 1); other values and nulls teach nothing,
    and of each document's labels all count.  Only the text is an input of the score.
    """
    spark = docs.sparkSession
    held = stored(spark, document_vectors(docs, context_vectors(docs)), "document-vectors")
    known = (
        labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labels)
    )
    taught = held.join(F.broadcast(known), "doc_id").select("features", "label").collect()
    x = np.frombuffer(b"".join(r["features"] for r in taught), dtype=np.float32).reshape(-1, FEATURES).astype(np.float64)
    model = fit_network(x, np.array([r["label"] for r in taught], dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(model(rows.astype(np.float64)))})

    return held.mapInArrow(score, "doc_id long, score double")


