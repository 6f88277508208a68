"""Finding benchmark passages in a corpus with a distributed positional inverted index.

The corpus is indexed in segments: a segment holds, for a block of documents, the
positions of every indexed term, sorted by term.  A phrase is looked up from its
rarest term outwards: the term's positions, less its offset in the phrase, are
intersected with those of the next rarest, until none or all terms are done.
Segments are searched independently, each by one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestload.llm.storage import stored

# Words are runs of digits, letters a-z and anything beyond ASCII, A-Z taken as a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
SEGMENT_WORDS = 1 << 20
ITEM_BLOCK_WORDS = 500_000

SEGMENT_SCHEMA = (
    "segment string, doc_ids binary, no_ids binary, first_positions binary, n_words binary,"
    " terms array<string>, term_starts binary, positions binary"
)
MATCH_SCHEMA = "segment string, row int, item_id string, start long, stop long"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def build_index(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Positional postings of the vocabulary's terms over whole documents, one row per segment.

    A segment closes after about a million words, so only a single longer document
    makes it larger.  A null or empty text has no words; a null doc_id is kept.
    Segments are named anew in every run: store the index before using it twice.
    """
    known = docs.sparkSession.sparkContext.broadcast({w.encode(): i for i, w in enumerate(vocabulary)})
    names = [str(w) for w in vocabulary]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        ids: list[int | None] = []
        counts: list[int] = []
        found: list[np.ndarray] = []
        total = 0

        def close() -> pa.RecordBatch:
            # One unused position between documents keeps phrases from crossing them.
            lengths = np.array(counts, dtype=np.int64)
            firsts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
            term = np.concatenate([np.append(x, -1) for x in found])
            positions = np.flatnonzero(term >= 0)
            term = term[positions]
            order = np.argsort(term, kind="stable")
            present, starts = np.unique(term[order], return_index=True)
            row = {
                "segment": uuid.uuid4().hex,
                "doc_ids": np.array([i or 0 for i in ids], dtype=np.int64).tobytes(),
                "no_ids": np.array([i is None for i in ids], dtype=np.bool_).tobytes(),
                "first_positions": firsts.astype(np.int64).tobytes(),
                "n_words": lengths.tobytes(),
                "terms": [names[i] for i in present],
                "term_starts": np.append(starts, len(order)).astype(np.int64).tobytes(),
                "positions": positions[order].astype(np.int32).tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                terms = np.array([number.get(w, -1) for w in words(text)], dtype=np.int32)
                ids.append(doc_id)
                counts.append(len(terms))
                found.append(terms)
                total += len(terms) + 1
                if total >= SEGMENT_WORDS:
                    yield close()
                    ids, counts, found, total = [], [], [], 0
        if ids:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(segments, SEGMENT_SCHEMA)


SEGMENT_ARROW = pa.schema([
    ("segment", pa.string()), ("doc_ids", pa.binary()), ("no_ids", pa.binary()), ("first_positions", pa.binary()),
    ("n_words", pa.binary()), ("terms", pa.list_(pa.string())), ("term_starts", pa.binary()), ("positions", pa.binary()),
])


class Postings:
    """The postings of one segment, looked up by term."""

    def __init__(self, row: dict):
        self.terms = {t: i for i, t in enumerate(row["terms"])}
        self.starts = np.frombuffer(row["term_starts"], dtype=np.int64)
        self.positions = np.frombuffer(row["positions"], dtype=np.int32)
        self.firsts = np.frombuffer(row["first_positions"], dtype=np.int64)

    def of(self, term: str) -> np.ndarray:
        i = self.terms.get(term)
        return self.positions[:0] if i is None else self.positions[self.starts[i]:self.starts[i + 1]]

    def phrase(self, terms: Sequence[str], rarest: Sequence[int]) -> np.ndarray:
        """Positions where the phrase starts; ``rarest`` lists its offsets, rarest term first."""
        at = self.of(terms[rarest[0]]) - np.int32(rarest[0])
        for offset in rarest[1:]:
            if not len(at):
                break
            at = at[_held(at + np.int32(offset), self.of(terms[offset]))]
        return at

    def near(self, terms: Sequence[str], rarest: Sequence[int], slop: int) -> np.ndarray:
        """Positions of the rarest term with every other term at most ``slop`` words away in the document."""
        at = self.of(terms[rarest[0]])
        for offset in rarest[1:]:
            other = self.of(terms[offset])
            if not len(at) or not len(other):
                return at[:0]
            doc = np.searchsorted(self.firsts, at, "right")
            after = np.searchsorted(other, at)
            close = np.zeros(len(at), dtype=bool)
            for i in (np.maximum(after - 1, 0), np.minimum(after, len(other) - 1)):
                close |= (np.abs(other[i] - at) <= slop) & (np.searchsorted(self.firsts, other[i], "right") == doc)
            at = at[close]
        return at


def _held(wanted: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which of the wanted positions occur among sorted positions."""
    if not len(positions):
        return np.zeros(len(wanted), dtype=bool)
    return positions[np.minimum(np.searchsorted(positions, wanted), len(positions) - 1)] == wanted


def term_counts(index: DataFrame) -> dict[str, int]:
    """Occurrences of each indexed term over the corpus; at most one entry per vocabulary term."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                times = np.diff(np.frombuffer(row["term_starts"], dtype=np.int64))
                yield pa.RecordBatch.from_pydict({"term": pa.array(row["terms"], pa.string()), "n": pa.array(times)})

    totals = index.select("terms", "term_starts").mapInArrow(count, "term string, n long")
    return {r["term"]: r["n"] for r in totals.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def find_items(index: DataFrame, items: Sequence[tuple[str, list[str]]], counts: dict[str, int],
               window: int = 10, slop: int | None = None) -> DataFrame:
    """Matches of the items' windows: (segment, row, item_id, start, stop), in word positions of the document.

    A window is ``window`` consecutive words of an item, or the whole shorter item.
    Neighbouring and overlapping matches of one item come as one span.  With
    ``slop`` the words of a window may stand in any order, each at most that many
    words from its rarest one; the span is then that word's place.
    """
    phrases: dict[tuple[str, ...], set[str]] = {}
    for item_id, terms in items:
        for i in range(max(len(terms) - window, 0) + 1 if terms else 0):
            phrases.setdefault(tuple(terms[i:i + window]), set()).add(item_id)
    plans = [
        (terms, sorted(range(len(terms)), key=lambda i: counts.get(terms[i], 0)), sorted(ids))
        for terms, ids in phrases.items()
        if all(counts.get(t, 0) for t in terms)
    ]
    shared = index.sparkSession.sparkContext.broadcast(plans)

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                postings, spans = Postings(row), {}
                for terms, rarest, ids in shared.value:
                    at = postings.phrase(terms, rarest) if slop is None else postings.near(terms, rarest, slop)
                    if len(at):
                        for item_id in ids:
                            spans.setdefault(item_id, []).append((at, len(terms) if slop is None else 1))
                for item_id, found in spans.items():
                    yield _spans(row["segment"], item_id, found, postings.firsts)

    return index.select("segment", "first_positions", "terms", "term_starts", "positions").mapInArrow(search, MATCH_SCHEMA)


def _spans(segment: str, item_id: str, found: list[tuple[np.ndarray, int]], firsts: np.ndarray) -> pa.RecordBatch:
    start = np.concatenate([at for at, _ in found]).astype(np.int64)
    stop = np.concatenate([at.astype(np.int64) + n for at, n in found])
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    opens = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    start, stop = start[opens], reach[np.append(opens[1:], len(reach)) - 1]
    row = np.searchsorted(firsts, start, "right") - 1
    return pa.RecordBatch.from_pydict({
        "segment": pa.array([segment] * len(row)), "row": pa.array(row.astype(np.int32)),
        "item_id": pa.array([item_id] * len(row), pa.string()), "start": pa.array(start - firsts[row]), "stop": pa.array(stop - firsts[row]),
    })


def indexed_documents(index: DataFrame) -> DataFrame:
    """(segment, row, doc_id, n_words) of every indexed document."""

    def unpack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                ids = np.frombuffer(row["doc_ids"], dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([row["segment"]] * len(ids)),
                    "row": pa.array(np.arange(len(ids), dtype=np.int32)),
                    "doc_id": pa.array(ids, mask=np.frombuffer(row["no_ids"], dtype=np.bool_)),
                    "n_words": pa.array(np.frombuffer(row["n_words"], dtype=np.int64)),
                })

    return index.select("segment", "doc_ids", "no_ids", "n_words").mapInArrow(
        unpack, "segment string, row int, doc_id long, n_words long"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items.

    One row per document row: doc_id, n_words, n_hit (words inside an occurrence
    of an item's window), n_items and items (the matching item ids as strings, in
    order).  Items without words match nothing; rows repeating an item_id are one
    item with the windows of all.  Windows of items without an id count in n_hit
    alone.  Items are searched in blocks of a bounded
    number of words, so the benchmark may be of any size.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    blocks: list[list[tuple[str, list[str]]]] = [[]]
    room = ITEM_BLOCK_WORDS
    vocabulary: set[str] = set()
    for r in rows.toLocalIterator():
        terms = [w.decode() for w in words(r["text"])]
        if len(terms) > room and blocks[-1]:
            blocks.append([])
            room = ITEM_BLOCK_WORDS
        blocks[-1].append((r["item_id"], terms))
        vocabulary.update(terms)
        room -= len(terms)
    index = stored(spark, build_index(docs, sorted(vocabulary)), "phrase-index")
    counts = term_counts(index)
    matches = find_items(index, blocks[0], counts, window)
    for block in blocks[1:]:
        matches = matches.unionByName(find_items(index, block, counts, window))
    doc = ["segment", "row"]
    earlier = Window.partitionBy(*doc).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        matches.withColumn("from", F.greatest("start", F.max("stop").over(earlier)))
        .groupBy(*doc)
        .agg(
            F.sum(F.greatest(F.col("stop") - F.col("from"), F.lit(0))).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    found = F.coalesce("items", F.array().cast("array<string>"))
    return indexed_documents(index).join(hits, doc, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(found).cast("long").alias("n_items"), found.alias("items"),
    )
