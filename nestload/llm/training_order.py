"""Writing token ids in training order.

Texts become token ids, are joined with an end mark after each, and are cut into
sequences of one length.  A keyed Feistel permutation gives every sequence its
place in the training order, so the order needs no sort of random numbers, no
table, and is the same in every run with the same key.  Consecutive places go to
shards of fixed-stride records: sequence s lies in shard s // per_shard at byte
(s % per_shard) * stride, so a reader resumes anywhere by arithmetic.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import stored

# How byte-level BPE ranks of this vocabulary family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 8 << 20  # of text are encoded together; most of their words are repeats
END = b"\xff"  # stands for the end of a text; UTF-8 never holds this byte
# For every byte, whether it is an ASCII letter, and whether it is ASCII white space.
LETTER = bytes(chr(b).isalpha() and b < 0x80 for b in range(256))
WHITE = bytes(b in b"\t\n\v\f\r " for b in range(256))
# White space of two or three bytes, as numbers.
WIDE_WHITE = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
ROUNDS = 4


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def piece_starts(text: bytes) -> np.ndarray:
    """Where UTF-8 texts, each with its end mark, can be cut without cutting a token.

    No token goes on from an ASCII letter to another ASCII character, or from a
    character that is not white space to one that is.
    """
    data = np.frombuffer(text, np.uint8)
    letter, white = (np.frombuffer(text.translate(kind), bool) for kind in (LETTER, WHITE))
    cuts = letter[:-1] & ~letter[1:] & (data[1:] < 0x80) | white[1:] & ~white[:-1] | (data[:-1] == END[0])
    starts = np.flatnonzero(cuts) + 1
    # White space of several bytes keeps the white space after it.
    unsure = np.flatnonzero((data[starts - 1] >= 0x80) & white[starts])
    last, second, third = (data[starts[unsure] - i].astype(np.int64) for i in (1, 2, 3))
    two = second << 8 | last
    joined = np.isin(two, WIDE_WHITE) | np.isin(third << 16 | two, WIDE_WHITE)
    return np.append(0, np.delete(starts, unsure[joined]))


class Encoder:
    """Byte-pair encoding of many texts at once, which encodes each distinct piece of them one time.

    The end mark is the id after the last rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.piece_end = len(ranks) + 1
        # Drawn at random, so that no text holds these marks.
        self.marks = {uuid.uuid4().hex: len(ranks), uuid.uuid4().hex: self.piece_end}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.marks)

    def ids(self, text: str) -> np.ndarray:
        return self.marked_ids([text.encode()])[:-1]

    def marked_ids(self, texts: list[bytes]) -> np.ndarray:
        """The ids of UTF-8 texts one after another, with an end mark after each."""
        data = END.join([*texts, b""])
        starts = piece_starts(data)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        text_end, piece_end = (mark.encode() for mark in self.marks)
        distinct = piece_end.join([*pieces.dictionary.to_numpy(zero_copy_only=False), b""]).replace(END, text_end)
        ids = self.encoding.encode_to_numpy(distinct.decode(), allowed_special="all")
        ends = np.flatnonzero(ids == self.piece_end)
        known = pa.LargeListArray.from_arrays(np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends).astype(np.uint16))
        return known.take(pieces.indices).flatten().to_numpy()


def permuted(places: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to count - 1, applied to some of these numbers.

    A balanced Feistel network permutes the next power of four; what lands beyond
    ``count`` walks its cycle until it is back inside.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.blake2b(f"{key}:{i}".encode(), digest_size=8).digest(), "little")) for i in range(ROUNDS)]
    out = places.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = out >= count
    return out.astype(np.int64)


def sequences(docs: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """(part, ordinal, tokens): sequences of ``length`` ids, numbered within each part.

    Every text, also an empty one, is followed by the end mark, the id after the
    last rank; null texts are left out.  Texts are packed without a gap; end marks
    fill the last sequence of each part.  Ids are little-endian 16-bit numbers.
    """
    if len(ranks) > 0xFFFF:
        raise ValueError("the vocabulary does not fit 16-bit ids")
    shared, end = docs.sparkSession.sparkContext.broadcast(ranks), len(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, ordinal = Encoder(shared.value), TaskContext.get().partitionId(), 0
        texts, size, rest = [], 0, np.array([], dtype=np.uint16)

        def cut(tokens: np.ndarray) -> pa.RecordBatch:
            rows = tokens.reshape(-1, length)
            return pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(rows), part, dtype=np.int32)),
                "ordinal": pa.array(np.arange(ordinal, ordinal + len(rows))),
                "tokens": pa.array([r.tobytes() for r in rows], pa.binary()),
            })

        for batch in batches:
            for text in batch.column(0).to_pylist():
                texts.append(text.encode())
                size += len(texts[-1]) + 1
                if size >= CHUNK_BYTES:
                    tokens = np.concatenate([rest, encoder.marked_ids(texts)])
                    whole = len(tokens) // length * length
                    yield cut(tokens[:whole])
                    ordinal += whole // length
                    texts, size, rest = [], 0, tokens[whole:]
        tokens = np.concatenate([rest, encoder.marked_ids(texts)]) if texts else rest
        if len(tokens):
            yield cut(np.append(tokens, np.full(-len(tokens) % length, end, dtype=np.uint16)))

    return docs.where("text is not null").select("text").mapInArrow(pack, "part int, ordinal long, tokens binary")


def training_order(
    docs: DataFrame, vocabulary: str | None = None, length: int = 1024, per_shard: int = 1024, key: int = 0
) -> DataFrame:
    """One row per shard: shard, first_slot, n_sequences, stride (bytes) and payload.

    The payload holds the shard's sequences in training order, one after another.
    Every shard but the last is full.  Documents without any text give no shards.
    """
    spark = docs.sparkSession
    cut = stored(spark, sequences(docs, load_ranks(vocabulary or default_vocabulary()), length), "sequences")
    sizes = {r["part"]: r["n"] for r in cut.groupBy("part").agg(F.count("*").alias("n")).collect()}
    firsts, total = {}, 0
    for part in sorted(sizes):
        firsts[part], total = total, total + sizes[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.array([firsts[p] for p in batch.column(0).to_pylist()], dtype=np.int64) + batch.column(1).to_numpy()
            slot = permuted(at, total, key)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(slot // per_shard), "slot": pa.array(slot), "tokens": batch.column(2),
            })

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, held = None, 0, []

        def whole() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": [shard], "first_slot": [first], "n_sequences": [len(held)], "stride": [2 * length],
                "payload": pa.array([b"".join(held)], pa.binary()),
            })

        for batch in batches:
            for s, slot, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if s != shard:
                    if held:
                        yield whole()
                    shard, first, held = s, slot, []
                held.append(tokens)
        if held:
            yield whole()

    placed = cut.mapInArrow(place, "shard long, slot long, tokens binary")
    return placed.repartitionByRange("shard").sortWithinPartitions("slot").mapInArrow(
        write, "shard long, first_slot long, n_sequences long, stride long, payload binary"
    )
