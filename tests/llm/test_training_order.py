import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from nestload.llm.training_order import SPLIT, Encoder, default_vocabulary, load_ranks, permuted, sequences, training_order
from tests.llm.rows import corpora

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


def test_permutation_is_a_bijection_that_depends_on_the_key():
    for count in (1, 2, 3, 5, 1000, 4097):
        assert sorted(permuted(np.arange(count), count, 7)) == list(range(count))
    assert list(permuted(np.arange(1000), 1000, 7)) != list(permuted(np.arange(1000), 1000, 8))


def test_remembered_words_give_the_same_ids():
    ranks = load_ranks(default_vocabulary())
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = Encoder(ranks)
    for text in ("", " ", "a b", " a  b", "a \n b\n\n c \n", "x\t y \t z", "it's 10 €, ok!? é😀 ", "\n a", "a   b ", "<|endoftext|> it 's"):
        assert list(encoder.ids(text)) == plain.encode_ordinary(text), repr(text)


def test_texts_encoded_together_give_the_ids_of_each():
    ranks, draw = load_ranks(default_vocabulary()), random.Random(1)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    signs = [*"ab S'lt12.,!_ \n\t\r\x1c\x00éàßжт中😀", "\x85", "\xa0", "\u2003", "\u2028", "\u3000", "\u0301", "'ll", " the", " \n", "  "]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 15))) for _ in range(5000)]
    expected = [i for text in texts for i in [*plain.encode_ordinary(text), len(ranks)]]
    assert Encoder(ranks).marked_ids([text.encode() for text in texts]).tolist() == expected


def test_repeated_words_are_encoded_once():
    encoder, encoded = Encoder(load_ranks(default_vocabulary())), []

    class Watched:
        def __getattr__(self, name, real=encoder.encoding):
            return lambda text, **options: encoded.append(text) or getattr(real, name)(text, **options)

    encoder.encoding = Watched()
    ids = encoder.marked_ids([b"So many words, and more words; many more."] * 1000)
    assert len(ids) > 10_000 and sum(map(len, encoded)) < 1000


def test_texts_of_many_megabytes_are_packed_without_a_gap(spark):
    ranks, words = load_ranks(default_vocabulary()), "Some words, "
    docs = spark.range(0, 3, 1, 1).select(F.repeat(F.lit(words), 400_000).alias("text"))
    rows = sequences(docs, ranks, 1000).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == list(range(len(rows)))
    text = np.append(Encoder(ranks).ids(words * 400_000), len(ranks))
    stream = np.frombuffer(b"".join(r["tokens"] for r in rows), np.uint16)
    assert np.array_equal(stream[:3 * len(text)], np.tile(text, 3)) and set(stream[3 * len(text):]) <= {len(ranks)}
    assert len(stream) - 3 * len(text) < 1000


def test_round_trip(spark):
    ranks = load_ranks(default_vocabulary())
    plain, end = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), len(ranks)
    for _, docs in corpora(spark):
        docs = docs.coalesce(1)
        shards = sorted(training_order(docs, length=64, per_shard=10, key=3).collect())
        payload = b"".join(r["payload"] for r in shards)
        count = sum(r["n_sequences"] for r in shards)
        assert len(payload) == count * 128 and all(r["n_sequences"] == 10 for r in shards[:-1])
        assert [r["first_slot"] for r in shards] == [10 * r["shard"] for r in shards] == list(range(0, count, 10))
        order = permuted(np.arange(count), count, 3) if count else []
        stream = np.concatenate([np.frombuffer(payload[s * 128:(s + 1) * 128], np.uint16) for s in order] or [[]])
        ends = np.flatnonzero(stream == end)
        texts = [r["text"] for r in docs.collect() if r["text"] is not None]
        starts = np.append(0, ends[:len(texts)] + 1).astype(int)
        assert [plain.decode(stream[a:b - 1].astype(int).tolist()) for a, b in zip(starts, starts[1:])] == texts
