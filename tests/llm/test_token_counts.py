import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from nestload.llm import jobs
from nestload.llm.token_counts import (
    SPACE, Words, count_tokens, default_vocabulary, load_pieces, longest_prefix, tokens_of_prefix,
)
from tests.llm.rows import DOC_SCHEMA, corpora

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_vocabulary())


def test_every_prefix_has_the_count_of_the_library(library):
    pieces = load_pieces(default_vocabulary())
    words, draw = Words(pieces), random.Random(5)
    odd = ["", " ", "  ", "\n", "\t", " ", "é", "中", "😀", "\u0000", SPACE, "<s>", "<unk>", "<0x0A>", " " * 15, " " * 31]
    for _ in range(1500):
        parts = draw.choices(odd, k=4) + [p.replace(SPACE, " ") for p in draw.choices(list(pieces), k=5)]
        text = "".join(draw.sample(parts, k=draw.randint(0, 9)))
        counts = words.steps(text).cumsum(dtype="int64").tolist()
        assert counts == [len(library.encode(text[:n])) for n in range(1, len(text) + 1)], repr(text)


def test_counts_and_prefixes_of_documents(spark, library):
    for name, docs in corpora(spark):
        docs = docs.withColumn("n_tokens", F.lit("clash"))
        found = count_tokens(docs).select("doc_id", "n_tokens", F.size("token_steps").alias("n_chars"))
        texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
        assert sorted(map(tuple, found.collect())) == sorted((i, len(library.encode(t)), len(t)) for i, t in texts), name


def test_budgets_are_answered_from_the_steps(spark, library):
    text = "Unbelievably, some  words shrink:\nonce whole, they need fewer tokens 😀中."
    steps = count_tokens(spark.createDataFrame([(1, text, "en", "a", 0), (2, None, "en", "a", 0)], DOC_SCHEMA))
    counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
    for at in (0, 1, 7, len(text), len(text) + 5):
        found = steps.orderBy("doc_id").select(tokens_of_prefix("token_steps", at)).collect()
        assert [r[0] for r in found] == [counts[min(at, len(text))], 0]
    for budget in (0, 1, 3, 10, 1000):
        found = steps.orderBy("doc_id").select(longest_prefix("token_steps", budget)).collect()
        assert [r[0] for r in found] == [max(n for n, c in enumerate(counts) if c <= budget), 0]


def test_job_columns(spark, library, tmp_path):
    long_text = "word " * 5000
    rows = [(1, "Grüße!", "de", "a", 6), (2, None, None, None, None), (2, "", "en", "a", 0), (3, long_text, "en", "b", 0)]
    spark.createDataFrame(rows, DOC_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.token_totals(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, found.collect())) == [
        (1, 8, len(library.encode("Grüße!")), False), (2, 0, 0, False), (2, 0, 0, False),
        (3, 25000, len(library.encode(long_text)), True),
    ]
