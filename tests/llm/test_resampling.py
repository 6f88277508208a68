import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from nestload.llm import jobs
from nestload.llm.resampling import resample
from tests.llm.rows import corpora


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent=5, min_words=20):
    found = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for i, n_words, f in found:
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    drawn = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(drawn[:percent * len(drawn) // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def test_equals_brute_force(spark):
    target = ["the made-up target has ordinary words", "und ein paar Wörter mehr", None, ""]
    for name, docs in corpora(spark):
        texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
        wanted = spark.createDataFrame([(t, 1) for t in target + [t for _, t in texts[20:25]]], "text string, score int")
        found = resample(docs.withColumn("rank", F.lit("clash")), wanted, percent=30)
        assert sorted(map(tuple, found.collect())) == expected(texts, [r["text"] for r in wanted.collect()], 30), name


def test_repeated_keys_null_keys_and_no_target(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (None, None)], "doc_id long, text string")
    found = resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert {r["n_features"] for r in found if r["rank"]} == {25 + 24 + 23}


def test_too_many_buckets(spark):
    with pytest.raises(ValueError):
        resample(spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("a",)], "text string"), buckets=1 << 17)


def test_job_columns(spark, tmp_path):
    texts = [(i, f"Some {'rather ' * i} made-up TEXT number {i}, é! " * 5) for i in range(60)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", "rather rather made up")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.target_sample(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == [(r[0], *r[2:]) for r in expected(texts, ["rather rather made up"])]
