import numpy as np
from pyspark.sql import functions as F

from nestload.llm.quality import fit_network, score_quality
from tests.conftest import tables_dir
from tests.llm.rows import DOC_SCHEMA


def test_held_out_accuracy(spark):
    tables = tables_dir("sf0.01")
    docs = spark.read.parquet(tables + "/documents.parquet")
    labels = spark.read.parquet(tables + "/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, labels.where("doc_id % 3 <> 1"))
    held = scores.join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    good, bad = ([r["score"] for r in held if r["label"] == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in held]) > 0.95


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "", "", 0), (1, "", "", "", 0), (None, "word " * 9, "", "", 0), (4, "x" * 100_000, "", "", 0)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    none = spark.createDataFrame([(1, None), (None, 1), (1, 7)], "doc_id long, label int")
    assert [r["score"] for r in score_quality(docs, none).collect()] == [0.5] * 4
    some = spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, label int")
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, some).collect())
    assert score_quality(docs.limit(0), some).count() == 0


def test_probabilities_are_calibrated():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(6000, 4))
    y = (draw.random(6000) < 1 / (1 + np.exp(-x[:, 0]))).astype(float)
    score = fit_network(x[:4000], y[:4000])(x[4000:])
    for low in (0.2, 0.4, 0.6):
        inside = (score >= low) & (score < low + 0.2)
        assert abs(score[inside].mean() - y[4000:][inside].mean()) < 0.08
