from collections import defaultdict

from pyspark.sql import functions as F

from nestload.llm.line_dedup import LineRuns, drop_repeated_lines
from tests.llm.rows import DOC_SCHEMA, corpora


def expected(rows, min_length, min_docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_length and len(holders[k]) >= min_docs and max(holders[k]) != doc_id
        kept = [x for x in lines if not gone(key(x))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_equals_brute_force(spark):
    for name, docs in corpora(spark):
        for length, least in ((40, 5), (1, 2)):
            rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
            kept = drop_repeated_lines(docs.withColumn("n_lines", F.lit("clash")), length, least, batches=3)
            found = sorted((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in kept.collect())
            assert found == expected(rows, length, least), name


def test_repeated_rows_decide_alike(spark):
    line = "this made-up line is repeated by quite a few documents"
    rows = [(i, line + "\nown", "en", "a", 0) for i in (1, 2, 3, 3, 3)]
    found = drop_repeated_lines(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
    assert sorted((r["doc_id"], r["n_dropped"]) for r in found) == [(1, 1), (2, 1), (3, 0), (3, 0), (3, 0)]


def test_runs_compact_by_level_and_find_unseen_lines(spark):
    runs = LineRuns(spark, buckets=2, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, batch), (100, batch)], "line long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    totals = {r["line"]: (r["n_docs"], r["last_doc"]) for r in runs.totals().collect()}
    assert totals == {**{i: (1, i) for i in range(5)}, 100: (5, 4)}
    assert [r["line"] for r in runs.unseen(spark.createDataFrame([(3,), (7,), (100,)], "line long")).collect()] == [7]
