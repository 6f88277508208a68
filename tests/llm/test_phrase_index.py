import re
from collections import defaultdict

from nestload.llm.phrase_index import build_index, find_contamination, find_items, term_counts
from nestload.llm.storage import stored
from tests.conftest import tables_dir
from tests.llm.rows import DOC_SCHEMA, corpora

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        for i in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item_id))
    lengths = {len(k) for k in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_equals_brute_force(spark):
    given = spark.read.parquet(tables_dir("sf0.001") + "/benchmark.parquet")
    for name, docs in corpora(spark):
        own = [(r["doc_id"], r["text"]) for r in docs.collect()]
        texts = [t for _, t in own if t]
        items = [(r["item_id"], r["text"]) for r in given.collect()] + [
            (1000 + i, t[5:200]) for i, t in enumerate(texts[::7])
        ] + [(2000, "One"), (2001, ""), (2002, None), (1000, "two words")]
        found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()) == expected(own, items), name


def test_items_in_several_blocks_and_no_items(spark, monkeypatch):
    docs = next(corpora(spark))[1]
    items = spark.createDataFrame([(i, r["text"]) for i, r in enumerate(docs.collect()[:60])], "item_id long, text string")
    whole = sorted(map(str, find_contamination(docs, items).collect()))
    monkeypatch.setattr("nestload.llm.phrase_index.ITEM_BLOCK_WORDS", 300)
    assert sorted(map(str, find_contamination(docs, items).collect())) == whole
    assert not [r for r in find_contamination(docs, items.limit(0)).collect() if r["n_hit"]]


def test_proximity_finds_words_in_any_order(spark):
    rows = [(1, "red then the green fox", "", "", 0), (2, "green one two three four five red fox", "", "", 0), (3, "red green", "", "", 0), (4, "fox", "", "", 0)]
    index = stored(spark, build_index(spark.createDataFrame(rows, DOC_SCHEMA).coalesce(1), ["fox", "green", "red"]), "index")
    found = find_items(index, [("i", ["fox", "green", "red"])], term_counts(index), slop=4)
    assert [r["row"] for r in found.collect()] == [0]


def test_items_without_an_id_count_as_hits_alone(spark):
    docs = spark.createDataFrame([(1, "one red fox", "", "", 0), (2, "none", "", "", 0)], DOC_SCHEMA)
    items = spark.createDataFrame([(None, "red fox"), (7, "one red")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect()}
    assert found == {1: (3, ["7"]), 2: (0, [])}
