import re

import pyarrow as pa
import pytest

from nestload.llm.jaccard_join import connected_components, near_duplicate_groups, shingle_sets
from tests.llm.rows import DOC_SCHEMA, corpora


def expected(rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("pairwise", [2, 512])
def test_equals_brute_force(spark, monkeypatch, pairwise):
    monkeypatch.setattr("nestload.llm.jaccard_join.PAIRWISE_OUTSIDE", pairwise)
    for name, docs in corpora(spark):
        rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
        assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == expected(rows), name


def test_copies_of_one_text_with_few_changes(spark):
    base = [f"w{i}" for i in range(30)]
    rows = [(1000 - i, " ".join(base[:i % 30] + [f"new{i // 4}"] + base[i % 30 + 1:]), "", "", 0) for i in range(150)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOC_SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected([r[:2] for r in rows])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(200, 300)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 300: 200}


def test_many_unlike_documents_around_one_passage_take_few_levels(spark, monkeypatch):
    from nestload.llm import jaccard_join

    levels, stored = [], jaccard_join.stored

    def counted(spark_, df, purpose):
        levels.append(purpose) if purpose.startswith("level-") else None
        return stored(spark_, df, purpose)

    monkeypatch.setattr(jaccard_join, "stored", counted)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    monkeypatch.setattr(jaccard_join, "PAIRWISE_OUTSIDE", 2)
    passages = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(9)]
    picked = [(a, b, c) for a in range(1, 9) for b in range(a + 1, 9) for c in range(b + 1, 9)]
    rows = [(i, " ".join(passages[p] for p in (0, *some)), "", "", 0) for i, some in enumerate(picked)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOC_SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected([r[:2] for r in rows])
    assert len(levels) <= 6


def test_words_hashed_together_are_told_apart_like_single_words():
    # Lengths around the eight bytes read at a time and around the longest word read so; made-up texts.
    words = [b"x" * n + end for n in (1, 7, 8, 9, 15, 16, 17, 63, 64, 65, 900) for end in (b"", b"\0", b"y", b"\xc3\xa9", b"\x85")]
    texts = [b"", b" \t\v", *words, b"A b\fC d e\r\nf", b" ".join(words), b"a b c d e f a b c d e"]
    found = list(shingle_sets(pa.array([*texts, None], pa.binary())))

    def plain(text):
        cut = text.lower().split()
        return {tuple(cut[i:i + 5]) for i in range(max(len(cut) - 4, min(len(cut), 1)))}

    assert [len(s) for s in found] == [len(plain(t)) for t in texts] + [0]
    assert len({s[0] for s in found[2:2 + len(words)]}) == len(set(words))
    alone = [next(shingle_sets(pa.array([t], pa.binary()))) for t in texts]
    assert all((a == b).all() for a, b in zip(alone, found))
