import random

import pytest

from nestload.llm.spelling import count_words, spelling_forms, word_runs


def near(a, b):
    """One inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words, dominance):
    out = {}
    for w, n in words.items():
        found = [(-words[v], v) for v in words if near(w, v)]
        best = min(found, default=None)
        out[w] = (n, len(found), *((best[1], -best[0]) if best and -best[0] >= dominance * n else (None, None)))
    rows = []
    for w, (n, count, form, form_n) in out.items():
        root = w
        while out[root][2]:
            root = out[root][2]
        rows.append((w, n, count, form, form_n, root))
    return sorted(rows)


def test_equals_brute_force(spark):
    draw = random.Random(3)
    words = {"aaaa": 400, "aaaaa": 40, "aaaaaa": 4, "aaa": 4000, "a": 1}
    while len(words) < 400:
        words["".join(draw.choices("abcé", k=draw.randint(1, 7)))] = int(10 ** draw.uniform(0, 4))
    frame = spark.createDataFrame([(w, n, "extra") for w, n in words.items()], "word string, n long, root string")
    for dominance in (2, 10):
        found = spelling_forms(frame, dominance).select("word", "n", "n_near", "form", "form_n", "root")
        assert sorted(map(tuple, found.collect())) == expected(words, dominance)
    assert spelling_forms(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(frame, 1)


def test_words_of_texts(spark):
    rows = [(1, "Größe größe GRÖßE x-ray Übung2übung"), (2, None), (3, ""), (None, "größe gr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["word"] for r in word_runs(docs).collect()) == sorted(
        ["größe", "größe", "grÖße", "x", "ray", "Übung", "übung", "größe", "gr"]
    )
    assert count_words(word_runs(docs, shortest=5), 5, 2).collect() == [("größe", 3)]
