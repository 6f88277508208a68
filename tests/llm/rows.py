"""Small corpora for the tests, and documents with odd values. All texts are made up."""

from __future__ import annotations

import random

from tests.conftest import tables_dir

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Texts with near copies, exact copies, shared passages, nulls, blanks, and one very long text."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeéßx") for _ in range(draw.randint(2, 5)))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", " \t\n ", "One", "one two", "a\nb\n\nc", "x" * 5000, "😀 end of  line\r\n"]
    while len(texts) < n:
        kind, base = draw.random(), " ".join(word() for _ in range(draw.randint(3, 90)))
        old = draw.choice([t for t in texts if t])
        if kind < 0.15:
            texts.append(old)
        elif kind < 0.5:
            words = old.split(" ")
            for _ in range(draw.randint(1, 3)):
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
        elif kind < 0.65:
            texts.append(base + "\n" + passage)
        elif kind < 0.7:
            texts.append(passage.upper())
        else:
            texts.append(base)
    texts.append(" ".join(word() for _ in range(20_000)))
    return [(i * 3, t, "en", draw.choice(["a", "b", "é", None]), len(t or "")) for i, t in enumerate(texts)]


def corpora(spark):
    """Made-up rows, made-up rows with repeated rows and clashing columns, given tables, and no rows."""
    made = spark.createDataFrame(made_up_documents(), DOC_SCHEMA)
    yield "made up", made
    yield "none", made.limit(0)
    yield "given", spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet")
