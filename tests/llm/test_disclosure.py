import re

from pyspark.sql import functions as F

from nestload.llm.disclosure import entity_spans, sanitise
from tests.llm.rows import DOC_SCHEMA, corpora

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def expected(text):
    valid = {
        "email": lambda v: True,
        "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v: 13 <= sum(map(str.isdigit, v)) <= 19 and luhn(v),
        "phone": lambda v: 9 <= sum(map(str.isdigit, v)) <= 15,
    }
    return [(k, m.start(), m.end(), m.group()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid[k](m.group())]


# Made-up personal data, with near misses and matches that touch each other.
MADE_UP = [
    "a@b.c@d.e a@b.c_x@y.zz .@-.-- x@y q@r@s.tt é@é.de jo.e+x%1@mail-1.example.org.",
    "1.2.3.4.5.6.7.8 300.1.2.3 001.02.3.255 1.2.3 99.99.99.99.",
    "4111 1111 1111 1111, 4111-1111-1111-1112 0000000000000 5500005555555559 12 4111111111111111 3",
    "+1 (555) 555-0100 ++44 20 7946 0958. +1 +12345678 +1234567890123456 +49.30.1234567)",
    "😀 x@y.zz 😀 1.1.1.1 é 😀 +1 555 555 0100",
    "1" * 3000 + " " + "a." * 3000 + "@" + "b." * 3000 + "c",
]


def test_spans_equal_brute_force(spark):
    made = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(MADE_UP)], DOC_SCHEMA)
    for name, docs in [("personal", made), *corpora(spark)]:
        texts = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
        found = sorted((r["doc_id"], [tuple(s) for s in r["entities"]]) for r in sanitise(docs).collect())
        assert found == [(i, expected(t)) for i, t in texts], name


def test_a_term_seen_only_beside_an_entity_is_masked_with_it(spark):
    beside = [f"Zorbulon ({i}) wrote from zed@example.org about item {w}" for i, w in enumerate(["lamps", "chairs", "doors", "roofs"])]
    other = [f"someone wrote from home about {w}" for w in ["lamps", "chairs", "doors", "roofs"] * 20]
    rows = [(i, f"{t}\nline {i} about nothing", "", "", 0) for i, t in enumerate(beside + other)]
    found = {r["doc_id"]: r for r in sanitise(spark.createDataFrame(rows, DOC_SCHEMA)).collect()}
    assert found[0]["text"] == "[term] (0) wrote from [email] about item lamps\nline 0 about nothing".replace("item", "[term]")
    assert not any(found[i]["terms"] for i in range(4, len(rows)))


def test_copies_of_a_document_reveal_nothing(spark):
    rows = [(i, "Zorbulon wrote from zed@example.org", "", "", 0) for i in range(30)]
    assert not sanitise(spark.createDataFrame(rows, DOC_SCHEMA)).where(F.size("terms") > 0).count()


def test_a_revealing_term_is_masked_in_documents_without_the_entity(spark):
    # Made-up names and address.
    beside = [f"Zorbulon wrote from zed@example.org about {w}" for w in ["lamps", "chairs", "doors", "roofs"]]
    other = [f"someone wrote from home about {w} {i}" for i, w in enumerate(["lamps", "chairs", "doors", "roofs"] * 50)]
    rows = [(i, t, "", "", 0) for i, t in enumerate([*beside, *other, "we met ZORBULON at home"])]
    found = {r["doc_id"]: r for r in sanitise(spark.createDataFrame(rows, DOC_SCHEMA)).collect()}
    assert found[len(rows) - 1]["text"] == "we met [term] at home"
    assert found[0]["text"] == "[term] wrote from [email] about lamps"
    assert not any(found[i]["terms"] for i in range(4, len(rows) - 1))


def test_contexts_are_documents_and_not_lines(spark):
    # A made-up signature, the name on the line above the address.
    signed = [f"about {w}\nZorbulon\nzed@example.org" for w in ["lamps", "chairs", "doors", "roofs"]]
    other = [f"about {w} {i}" for i, w in enumerate(["lamps", "chairs", "doors", "roofs"] * 20)]
    rows = [(i, t, "", "", 0) for i, t in enumerate(signed + other)]
    found = {r["doc_id"]: r for r in sanitise(spark.createDataFrame(rows, DOC_SCHEMA)).collect()}
    assert found[0]["text"] == "about lamps\n[term]\n[email]"
    assert not any(found[i]["terms"] for i in range(4, len(rows)))


def test_text_with_very_many_matches(spark):
    text = " ".join(f"a{i}@example.org é" for i in range(100_000))  # made-up addresses
    docs = spark.createDataFrame([(text,)], "text string")
    row = docs.select(entity_spans(F.col("text")).alias("found")).select(
        F.transform("found", lambda s: s["start"]).alias("starts"), F.transform("found", lambda s: s["stop"]).alias("stops")
    ).first()
    wanted = [m.span() for m in re.finditer(PATTERNS["email"], text)]
    assert list(zip(row["starts"], row["stops"], strict=True)) == wanted
