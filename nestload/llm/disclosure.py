"""Sanitising texts: personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A word can
disclose such an entity although the entity itself is masked: a nickname that stands
nearly always beside one address.  How much a term reveals is measured over the
corpus as its pointwise mutual information with the entity, as a share of the
entity's own information content.  The share is 1 for a term seen only beside the
entity, and 0 for an independent one.  Terms above a threshold are masked too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import stored

# Matches are leftmost and as long as possible.  The look-behinds start each one where
# its run of characters starts, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
ANY_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"[\p{L}]{3,}"
DISCLOSURE = 0.9
MIN_CONTEXTS = 3
BLOCK_MATCHES = 256
CONTEXT_SHARE = 32  # one in so many contexts is counted first
SPAN = "array<struct<kind:string,start:int,stop:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits, from the right with every second one doubled, sum to a multiple of ten."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(count.between(13, 19), passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def spans(text: Column, kind: str, pattern: Column) -> Column:
    """Every match as (kind, start, stop, value), in code points, stop exclusive.

    The pattern runs twice over the text, for the matches and for what lies between.
    Places are summed up within blocks of matches first and then over the blocks, as
    every step copies the array that it adds to.
    """
    no_spans = F.array().cast(SPAN)
    found = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between")
    )

    def one(state: Column, item: Column) -> Column:
        first = state["at"] + F.char_length(item["between"])
        stop = first + F.char_length(item["values"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), stop.alias("stop"), item["values"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def moved(by: Column, block: Column) -> Column:
        return F.transform(block, lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["stop"] + by).alias("stop"), s["value"].alias("value")
        ))

    def joined(state: Column, block: Column) -> Column:
        return F.struct(
            (state["at"] + block["at"]).alias("at"),
            F.concat(state["found"], moved(state["at"], block["found"])).alias("found"),
        )

    def placed(matches: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), no_spans.alias("found"))
        items = F.slice(F.arrays_zip(matches["values"], matches["between"]), 1, F.size(matches["values"]))
        # Through an array of one element, whose lambda variable is computed once.
        blocks = F.flatten(F.transform(F.array(items), lambda all_items: F.transform(
            F.sequence(F.lit(1), F.size(all_items), F.lit(BLOCK_MATCHES)),
            lambda i: F.aggregate(F.slice(all_items, i, BLOCK_MATCHES), start, one),
        )))
        return F.when(F.size(matches["values"]) > 0, F.aggregate(blocks, start, joined, lambda s: s["found"]))

    return F.coalesce(F.transform(F.array(found), placed)[0], no_spans)


def entity_spans(text: Column) -> Column:
    """Personal data in the text, by kind in the order of PATTERNS and then by start."""
    def of_kind(kind: str) -> Column:
        return F.filter(spans(text, kind, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))

    return F.concat(*[of_kind(kind) for kind in PATTERNS])


def _words(text: Column) -> Column:
    """The distinct words of a text outside its personal data, as written."""
    rest = F.regexp_replace(text, F.lit(ANY_ENTITY), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0)))


def revealing_words(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """(doc_id, word) for the words, as written, of terms whose disclosure of an entity reaches the threshold.

    ``docs`` has all documents, ``holders`` those with personal data and their entities.
    A term is a word in lower case.  Contexts are the distinct texts of the corpus, so
    copies of a document are no further evidence.  A term needs MIN_CONTEXTS contexts
    with the entity to be judged, and counts in every document once it reveals one.

    A term reveals an entity only up to a number of contexts.  Most words exceed it
    within a small share of the contexts already, so only the others are counted in all.
    """
    spark = docs.sparkSession
    context = F.xxhash64("text").alias("context")
    values = F.array_distinct(F.transform("entities", lambda s: s["value"]))
    near = holders.select(context, "text", values.alias("values")).dropDuplicates(["context"])
    near = stored(spark, near, "entity-contexts")
    found = near.select("context", F.explode("values").alias("value"))
    entities = stored(spark, (
        found.groupBy("value").agg(F.count("*").alias("of_value")).where(F.col("of_value") >= MIN_CONTEXTS)
    ), "entities")
    # Texts are joined once each, however many entities they hold.
    held = found.join(entities, "value").groupBy("context").agg(F.collect_list(F.struct("value", "of_value")).alias("held"))
    together = (
        near.join(held, "context")
        .select("held", F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("term"))
        .select("term", F.explode("held").alias("entity")).select("term", "entity.*")
        .groupBy("value", "of_value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= MIN_CONTEXTS)
    )
    total = stored(spark, docs.agg(F.count_distinct(F.xxhash64("text")).alias("total")), "context-count")
    most = F.col("both") * F.pow(F.col("total") / F.col("of_value"), F.lit(1 - DISCLOSURE)) * (1 + 1e-9)
    limits = stored(spark, (
        together.join(F.broadcast(total)).where(F.col("total") > F.col("of_value"))
        .groupBy("term").agg(F.max(most).alias("most"))
    ), "term-limits")

    def occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
        words = texts.select("doc_id", context, F.explode(_words(F.col("text"))).alias("word"))
        return words.withColumn("term", F.lower("word")).join(terms.select("term"), "term", "left_semi")

    def exceeding(found: DataFrame) -> DataFrame:
        counts = found.select("term", "context").distinct().groupBy("term").agg(F.count("*").alias("of_term"))
        return counts.join(limits, "term").where("of_term > most").select("term")

    frequent = exceeding(occurrences(docs.where(F.xxhash64("text") % CONTEXT_SHARE == 0), limits))
    rare = stored(spark, limits.join(frequent, "term", "left_anti"), "rare-terms")
    places = stored(spark, occurrences(docs, rare), "term-places")
    return places.join(exceeding(places), "term", "left_anti").select("doc_id", "word")


def masked(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind, as in [email]; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(
            s["stop"].alias("at"), F.concat(state["out"], before, F.lit("["), s["kind"], F.lit("]")).alias("out")
        ))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """(doc_id, entities, terms, text) of every document row, the text with all spans masked.

    ``entities`` are spans of personal data; ``terms`` those of revealing terms, also in
    documents that do not hold the entity they reveal.  A null text is an empty one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    entities, none = entity_spans(F.col("text")), F.array().cast(SPAN)
    holders = stored(spark, docs.where(F.size(entities) > 0).withColumn("entities", entities), "personal-data")
    patterns = stored(spark, revealing_words(docs, holders).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.sort_array(F.collect_set("word")), "|"), F.lit(r")(?!\p{L})")).alias("_pattern")
    ), "term-patterns")
    apart = lambda s: ~F.exists("entities", lambda e: (e["start"] < s["stop"]) & (s["start"] < e["stop"]))
    terms = F.when(F.col("_pattern").isNotNull(), F.filter(spans(F.col("text"), "term", F.col("_pattern")), apart))
    others = docs.where(F.size(entities) == 0).withColumn("entities", none)
    return holders.unionByName(others).join(patterns, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn(
        "terms", F.coalesce(terms, none)
    ).select("doc_id", "entities", "terms", masked(F.col("text"), F.concat("entities", "terms")).alias("text"))
