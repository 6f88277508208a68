"""Grouping the spelling variants of words with permuterm rotations.

A word with an end mark is turned until the place of an edit comes last.  Words that
differ in one character there then share all that comes before it, and a word that
lacks the character is that beginning itself.  So sorting the rotations puts all
words one edit apart at a place into one range, whose size is bounded by the
alphabet, however common its words are.  A scan of each range gives every word its
neighbours; rare words next to far more frequent ones are variants of those.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestload.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
END = "$"  # not a letter


def ascii_lower(word: Column) -> Column:
    """Lower-case A to Z only; words without them skip the slow translation."""
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    return F.when(word.rlike("[A-Z]"), F.translate(word, upper, lower)).otherwise(word)


def word_runs(docs: DataFrame, key: str = "doc_id", shortest: int = 1) -> DataFrame:
    """(key, word): every maximal run of at least ``shortest`` letters of ``text``, A to Z lowered.

    Repeats are included; a null text has no words.
    """
    found = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0)))
    return docs.select(key, found.alias("word")).select(key, ascii_lower(F.col("word")).alias("word"))


def count_words(occurrences: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n): words with at least ``shortest`` characters that occur at least ``fewest`` times."""
    long_enough = occurrences.where(F.char_length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best): for every word with neighbours, their count and the most frequent one.

    ``words`` has one row a ``word`` with its count ``n``.  Neighbours differ in one
    inserted, deleted or replaced character.  ``best`` holds ``n`` and ``word``; among
    equally frequent neighbours it is the first in code-point order.
    """
    word, at = F.col("word"), F.col("at")
    turned = F.concat(word, F.lit(END), word)  # every rotation of the marked word lies in here
    length = F.char_length(word)
    places = words.select("word", "n", turned.alias("turned"), F.explode(F.sequence(F.lit(1), length + 1)).alias("at"))
    # A word can lack the character before any of its places, the end included ...
    lacking = places.select(
        "word", "n", F.substring("turned", at, length + 1).alias("range"), F.lit(None).cast("string").alias("edited")
    )
    # ... or have one there that others replace or lack.  Of equal characters in a row
    # any can be left out with the same result, so only the first counts as the extra one.
    having = places.where(at <= length).select(
        "word", "n", F.substring("turned", at + 1, length).alias("range"), F.substring("turned", at, F.lit(1)).alias("edited"),
    )
    members = F.collect_list(F.struct(
        F.col("n"), F.col("word"), F.col("edited").isNull().alias("lacks"),
        (F.substring("range", -1, 1) != F.col("edited")).alias("first"),
    ))
    ranges = lacking.unionByName(having).groupBy("range").agg(members.alias("members")).where(F.size("members") > 1)

    def near(one: Column, other: Column) -> Column:
        replaced = ~one["lacks"] & ~other["lacks"] & (one["word"] != other["word"])
        return replaced | (one["lacks"] & other["first"]) | (other["lacks"] & one["first"])

    scanned = ranges.select("members", F.explode("members").alias("one")).select(
        F.col("one.word").alias("word"),
        F.filter("members", lambda other: F.coalesce(near(F.col("one"), other), F.lit(False))).alias("near"),
    )
    ordered = F.transform("near", lambda other: F.struct((-other["n"]).alias("n"), other["word"].alias("word")))
    best = scanned.where(F.size("near") > 0).select("word", F.size("near").alias("found"), F.array_min(ordered).alias("best"))
    return best.groupBy("word").agg(F.sum("found").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")).alias("best")
    )


def spelling_forms(words: DataFrame, dominance: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root): the spelling that every word is a variant of.

    A word's form is its most frequent neighbour, if that occurs at least ``dominance``
    times as often; else null.  ``root`` follows the forms to the last, the word itself
    if it has none.  Counts grow from form to form, so there are no circles.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variant")
    spark = words.sparkSession
    words = stored(spark, words.select("word", "n"), "words")
    found = words.join(neighbours(words), "word", "left")
    is_form = F.col("best.n") >= dominance * F.col("n")
    forms = stored(spark, found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n"),
    ), "forms")
    # Each step doubles how many forms a link spans, so the steps are few.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = stored(spark, links.join(onward, "root", "left"), "links")
        links = longer.select("word", F.coalesce("onward", "root").alias("root"))
        if longer.where("onward is not null").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
