"""Exact near-duplicate groups: a metric-space join on the Jaccard distance of word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
0.75, a distance of at most RADIUS.  Nearly all pairs of documents are at distance
1, where distances to a few global pivots tell nothing apart, so regions form
around the pivots that can matter to a document.  Sets are ordered from rare to
common shingles; linked sets share one of the first quarter of theirs.  Each such
shingle opens a region, the documents holding it there, with one of them as its
pivot.  A document near several pivots is replicated into their regions.  Where a
shingle stands in two sets bounds what they share from there on, so a pair meets only
in regions where enough can follow.

In a region every document is measured against the pivot.  What lies within the
radius joins the pivot's component, so a group of copies needs one comparison
each.  Regions left with several components are joined again.  Where few documents
lie outside the largest component, these are paired with the region, and the
triangle inequality rules out pairs whose distances to the pivot differ by more than
the radius.  Other regions go on around further pivots.  Sets that share a passage stand
together in a region for each of its shingles; past the first pivots a pair is looked at
only where the shingles before differ, which holds where it first meets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestload.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = (3, 4)
RADIUS = 0.25
PIVOTS = 64
DRAWS = 1 << 31
PAIRWISE_OUTSIDE = 512
CHUNK_SHINGLES = 1 << 20
COMMON_SHINGLES = 1 << 19
SEEN_SETS = 1 << 17
BLOCK_BYTES = 1 << 20
PROFILE = 128  # classes of shingles that a set's profile counts
MARKS = 1 << 24
LONG_WORD = 64  # bytes; longer words are hashed one by one

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

# Odd multipliers for the words of a shingle in order, and of the final mixing.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(30))) * _MIX[0]
    numbers = (numbers ^ (numbers >> np.uint64(27))) * _MIX[1]
    return numbers ^ (numbers >> np.uint64(31))


def _word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The place and the 64-bit hash of every word of a text, hashed eight bytes at a time for all words together."""
    padded = text + bytes(8)
    inside = ~_SPACE[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = _mixed(lengths.astype(np.uint64))
    some = np.arange(len(starts))
    for first in range(0, LONG_WORD, 8):
        some = some[lengths[some] > first]
        if not len(some):
            break
        piece = eights[starts[some] + first] & _FIRST_BYTES[np.minimum(lengths[some] - first, 8)]
        hashes[some] = _mixed(hashes[some] ^ piece)
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = text[starts[i]:starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return starts, hashes


def _shingles(words: np.ndarray, span: int) -> np.ndarray:
    """Hashes of all runs of ``span`` words."""
    total = words[:len(words) - span + 1] * _PLACES[0] + np.uint64(span)
    for i in range(1, span):
        total += words[i:len(words) - span + 1 + i] * _PLACES[i]
    return _mixed(total)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles.

    A text of fewer words than a shingle is one shingle; one without words has none.
    Texts are hashed together in blocks, a longer text alone; only a block's texts are
    taken out of the Arrow column at a time.
    """
    at = 0
    while at < len(texts):
        block, ends, size = [], [], 0
        while at < len(texts) and (not block or size < BLOCK_BYTES):
            block.append(texts[at].as_py() or b"")
            size += len(block[-1]) + 1
            ends.append(size)
            at += 1
        starts, hashes = _word_hashes(b"\n".join(block).lower())
        runs = _shingles(hashes, SHINGLE_WORDS) if len(hashes) >= SHINGLE_WORDS else hashes[:0]
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            if last - first >= SHINGLE_WORDS:
                found = np.sort(runs[first:last - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield _shingles(hashes[first:last], last - first) if last > first else hashes[:0]
            first = last


def _set_id(shingles: np.ndarray) -> int:
    """64-bit id of a set; 0 for the empty one."""
    if not len(shingles):
        return 0
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) or 1


def _summaries(docs: DataFrame) -> DataFrame:
    """A row (doc_id, set_id, n, profile) for each document, and rows (shingle, n) for shingles that several texts share.

    Shared shingles are counted within chunks of about a million, so a task's
    memory is bounded and what is common in the corpus shows in many chunks.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = {}, 0

        def shared() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(list(chunk.values())), return_counts=True)
            several = counts > 1
            found = values[several].view(np.int64)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.nulls(len(found), pa.int64()), "set_id": pa.nulls(len(found), pa.int64()),
                "shingle": pa.array(found), "n": pa.array(counts[several].astype(np.int64)),
                "profile": pa.nulls(len(found), pa.list_(pa.int8())),
            })

        for batch in batches:
            sets, counts, profiles = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sets.append(_set_id(shingles))
                counts.append(len(shingles))
                profiles.append(np.minimum(np.bincount((shingles % PROFILE).astype(np.int64), minlength=PROFILE), 127).astype(np.int8))
                if sets[-1] not in chunk:
                    chunk[sets[-1]] = shingles
                    size += len(shingles)
                if size >= CHUNK_SHINGLES:
                    yield shared()
                    chunk, size = {}, 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "set_id": pa.array(sets, pa.int64()),
                "shingle": pa.nulls(len(sets), pa.int64()), "n": pa.array(counts, pa.int64()),
                "profile": pa.array(profiles, pa.list_(pa.int8())),
            })
        if chunk:
            yield shared()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        summarise, "doc_id long, set_id long, shingle long, n long, profile array<tinyint>"
    )


def _regions(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(shingle, set_id, n, rest): the first quarter of every set, common shingles last.

    ``rest`` counts the set's shingles from this one on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def first_quarter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = shared.value, set()
        for batch in batches:
            keys, sets, sizes, rests = [], [], [], []
            for shingles in shingle_sets(batch.column(0)):
                set_id = _set_id(shingles)
                if not len(shingles) or set_id in seen:
                    continue
                if len(seen) >= SEEN_SETS:
                    seen.clear()
                seen.add(set_id)
                n = len(shingles)
                length = n - (SIMILARITY[0] * n + SIMILARITY[1] - 1) // SIMILARITY[1] + 1
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    shingles = shingles[np.argsort(frequent[at] == shingles, kind="stable")]
                keys.append(shingles[:length])
                sets.append(np.full(length, set_id, dtype=np.int64))
                sizes.append(np.full(length, n, dtype=np.int32))
                rests.append(np.arange(n, n - length, -1, dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_pydict({
                    "shingle": pa.array(np.concatenate(keys).view(np.int64)),
                    "set_id": pa.array(np.concatenate(sets)), "n": pa.array(np.concatenate(sizes)),
                    "rest": pa.array(np.concatenate(rests)),
                })

    return docs.select(F.col("text").cast("binary")).mapInArrow(first_quarter, "shingle long, set_id long, n int, rest int")


def _mark(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of at least the documents whose doc_id is wanted.

    The wanted documents are marked in a bit map of fixed size, so that no text is
    shuffled to find them.  Documents that share a mark come along.
    """
    marks = wanted.select(_mark(F.col("doc_id")).alias("mark")).groupBy(F.floor(F.col("mark") / 32).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark % 32 as int))")).alias("bits")
    ).toArrow()
    words = np.zeros(MARKS // 32, dtype=np.uint32)
    words[marks.column(0).to_numpy()] = marks.column(1).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(0).to_numpy()
            marked = np.flatnonzero(shared.value[mark // 32] >> (mark % 32).astype(np.uint32) & 1)
            for i in range(0, len(marked), 250):
                made = list(shingle_sets(batch.column(1).take(pa.array(marked[i:i + 250]))))
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array([_set_id(x) for x in made], pa.int64()),
                    "shingles": pa.array([x.view(np.int64) for x in made], pa.list_(pa.int64())),
                })

    return docs.select(_mark(F.col("doc_id").cast("long")), F.col("text").cast("binary")).mapInArrow(
        cut, "set_id long, shingles array<long>"
    )


def _measured(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The distance of each pair (a, b) that may be linked.

    Profiles come first: their counts differ by no more than the sets do, which
    rules out most pairs that only share a passage, exactly and without the sets.
    """
    spark = docs.sparkSession
    of = lambda side: sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "doc_id", "n", "profile")])
    apart = F.aggregate(
        F.zip_with("profile_a", "profile_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda total, x: total + x
    )
    near = stored(spark, (
        pairs.join(of("a"), F.col("a") == F.col("set_id_a")).join(of("b"), F.col("b") == F.col("set_id_b"))
        .where(apart * (2 * SIMILARITY[1] - 1) <= F.col("n_a") + F.col("n_b")).select("a", "b", "doc_id_a", "doc_id_b")
    ), "near-pairs")
    wanted = near.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id"))
    # Both joins read one exchange of the sets, so these are cut and written once.
    shingles = _shingles_of(docs, wanted).repartition("set_id")
    left = shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return near.select("a", "b").join(left, "a").join(right, "b").select(
        "a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("either")
    ).select("a", "b", (1 - F.col("both") / F.col("either")).alias("distance"),
             (F.col("both") * SIMILARITY[1] >= F.col("either") * SIMILARITY[0]).alias("linked")).distinct()


def _can_link(x: str, y: str) -> Column:
    """Whether two sets can be similar enough if the region's shingle is the first that they share."""
    shared = F.least(f"{x}.rest", f"{y}.rest")
    return shared * (SIMILARITY[0] + SIMILARITY[1]) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * SIMILARITY[0]


def _meet_here(x: str, y: str) -> Column:
    """False where two sets also share the region before this one, in which they are looked at."""
    return ~F.coalesce(F.col(f"{x}.before") == F.col(f"{y}.before"), F.lit(False))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component), the smallest node reachable, for every node of links (a, b).

    Every round gives a node the smallest label among its neighbours and then that
    label's own label, so long chains shorten by half or more each time.
    """
    spark = links.sparkSession
    edges = stored(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(spark, edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("lower"))
        lowered = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "lower").alias("lower")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        after = stored(spark, lowered.join(jump, F.col("lower") == F.col("via")).select(
            "node", "before", F.least("lower", "further").alias("component")
        ), "labels")
        labels = after.select("node", "component")
        if after.where(F.col("component") < F.col("before")).isEmpty():
            return labels


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Labels (node, component) after adding links (a, b).

    Links between the same two components count once, so a group that has come
    together costs no more than one link for each document that joins it.
    """
    if labels is None:
        return connected_components(links)
    of = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")
    ).where("a != b").distinct()
    joined = connected_components(between)
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(links.sparkSession, labels.join(moved, "component", "left").select(
        "node", F.coalesce("into", "component").alias("component")
    ).union(joined.join(labels.select("node"), "node", "left_anti")), "labels")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document row.

    Components are exact: each holds all documents that links reach from one of
    them, and its id is their smallest doc_id.  A document without words has an
    empty set and is alone.  Rows repeating a doc_id or text are documents like any
    others.  Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    summaries = stored(spark, _summaries(docs), "shingle-sets")
    of_docs = summaries.where("set_id is not null").select("doc_id", "set_id", "n")
    common = (
        summaries.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    )
    common = np.sort(common.column(0).to_numpy().astype(np.int64).view(np.uint64))

    # One exchange by shingle serves the count of a region's sets and the join with it.
    held = _regions(docs, common).repartition("shingle")
    most = F.max(F.col("rest") * (SIMILARITY[0] + SIMILARITY[1]) - F.col("n") * 2 * SIMILARITY[0])
    several = held.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), most.alias("most"))
    # The smaller set of a linked pair has its first shared shingle where ``most`` is not negative.
    several = several.where("low < high and most >= 0").select("shingle")
    in_order = Window.partitionBy("set_id").orderBy(F.desc("rest"))
    members = stored(spark, held.join(several, "shingle").distinct().withColumn("before", F.lag("shingle").over(in_order)), "regions")

    sets = stored(spark, summaries.where("n > 0 and set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("profile").alias("profile")
    ), "sets")

    labels, level = None, 0
    members = members.withColumn("pivot_distance", F.lit(None).cast("double"))
    while True:
        labelled = members.withColumn("component", F.col("set_id")) if labels is None else members.join(
            labels, F.col("set_id") == F.col("node"), "left"
        ).withColumn("component", F.coalesce("component", "set_id")).drop("node")
        parts = labelled.groupBy("shingle", "component").agg(F.count("*").alias("size"))
        regions = parts.groupBy("shingle").agg(
            F.sum("size").alias("members"), F.max("size").alias("largest"), F.max_by("component", "size").alias("main")
        ).where("largest < members")
        if level == 0:
            regions = regions.join(labelled.groupBy("shingle").agg(
                F.min_by("set_id", F.xxhash64("set_id")).alias("first")), "shingle")
            is_pivot = F.col("set_id") == F.col("first")
        else:
            # About PIVOTS documents of each region, drawn anew at every level, four times as many
            # each time, so that a region of many unlike documents ends after a few levels.  Regions
            # of the same documents draw the same ones, so their pairs are measured once.
            wanted = PIVOTS << min(2 * (level - 1), 24)
            draw = F.pmod(F.xxhash64("set_id", F.lit(level)), F.lit(DRAWS))
            is_pivot = draw / DRAWS * F.col("members") < wanted
        rows = stored(spark, labelled.join(regions, "shingle").withColumn("is_pivot", is_pivot), f"level-{level}")
        if rows.isEmpty():
            break
        outside = F.col("members") - F.col("largest")
        around = rows.where((outside > PAIRWISE_OUTSIDE) | F.lit(level == 0))
        paired = rows.where((outside <= PAIRWISE_OUTSIDE) & F.lit(level > 0))
        x, y = around.alias("x"), around.where("is_pivot").alias("y")
        pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                       & _can_link("x", "y") & (F.lit(level == 0) | _meet_here("x", "y"))
                       ).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        # Of each pair at least one lies outside the region's main component.
        x, y = paired.where("component != main").alias("x"), paired.alias("y")
        apart = F.abs(F.col("x.pivot_distance") - F.col("y.pivot_distance"))
        pairs = pairs.union(
            x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & _can_link("x", "y") & _meet_here("x", "y") & (F.coalesce(apart, F.lit(0.0)) <= RADIUS + 1e-9))
            .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b"))
        )
        measured = stored(spark, _measured(pairs.distinct(), sets, docs), f"distances-{level}")
        labels = _merged(labels, measured.where("linked").select("a", "b"))
        # Pivots have met their whole region; the others go on, with their distance to its first pivot.
        members = around.where("not is_pivot")
        if level == 0:
            distances = measured.select(F.col("a").alias("set_id"), F.col("b").alias("first"), F.col("distance").alias("pivot_distance"))
            members = members.drop("pivot_distance").join(distances, ["set_id", "first"], "left")
        members = members.select("shingle", "set_id", "n", "rest", "before", "pivot_distance")
        level += 1

    if labels is None:
        labels = spark.createDataFrame([], "node long, component long")
    firsts = sets.select("set_id", F.col("doc_id").alias("first_doc")).join(
        labels, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    groups = firsts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_sets = firsts.join(groups, "component").select("set_id", "component_id")
    return of_docs.join(of_sets, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
