"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

Every batch of documents adds one run: a table of its line hashes, bucketed and
sorted by hash, with the number of documents holding each line and the largest
document id.  When a level holds ``fanout`` runs they are merged into one run of
the next level.  Runs share their bucketing, so merging and looking up are merge
joins that read the runs in order, without a shuffle of what is already stored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.storage import stored
from nestload.settings import new_run_dir

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column, min_length: int) -> Column:
    """64-bit hash of the line, stripped and with A-Z in lower case; null for a shorter key."""
    key = F.trim(line, F.lit(SPACES))
    return F.when(F.char_length(key) >= min_length, F.xxhash64(F.translate(key, UPPER, LOWER)))


class LineRuns:
    """A growing set of line hashes kept as levelled sorted runs.

    ``buckets`` is fixed for the life of the runs; choose it for their final size.
    """

    def __init__(self, spark: SparkSession, buckets: int, fanout: int = 4):
        self.spark, self.buckets, self.fanout = spark, buckets, fanout
        self.root, self.name = new_run_dir(spark, "line-runs"), f"line_runs_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        table, self.written = f"{self.name}_{self.written}", self.written + 1
        (
            run.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
            .option("path", f"{self.root}/{table}").saveAsTable(table)
        )
        return self.spark.table(table)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows whose ``line`` hash no run holds: a merge anti-join with each run."""
        return reduce(lambda rest, run: rest.join(run.select("line"), "line", "left_anti"), self.runs(), lines)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (line, doc_id) rows, one for each line that a document holds."""
        self._place(lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._write(run))
        if len(self.levels[level]) == self.fanout:
            merged = _merged(self.levels[level])
            self.levels[level] = []
            self._place(merged, level + 1)

    def totals(self) -> DataFrame:
        """(line, n_docs, last_doc) over all runs."""
        return _merged(self.runs())


def _merged(runs: list[DataFrame]) -> DataFrame:
    def merge(left: DataFrame, right: DataFrame) -> DataFrame:
        other = right.select(F.col("line").alias("l"), F.col("n_docs").alias("n"), F.col("last_doc").alias("d"))
        return left.join(other, F.col("line") == F.col("l"), "full_outer").select(
            F.coalesce("line", "l").alias("line"),
            (F.coalesce("n_docs", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_docs"),
            F.greatest("last_doc", "d").alias("last_doc"),
        )

    return reduce(merge, runs)


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5, batches: int = 4, buckets: int | None = None
) -> DataFrame:
    """Drop long lines found in at least ``min_docs`` documents from all but one of them.

    The document with the largest doc_id keeps its copies.  Returns the input's
    columns with the kept lines as ``text``, and ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of these names.  Rows are the documents:
    rows repeating a doc_id count one by one and decide alike.  Lines in documents
    without a doc_id count, and are dropped once another document keeps them.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    runs = LineRuns(spark, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), batches)

    def held(rows: DataFrame) -> DataFrame:
        hashes = F.array_distinct(F.transform(text_lines(F.col("text")), lambda x: line_hash(x, min_length)))
        return rows.select("doc_id", F.explode(F.array_compact(hashes)).alias("line"))

    for batch in range(batches):
        runs.add(held(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)))
    # Stored apart from the runs' buckets, so that a line which very many documents hold can be joined in parts.
    frequent = stored(spark, runs.totals().where(F.col("n_docs") >= min_docs).select("line", "last_doc"), "frequent-lines")
    dropped = (
        held(docs).join(frequent, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_dropped"))
    )
    lines = text_lines(F.col("text"))
    kept = F.when(F.col("_dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_dropped", line_hash(x, min_length)), F.lit(False)))
    )
    return (
        docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        .withColumns({"n_lines": F.size(lines).cast("long"), "_kept": kept})
        .withColumns({
            "n_dropped": F.col("n_lines") - F.size("_kept"),
            "text": F.array_join("_kept", "\n"),
        })
        .drop("_doc", "_dropped", "_kept")
    )
