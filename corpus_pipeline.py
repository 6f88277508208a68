"""From raw documents to training shards.

Each stage takes the documents that the stage before it kept, as stored Parquet:
low quality goes, one document of each group of near duplicates stays, benchmark
passages take their documents out, sources are mixed to their weights, and the rest
becomes token ids in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm import jaccard_join, mixing, phrase_index, quality, training_order
from nestload.llm.jobs import SOURCE_WEIGHTS
from nestload.llm.storage import stored
from nestload.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, taught by all labels, does not reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rejected = quality.score_quality(docs, labels).where("score < 0.5").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates."""
    copies = jaccard_join.near_duplicate_groups(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    found = phrase_index.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, repeated or left out so that every source meets its share of the words."""
    return mixing.repeat_copies(mixing.mix_sources(docs, SOURCE_WEIGHTS)).select(*docs.columns)


def write_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fixed-stride shards of token ids in training order."""
    return training_order.training_order(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the shards of the last one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
