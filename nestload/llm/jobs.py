"""One function per corpus job: (spark, tables_dir) -> DataFrame over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm import (
    disclosure,
    html_text,
    jaccard_join,
    line_dedup,
    mixing,
    phrase_index,
    quality,
    resampling,
    sharding,
    token_counts,
    training_order,
    vector_search,
)
from nestload.sources.tables import read_table

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, by exact inner product, of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.whole_vector(F.col("embedding")).alias("vector")
    )
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix weighted by source takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard after adding one more."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    return sharding.assign_shards(docs, "doc_id", SHARDS, ("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that repeat ten-word windows of benchmark items."""
    found = phrase_index.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that at least five documents share."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    found = disclosure.sanitise(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in disclosure.PATTERNS],
        F.sha2(listed(F.col("entities")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("entities", "terms")).alias("spans"),
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in training order, one row per fixed-stride shard."""
    return training_order.training_order(read_table(spark, tables_dir, "documents"))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of all documents drawn for being like the benchmark texts, and everybody's scores."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it overruns a model's context."""
    docs = read_table(spark, tables_dir, "documents").select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc"), "text"
    )
    return token_counts.count_tokens(docs, key="doc", with_steps=False).select(
        "doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )
