"""The training-data operators applied to the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_pairs,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    toxicity,
    unigram_counts,
    url_filter,
    vector_search,
    web_archives,
    whitening,
)

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, by their id, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def seen_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, over all rows."""
    items = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest_neighbours(items, items.where("id % 100 = 0"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    return table(spark, folder, "documents").select("doc_id", unigram_counts.token_count("text").alias("n_tokens"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether the base and learned rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, seen_labels(spark, folder))
    return quality_rules.judged(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through packaged web archives."""
    return web_archives.archived_pages(table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and their decoded bytes, as digests."""
    coded = table(spark, folder, "documents").select("doc_id", byte_pairs.round_trip("text").alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, with the labels' held-out third marked."""
    docs = table(spark, folder, "documents")
    model = quality_model.fit_quality(docs, seen_labels(spark, folder))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity of every document, with its toxic passages."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, seen_labels(spark, folder))
    scored = toxicity.toxic_passages(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("probability").alias("score"),
                         (F.col("probability") >= 0.7).cast("int").alias("predicted"), "passages")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding on the four leading components, with equal variance."""
    items = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitening.whitened(items)
    # A deviation beyond the range of a long comes out as null.
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
