"""A corpus from raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import may_be_among, saved
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack
from ledgerlake.llm.quality_rules import judged, learn_rules
from ledgerlake.llm.queries import seen_labels
from ledgerlake.llm.toxicity import fit_toxicity, toxic_passages

TOXIC = 0.7  #: probability from which a document is dropped


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the base rules nor the learned ones reject. A null text is empty, and rejected."""
    rules = learn_rules(docs, seen_labels(spark, sf_dir))
    # Packed away, so that measures can't replace columns of the same name.
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return judged(whole, rules).where("kept").select("document.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages don't make them toxic, each row judged by its own text."""
    model = fit_toxicity(docs, seen_labels(spark, sf_dir))
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return toxic_passages(whole, model, ["document"]).where(F.col("probability") < TOXIC).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each id.

    Rows without an id stay, as nothing tells what they are copies of.
    """
    groups = saved(near_duplicates(docs), "groups")
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1")
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("document"))
    marked = may_be_among(whole, ids)
    # Most texts are surely neither copies nor repeated, and are not moved.
    some = marked.where("likely").join(ids, "doc_id", "left")
    again = some.where("kept and rows > 1").dropDuplicates(["doc_id"])
    left = [marked.where("not likely"), some.where("rows is null"), again]
    return reduce(DataFrame.unionAll, [rows.select("document.*") for rows in left])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences that follow the corpus's mixture of sources."""
    return pack(docs)


STAGES = [
    ("quality_rules", good_quality),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written and read by the next.

    Rows may lack any value, repeat, or carry further columns of any name; every stage
    says what becomes of them. An empty table gives no pieces.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
