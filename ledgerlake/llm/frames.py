"""Small helpers the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.store import new_run_folder

BLOCK_BITS = 32_768  #: bits of a bitmap that Spark builds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Later steps then survive lost executors without repeating earlier ones.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_be_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``likely``: whether ``doc_id`` can be one of ``ids``.

    No id among them is missed, but about one in eight of the others is taken for one. So only
    likely rows need an exact join, and all other texts stay where they are. Ids are kept
    as single bits, eight for each id, which are few enough to broadcast.
    """
    ids = saved(ids.select("doc_id").where("doc_id is not null").distinct(), "ids")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(8 * max(1, ids.count())))
    block, at = F.floor(bit / BLOCK_BITS).alias("block"), F.pmod(bit, F.lit(BLOCK_BITS)).alias("at")
    bits = ids.select(block, at).groupBy("block").agg(F.bitmap_construct_agg("at").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = docs.select(F.struct(*docs.columns).alias("row"), block, at).join(F.broadcast(bits), "block", "left")
    likely = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(at % 8 as int))")) != 0, F.lit(False))
    return found.select("row.*", likely.alias("likely"))


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, limit: int) -> DataFrame:
    """Texts with a 0/1 label, as ``doc_id, text, label``: at most ``limit`` labels.

    Labels are taken in the order of a hash of their ``doc_id``, so the choice is
    the same on every run. Their number is bounded, so they are broadcast and only
    the chosen texts are worked on.
    """
    label = F.col(target).try_cast("int")
    chosen = (labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def hash_share(column: Column | str, parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that depends on the value alone."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
