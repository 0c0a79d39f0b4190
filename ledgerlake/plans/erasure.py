"""Erasure of customers from every table of a store."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.store import append_manifest, shared_root, write_snapshots

BROADCAST = 1_000_000  #: most customers asked for at once that every executor gets a list of

STORED = [*[(layer, t) for layer in ("bronze", "silver") for t in sj.RAW_OF],
          *[("gold", t) for t in sj.GOLD], *[("quarantine", t) for t in sj.QUARANTINE]]


def customer_core(key: Column) -> Column:
    """What all forms of a customer's key share: ``'0x1a7'`` for ``' CUS_0x1a7 '`` and ``'CUS_cus_0x1a7'``."""
    return F.trim(F.substring_index(F.lower(key), "cus_", -1))


def erase_customers(spark: SparkSession, store: sj.Store, requests: DataFrame) -> DataFrame:
    """Delete all rows of the customers named in ``requests`` (column ``Customer_ID``, any form).

    Covers all bronze, silver, gold and quarantine tables that a store with Parquet
    bronze has. Only months that hold such a row are written anew. Up to ``BROADCAST``
    customers are sent to the tables' rows, so that no table is shuffled. Returns one row
    per table with the rows before, erased, and found on reading it again.
    """
    if store.bronze_format != "parquet":
        raise ValueError("erasure needs bronze tables stored as Parquet")
    core = customer_core(F.col("Customer_ID"))
    shared_root(spark)  # where the checkpoint goes
    requests = requests.select(core.alias("__core")).where("__core is not null").distinct().checkpoint()
    few = requests.count() <= BROADCAST
    requests = requests.withColumn("__asked", F.lit(1))
    if few:
        requests = F.broadcast(requests)
    report, run_id = [], f"erasure-{uuid.uuid4().hex[:12]}"
    for layer, table in STORED:
        path = store.path(layer, table)
        # Files are read with the columns they carry, so nothing else about a row changes.
        try:
            rows = spark.read.option("mergeSchema", True).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                continue  # this store never had the table
            raise
        marked = rows.withColumn("__core", core).join(requests, "__core", "left").drop("__core")
        months = marked.groupBy("snapshot_date").agg(F.count("*").alias("rows"), F.count("__asked").alias("asked")).collect()
        touched = [m["snapshot_date"] for m in months if m["asked"]]
        if touched:
            kept = marked.where(F.col("snapshot_date").isin(touched) & F.col("__asked").isNull()).drop("__asked")
            left = {m["snapshot_date"]: m["rows"] - m["asked"] for m in months if m["asked"]}
            write_snapshots(kept, path, touched, rebalance=not few, counts=left)
            columns = {(table, layer): kept.columns}
            append_manifest(spark, store.root, [(table, layer, left)], run_id, columns)
        report.append((layer, table, sum(m["rows"] for m in months), sum(m["asked"] for m in months),
                       spark.read.parquet(path).count()))
    return spark.createDataFrame(
        report, "layer string, table string, rows_before long, rows_erased long, rows_after long")
