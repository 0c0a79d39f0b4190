"""Structured Streaming versions of the layer jobs.

Raw rows land as Parquet files in a landing folder, in arrival order. Each
stream reads new files as they appear (oldest first), applies the same
bronze cut and silver or gold transform as the batch jobs, and adds the rows
to a month-partitioned table. A micro-batch writes to a folder of its own in
each month it has rows for, so a batch that is repeated after a stop replaces
what it wrote, and a late row simply lands in its own month.

The tables are those of the batch jobs, which may replace whole months of them
once a stream has stopped or waits for new files. A table's streams keep their
checkpoint for as long as the table lives: its path names their folders.

The streams keep no per-row state: the checkpoint holds offsets (file
names) only, so personal columns never reach it; they are dropped before
any sink. The bronze row audit is the one stateful stream; its state is one
counter per source and window month.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.config import DEFAULT_WINDOW, LABEL_DPD, LABEL_MOB, Window, new_columns
from ledgerlake.operators import quality as q
from ledgerlake.operators import silver as sv
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.gold import label_store
from ledgerlake.plans.store_jobs import FEATURE_TABLES, RAW_OF, SILVER, RunReport, Store, write_gold_features
from ledgerlake.sources.store import PARTITION, append_manifest, month_dir, read_store, stored_columns


def read_landing(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest files first.

    ``landing`` may be a folder or a glob of folders. ``files_per_batch``
    caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _add_rows(rows: DataFrame, table: str, part: str) -> None:
    """Add rows to their months of a table, as the folder ``part`` of each; an earlier one is replaced."""
    months = [r[PARTITION] for r in rows.select(PARTITION).distinct().collect()]  # at most the window's months

    def add(month: dt.date) -> None:
        (rows.where(F.col(PARTITION) == F.lit(month)).drop(PARTITION).hint("rebalance")
         .write.mode("overwrite").parquet(os.path.join(month_dir(table, month), part)))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(add, months))


def _start(rows: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    """Hand every micro-batch of ``rows`` to ``add``."""
    w = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _append(rows: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str, name: str,
            available_now: bool) -> StreamingQuery:
    """Add streamed rows to each of ``tables`` (path to transform), all from one read.

    A micro-batch is kept in the order of its months, so that each month's write
    finds its rows without going through all the others.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def add(batch: DataFrame, batch_id: int) -> None:
        kept = batch.sortWithinPartitions(PARTITION).persist()
        try:
            for table, transform in tables.items():
                _add_rows(transform(kept), table, f"stream-{stream}-{batch_id}")
        finally:
            kept.unpersist()

    return _start(rows, add, checkpoint, name, available_now)


def _layer_stream(transform: Callable[[DataFrame], DataFrame], spark: SparkSession, landing: str,
                  schema: T.StructType, out: str, checkpoint: str, name: str, window: Window,
                  files_per_batch: int | None, available_now: bool) -> StreamingQuery:
    raw = read_landing(spark, landing, schema, files_per_batch)
    return _append(transform(select_snapshots(raw, window)), {out: lambda rows: rows}, checkpoint, name, available_now)


def bronze_stream(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                  window: Window = DEFAULT_WINDOW, files_per_batch: int | None = None,
                  available_now: bool = True, name: str = "bronze") -> StreamingQuery:
    """Raw rows of one source to its monthly bronze table, values as delivered."""
    return _layer_stream(lambda b: b, spark, landing, schema, out, checkpoint, name, window,
                          files_per_batch, available_now)


def clickstream_silver_stream(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                              window: Window = DEFAULT_WINDOW, files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Raw clickstream rows to monthly silver clickstream, new columns included."""
    new = new_columns("feature_clickstream", schema.names)
    return _layer_stream(lambda b: sv.silver_clickstream(b, new), spark, landing, schema, out, checkpoint,
                          "clickstream_silver", window, files_per_batch, available_now)


def attributes_silver_stream(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                             window: Window = DEFAULT_WINDOW, files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Raw customer attributes to monthly silver attributes, without personal data."""
    return _layer_stream(sv.silver_attributes, spark, landing, schema, out, checkpoint,
                          "attributes_silver", window, files_per_batch, available_now)


def financials_silver_stream(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                             window: Window = DEFAULT_WINDOW, files_per_batch: int | None = None,
                             available_now: bool = True, quarantine: str | None = None) -> StreamingQuery:
    """Raw financials to monthly silver financials (rows passing every rule), new columns included.

    With ``quarantine``, the same read also keeps the other rows, as delivered, in
    a monthly table there.
    """
    new = new_columns("features_financials", schema.names)
    tables = {out: lambda rows: sv.silver_financials(rows, new)} | ({quarantine: q.financials_quarantine} if quarantine else {})
    raw = read_landing(spark, landing, schema, files_per_batch)
    return _append(select_snapshots(raw, window), tables, checkpoint, "financials_silver", available_now)


def loan_label_stream(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
                      window: Window = DEFAULT_WINDOW, mob: int = LABEL_MOB, dpd: int = LABEL_DPD,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Raw loan panel rows to label-store rows at ``mob`` months on book.

    A restated row arrives as a new row and adds a label row; nothing is
    replaced, so the result never depends on arrival order.
    """
    return _layer_stream(lambda b: label_store(sv.silver_loan_daily(b), mob, dpd), spark, landing, schema,
                          out, checkpoint, "loan_labels", window, files_per_batch, available_now)


def gold_features_stream(spark: SparkSession, store: Store, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Join the gold feature store anew for each month whose silver tables have new files.

    A financials or attributes row that arrives late thereby joins the clickstream
    rows that are already in gold. Months are replaced whole, so repeats change nothing,
    and with all columns that their silver files have, whether a stream or a batch job wrote them.
    """
    # One pattern for all tables, as those without any row have no folder yet. Batch jobs may
    # replace files after they were listed; their new files follow.
    files = (spark.readStream.schema("Customer_ID string").option("recursiveFileLookup", True)
             .option("ignoreMissingFiles", True)
             .parquet(store.path("silver", f"{{{','.join(FEATURE_TABLES)}}}")))
    month = F.regexp_extract("_metadata.file_path", f"{PARTITION}=([^/]+)", 1).cast("date")
    months = files.select(month.alias(PARTITION))

    def join(batch: DataFrame, batch_id: int) -> None:
        changed = sorted(r[PARTITION] for r in batch.distinct().collect())
        new = {t: new_columns(RAW_OF[t], stored_columns(spark, store.path("silver", t), changed)) for t in FEATURE_TABLES}
        new = {t: [c for c in names if c not in SILVER[t][1].names] for t, names in new.items()}
        report = RunReport(f"gold-stream-{batch_id}")
        write_gold_features(spark, store, changed, report, new)
        append_manifest(spark, store.root, [(t, layer, n) for (t, layer), n in report.counts.items()], report.run_id,
                        report.columns)

    return _start(months, join, checkpoint, "gold_features", available_now)


def update_feature_store(spark: SparkSession, landings: dict[str, tuple[str, T.StructType]], store: Store,
                         checkpoint: str, window: Window = DEFAULT_WINDOW, files_per_batch: int | None = None) -> None:
    """Bring silver and gold features up to date with all files that have landed, then return.

    ``landings`` holds the landing folder and schema of ``attributes``,
    ``financials`` and ``clickstream``. Progress is kept under ``checkpoint``; a
    call after a stop goes on from there.
    """
    streams = {"attributes": attributes_silver_stream, "financials": financials_silver_stream,
               "clickstream": clickstream_silver_stream}
    running = [streams[t](spark, landing, schema, store.path("silver", t), os.path.join(checkpoint, t), window,
                          files_per_batch) for t, (landing, schema) in landings.items()]
    for stream in running:
        stream.awaitTermination()
    gold_features_stream(spark, store, os.path.join(checkpoint, "gold")).awaitTermination()


def bronze_audit_stream(spark: SparkSession, landings: dict[str, tuple[str, T.StructType]], out: str,
                        checkpoint: str, window: Window = DEFAULT_WINDOW, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Running rows and latest arrival per source and window month kept by bronze.

    The four sources stream into one aggregation whose state holds one row
    per source and window month. Each micro-batch rewrites the whole (small)
    result table, so a replayed batch leaves the same table behind.
    """
    parts = []
    for source, (landing, schema) in landings.items():
        raw = read_landing(spark, landing, schema, files_per_batch).select("snapshot_date", "received_at")
        parts.append(select_snapshots(raw, window).select(F.lit(source).alias("source"), "snapshot_date",
                                                          "received_at"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("source", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("last_received_at"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out)

    w = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).queryName("bronze_audit"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_stream_table(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Read a stream's output table, in schema order."""
    return read_store(spark, out, schema)
