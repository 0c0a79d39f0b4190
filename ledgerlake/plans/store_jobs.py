"""Layered store jobs: backfills, month re-runs, resumes and late-row refreshes.

A store is one folder holding every layer of the data mart::

    <store>/bronze/{attributes,financials,clickstream,loan_daily}
    <store>/silver/{attributes,financials,clickstream,loan_daily}
    <store>/gold/{feature_store,label_store}
    <store>/_manifest          completion records and row counts

Every job here runs set-based: each raw source is scanned once for all the
months it refreshes, and each (layer, table) is one Spark job that replaces
exactly the requested months. A job appends its months to the manifest only
after its data has been committed, so the manifest lists complete months
only; a stopped run is resumed by redoing whatever the manifest lacks.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import DEFAULT_WINDOW, FEATURE_SOURCES, LABEL_DPD, LABEL_MOB, LOAN_SOURCE, Window, new_columns
from ledgerlake.operators import quality as q
from ledgerlake.operators.bronze import bronze_schema, select_snapshots
from ledgerlake.operators.changes import NO_ROWS, month_digests
from ledgerlake.operators.gold import GOLD_SCHEMA, LABEL_SCHEMA, gold_feature_store, label_store
from ledgerlake.operators.silver import (
    ATTRIBUTES_SCHEMA,
    CLICKSTREAM_SCHEMA,
    FINANCIALS_SCHEMA,
    LOANS_SCHEMA,
    silver_attributes,
    silver_clickstream,
    silver_financials,
    silver_loan_daily,
)
from ledgerlake.sources.raw import few_splits
from ledgerlake.sources.store import (
    append_manifest,
    read_manifest,
    read_snapshot,
    read_store,
    write_snapshots,
)

# Short table name -> raw source table.
RAW_OF = {**FEATURE_SOURCES, "loan_daily": LOAN_SOURCE}
FEATURE_TABLES = list(FEATURE_SOURCES)
LOAN_TABLES = ["loan_daily"]

SILVER = {
    "attributes": (silver_attributes, ATTRIBUTES_SCHEMA),
    "financials": (silver_financials, FINANCIALS_SCHEMA),
    "clickstream": (silver_clickstream, CLICKSTREAM_SCHEMA),
    "loan_daily": (silver_loan_daily, LOANS_SCHEMA),
}
GOLD = {"feature_store": GOLD_SCHEMA, "label_store": LABEL_SCHEMA}
# Rows a silver job drops, kept for inspection when a store asks for it.
QUARANTINE = {"financials": q.financials_quarantine, "attributes": q.attributes_quarantine}

# Rows of a month that one task joins and writes: at most about so many, and no fewer just to use another core.
ROWS_PER_PART = 500_000
LEAST_ROWS_PER_PART = 50_000

# Raw timestamps keep microseconds when bronze is stored as CSV.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass
class Store:
    """Location and options of a layered store.

    ``bronze_format`` is ``"parquet"`` or ``"csv"``. With ``quarantine`` the
    silver jobs also write the rows they drop (financial rows breaking a
    validity rule, attribute rows with an implausible age) to
    ``<store>/quarantine/<table>``, as delivered and without personal data.
    """

    root: str
    bronze_format: str = "parquet"
    quarantine: bool = False

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)


@dataclass
class RunReport:
    """Rows per (table, layer, month) written by one run, plus raw rows read.

    ``columns`` are those written per table and layer; ``changed`` names the months per
    raw source that a refresh found to differ.
    """

    run_id: str
    counts: dict[tuple[str, str], dict[dt.date, int]] = field(default_factory=dict)
    raw_rows: dict[str, int] = field(default_factory=dict)
    columns: dict[tuple[str, str], list[str]] = field(default_factory=dict)
    changed: dict[str, list[dt.date]] = field(default_factory=dict)


# ------------------------------------------------------------------ layers

def write_bronze(spark: SparkSession, raw: DataFrame, store: Store, table: str, window: Window,
                 months: list[dt.date], report: RunReport) -> None:
    """Cut one raw source into the requested bronze months in one scan, and count its rows."""
    if not months:
        return
    subset = None if set(months) == set(window.months) else months
    bronze = select_snapshots(raw, window, subset)
    # A scan that keeps all cores busy writes the months of its rows itself, so a large source isn't shuffled.
    few = few_splits(raw, spark.sparkContext.defaultParallelism)
    counts = _write(bronze, store.path("bronze", table), months, store.bronze_format, rebalance=few)
    # Not counted while writing, as a repeated scan would count twice. Parquet's footers answer this alone.
    report.raw_rows[RAW_OF[table]] = raw.count()
    report.counts[(table, "bronze")] = counts


def read_bronze(spark: SparkSession, store: Store, table: str, raw_schema: T.StructType,
                months: list[dt.date]) -> DataFrame:
    schema = bronze_schema(raw_schema)
    df = _read(spark, store.path("bronze", table), schema, store.bronze_format)
    return df.where(F.col("snapshot_date").isin(months))


def write_silver(spark: SparkSession, store: Store, table: str, raw_schema: T.StructType,
                 months: list[dt.date], report: RunReport) -> None:
    """Clean the requested bronze months of one table into silver."""
    if not months:
        return
    transform, _ = SILVER[table]
    bronze = read_bronze(spark, store, table, raw_schema, months)
    # Bronze is read month folder by month folder, so tasks are already grouped
    # by month and no second shuffle is needed before the write.
    silver = transform(bronze, new_columns(RAW_OF[table], raw_schema.names))
    counts = write_snapshots(silver, store.path("silver", table), months, rebalance=False)
    report.counts[(table, "silver")] = counts
    report.columns[(table, "silver")] = silver.columns
    if store.quarantine and table in QUARANTINE:
        rejected = QUARANTINE[table](bronze)
        report.counts[(table, "quarantine")] = write_snapshots(rejected, store.path("quarantine", table), months)


def text_columns(schema: T.StructType, names: Sequence[str]) -> T.StructType:
    """``schema`` and a text column for each of ``names`` that it lacks."""
    return T.StructType([*schema, *[T.StructField(c, T.StringType()) for c in names if c not in schema.names]])


def read_silver(spark: SparkSession, store: Store, table: str, months: list[dt.date] | None = None,
                new: Sequence[str] = ()) -> DataFrame:
    """Silver rows of a table; ``new`` names text columns that its source has begun to deliver."""
    df = read_store(spark, store.path("silver", table), text_columns(SILVER[table][1], new))
    return df if months is None else df.where(F.col("snapshot_date").isin(months))


def month_parts(rows: DataFrame) -> dict[dt.date, int]:
    """Parts of at most about ``ROWS_PER_PART`` rows for each month of a stored table, and enough to use all cores."""
    counts = {r["snapshot_date"]: r["count"] for r in rows.groupBy("snapshot_date").count().collect()}  # footers tell
    cores = math.ceil(rows.sparkSession.sparkContext.defaultParallelism / max(1, len(counts)))
    return {m: max(math.ceil(n / ROWS_PER_PART), min(cores, math.ceil(n / LEAST_ROWS_PER_PART))) for m, n in counts.items()}


def write_gold_features(spark: SparkSession, store: Store, months: list[dt.date], report: RunReport,
                        new: dict[str, list[str]] | None = None, **skew) -> None:
    """Join the requested silver months into the gold feature store.

    ``new`` names, per silver table, the columns to carry besides the declared ones.
    """
    if not months:
        return
    new = new or {}
    clickstream = read_silver(spark, store, "clickstream", months, new.get("clickstream", ()))
    gold = gold_feature_store(
        clickstream,
        read_silver(spark, store, "financials", months, new.get("financials", ())),
        read_silver(spark, store, "attributes", months),
        month_parts=month_parts(clickstream),
        **skew,
    )
    # The join has already brought the rows of a month together.
    counts = write_snapshots(gold, store.path("gold", "feature_store"), months, rebalance=False)
    report.counts[("feature_store", "gold")] = counts
    report.columns[("feature_store", "gold")] = gold.columns


def write_gold_labels(spark: SparkSession, store: Store, months: list[dt.date], report: RunReport,
                      mob: int = LABEL_MOB, dpd: int = LABEL_DPD) -> None:
    """Label the requested silver loan months into the gold label store."""
    if not months:
        return
    labels = label_store(read_silver(spark, store, "loan_daily", months), mob, dpd)
    counts = write_snapshots(labels, store.path("gold", "label_store"), months)
    report.counts[("label_store", "gold")] = counts


def _write(df: DataFrame, path: str, months: list[dt.date], fmt: str, rebalance: bool) -> dict[dt.date, int]:
    if fmt == "csv":
        df = df.withColumn("received_at", F.date_format("received_at", CSV_TIMESTAMP)) \
            if "received_at" in df.columns else df
    return write_snapshots(df, path, months, fmt, rebalance)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt != "csv":
        return read_store(spark, path, schema, fmt)
    text = T.StructType([
        T.StructField(f.name, T.StringType(), True) if f.name == "received_at" else f for f in schema.fields
    ])
    df = read_store(spark, path, text, fmt)
    if "received_at" in df.columns:
        df = df.withColumn("received_at", F.try_to_timestamp("received_at", F.lit(CSV_TIMESTAMP)))
    return df


# ------------------------------------------------------------------ runs

def run_layers(spark: SparkSession, raw: dict[str, DataFrame], store: Store, window: Window,
               bronze_months: dict[str, list[dt.date]], silver_months: dict[str, list[dt.date]],
               gold_months: dict[str, list[dt.date]], run_id: str | None = None,
               mob: int = LABEL_MOB, dpd: int = LABEL_DPD, **skew) -> RunReport:
    """Replace the given months of each (layer, table); the core of every job.

    ``raw`` maps raw table names to DataFrames. Layers run in order (all
    bronze, then all silver, then gold). The tables of one layer are
    independent, so they run as concurrent Spark jobs that share the
    cluster. Once a layer has committed, its months are recorded in the
    manifest; a stop therefore leaves only complete months recorded.
    """
    report = RunReport(run_id or uuid.uuid4().hex[:12])
    bronze = [lambda t=t, m=m: write_bronze(spark, raw[RAW_OF[t]], store, t, window, sorted(m), report)
              for t, m in bronze_months.items()]
    _run_layer(spark, store, report, "bronze", bronze)
    silver = [lambda t=t, m=m: write_silver(spark, store, t, raw[RAW_OF[t]].schema, sorted(m), report)
              for t, m in silver_months.items()]
    _run_layer(spark, store, report, "silver", silver)
    gold = []
    if "feature_store" in gold_months:
        new = {t: new_columns(RAW_OF[t], raw[RAW_OF[t]].columns) for t in FEATURE_TABLES}
        gold.append(lambda: write_gold_features(
            spark, store, sorted(gold_months["feature_store"]), report, new, **skew))
    if "label_store" in gold_months:
        gold.append(lambda: write_gold_labels(spark, store, sorted(gold_months["label_store"]), report, mob, dpd))
    _run_layer(spark, store, report, "gold", gold)
    return report


def _run_layer(spark: SparkSession, store: Store, report: RunReport, layer: str, steps: list) -> None:
    """Run one layer's table jobs side by side and record the ones that committed.

    A failing table does not stop the others; every table that committed is
    recorded before the first error is raised, so a resume redoes only what
    is missing.
    """
    if not steps:
        return
    errors = []
    if len(steps) == 1:
        try:
            steps[0]()
        except Exception as err:
            errors.append(err)
    else:
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            for f in [pool.submit(step) for step in steps]:
                err = f.exception()
                if err is not None:
                    errors.append(err)
    layers = (layer, "quarantine") if layer == "silver" else (layer,)
    done = [(table, lay, counts) for (table, lay), counts in report.counts.items() if lay in layers]
    if layer == "bronze":
        # Raw rows read are kept with the bronze records (layer raw, no month).
        done += [(table, "raw", {None: n}) for table, n in report.raw_rows.items()]
    append_manifest(spark, store.root, done, report.run_id, report.columns)
    if errors:
        raise errors[0]


def backfill_features(spark: SparkSession, raw: dict[str, DataFrame], store: Store,
                      window: Window = DEFAULT_WINDOW, run_id: str | None = None, **skew) -> RunReport:
    """Backfill bronze, silver and gold feature layers for every month of ``window``."""
    months = window.months
    per_table = {t: months for t in FEATURE_TABLES}
    return run_layers(spark, raw, store, window, per_table, per_table, {"feature_store": months}, run_id, **skew)


def backfill_labels(spark: SparkSession, raw: dict[str, DataFrame], store: Store,
                    window: Window = DEFAULT_WINDOW, mob: int = LABEL_MOB, dpd: int = LABEL_DPD,
                    run_id: str | None = None) -> RunReport:
    """Backfill bronze and silver loan panels and the label store for ``window``."""
    months = window.months
    per_table = {"loan_daily": months}
    return run_layers(spark, raw, store, window, per_table, per_table, {"label_store": months}, run_id,
                      mob=mob, dpd=dpd)


def rerun_month(spark: SparkSession, raw: dict[str, DataFrame], store: Store, month: dt.date | str,
                gold: str = "feature_store", **kw) -> RunReport:
    """Re-run every layer of one month, replacing that month only."""
    one = Window.single(month)
    tables = FEATURE_TABLES if gold == "feature_store" else LOAN_TABLES
    per_table = {t: one.months for t in tables}
    return run_layers(spark, raw, store, one, per_table, per_table, {gold: one.months}, **kw)


def resume(spark: SparkSession, raw: dict[str, DataFrame], store: Store, window: Window, run_id: str,
           gold: str = "feature_store", **kw) -> RunReport:
    """Finish a stopped run: redo every (layer, table, month) it did not complete.

    Completion comes from the manifest records of ``run_id``. A month redone
    in one layer is redone in the layers built on it, from scratch, so partial
    output left by the stop is replaced.
    """
    tables = FEATURE_TABLES if gold == "feature_store" else LOAN_TABLES
    done = completed_months(spark, store, run_id)
    months = set(window.months)
    bronze = {t: months - done.get((t, "bronze"), set()) for t in tables}
    silver = {t: (months - done.get((t, "silver"), set())) | bronze[t] for t in tables}
    gold_todo = months - done.get((gold, "gold"), set())
    for t in tables:
        gold_todo |= silver[t]
    return run_layers(spark, raw, store, window, bronze, silver, {gold: gold_todo}, run_id, **kw)


def completed_months(spark: SparkSession, store: Store, run_id: str) -> dict[tuple[str, str], set[dt.date]]:
    """(table, layer) -> months that ``run_id`` completed, from the manifest.

    The result holds one row per table, layer and month, so it is bounded by
    the window size and safe to bring to the driver.
    """
    rows = (
        read_manifest(spark, store.root)
        .where((F.col("run_id") == run_id) & F.col("snapshot_date").isNotNull())
        .select("table", "layer", "snapshot_date").distinct().collect()
    )
    out: dict[tuple[str, str], set[dt.date]] = {}
    for r in rows:
        out.setdefault((r["table"], r["layer"]), set()).add(r["snapshot_date"])
    return out


def refresh_late(spark: SparkSession, raw: dict[str, DataFrame], store: Store, window: Window,
                 received_after: dt.datetime, gold: str = "feature_store", **kw) -> RunReport:
    """Re-run only the months that received raw rows after ``received_after``.

    Bronze and silver are re-run per table for the months that table gained;
    gold for every month any of its tables gained. All rows now present are
    used, so the store ends as a fresh backfill would.
    """
    tables = FEATURE_TABLES if gold == "feature_store" else LOAN_TABLES
    late = q.late_months({RAW_OF[t]: raw[RAW_OF[t]] for t in tables}, window, received_after)
    rows = late.select("source", "snapshot_date").collect()
    per_table: dict[str, set[dt.date]] = {t: set() for t in tables}
    table_of = {RAW_OF[t]: t for t in tables}
    for r in rows:
        per_table[table_of[r["source"]]].add(r["snapshot_date"])
    gold_todo: set[dt.date] = set().union(*per_table.values())
    return run_layers(spark, raw, store, window, per_table, per_table, {gold: gold_todo}, **kw)


def changed_months(spark: SparkSession, raw: dict[str, DataFrame], store: Store, window: Window,
                   tables: list[str]) -> tuple[dict[str, list[dt.date]], dict[tuple[str, dt.date], str]]:
    """Months per table whose raw rows differ from those in the store, and each month's digest now.

    The store's digests come from the manifest. Where a month was written since it was
    last compared, they are taken from its bronze rows.
    """
    records = read_manifest(spark, store.root).where((F.col("layer") == "bronze") & F.col("snapshot_date").isNotNull())
    latest = {(r["table"], r["snapshot_date"]): r["digest"] for r in records.groupBy("table", "snapshot_date").agg(
        F.max_by(F.struct("digest"), "written_at").alias("last")).select("table", "snapshot_date", "last.digest").collect()}
    changed, digests = {}, {}
    for table in tables:
        source = raw[RAW_OF[table]]
        now = {r["snapshot_date"]: r["digest"] for r in month_digests(select_snapshots(source, window)).collect()}
        digests |= {(table, m): now.get(m, NO_ROWS) for m in window.months}
        open_months = [m for m in window.months if (table, m) in latest and latest[table, m] is None]
        if open_months:
            stored = read_bronze(spark, store, table, source.schema, open_months)
            found = {r["snapshot_date"]: r["digest"] for r in month_digests(stored).collect()}
            latest |= {(table, m): found.get(m, NO_ROWS) for m in open_months}
        changed[table] = [m for m in window.months if latest.get((table, m)) != digests[table, m]]
    return changed, digests


def refresh_changed(spark: SparkSession, raw: dict[str, DataFrame], store: Store, window: Window,
                    gold: str = "feature_store", **kw) -> RunReport:
    """Re-run only the months whose raw rows were changed, added or withdrawn since they were stored.

    For sources that are delivered whole, again and again: arrival times say nothing about
    what differs, so rows are compared by digests. Bronze and silver are re-run per table,
    gold for every month in which any of its tables changed. The report's ``changed``
    names the months. A second call on the same delivery re-runs nothing.
    """
    tables = FEATURE_TABLES if gold == "feature_store" else LOAN_TABLES
    changed, digests = changed_months(spark, raw, store, window, tables)
    todo = {t: m for t, m in changed.items() if m}
    report = run_layers(spark, raw, store, window, todo, todo, {gold: set().union(*todo.values())} if todo else {}, **kw)
    report.changed = {RAW_OF[t]: m for t, m in changed.items()}
    compared = [(t, "bronze", {m: int(digests[t, m].split("/")[0]) for m in window.months}) for t in tables]
    append_manifest(spark, store.root, compared, report.run_id, digests=digests)
    return report


# ------------------------------------------------------------------ reads

def read_gold(spark: SparkSession, store: Store, name: str = "feature_store", new: bool = False) -> DataFrame:
    """Every month of a gold table as one DataFrame, columns in gold order.

    With ``new``, columns that only some months have follow at the end, null in the
    others. The manifest names them, so no file is opened to find them.
    """
    path, schema = store.path("gold", name), GOLD[name]
    if new:
        written = read_manifest(spark, store.root).where((F.col("layer") == "gold") & (F.col("table") == name))
        latest = written.groupBy("snapshot_date").agg(F.max_by("columns", "written_at").alias("columns"))
        names = latest.select(F.posexplode("columns")).groupBy("col").agg(F.min("pos").alias("pos")).orderBy("pos", "col")
        stored = [r["col"] for r in names.collect()]
        schema = text_columns(schema, stored)
    return read_store(spark, path, schema)


def read_gold_month(spark: SparkSession, store: Store, month: dt.date | str,
                    name: str = "feature_store") -> DataFrame:
    """One month of a gold table; a month never written raises an error."""
    return read_snapshot(spark, store.path("gold", name), month, GOLD[name])


def store_audit(spark: SparkSession, store: Store) -> DataFrame:
    """Rows per (table, layer, month) from the manifest, latest record winning.

    Bronze and silver tables are named by their raw source, gold tables by
    store name; layer ``raw`` (no month) holds the rows read from each source.
    Window months that ended empty appear with 0.
    """
    names = F.create_map(*[x for short, raw in RAW_OF.items() for x in (F.lit(short), F.lit(raw))])
    m = read_manifest(spark, store.root)
    table = F.coalesce(F.element_at(names, F.col("table")), F.col("table"))
    latest = m.groupBy("table", "layer", "snapshot_date").agg(F.max_by("rows", "written_at").alias("rows"))
    return latest.select(table.alias("table"), "layer", "snapshot_date", F.col("rows").cast("long"))


def drop_rates(audit: DataFrame) -> DataFrame:
    """Per table and month: bronze rows in, silver rows out, rows dropped and the drop rate."""
    per = audit.where(F.col("layer").isin("bronze", "silver")).groupBy("table", "snapshot_date").agg(
        F.sum(F.when(F.col("layer") == "bronze", F.col("rows"))).alias("bronze_rows"),
        F.sum(F.when(F.col("layer") == "silver", F.col("rows"))).alias("silver_rows"))
    return per.select(
        "table", "snapshot_date", F.col("bronze_rows").cast("long"), F.col("silver_rows").cast("long"),
        (F.col("bronze_rows") - F.col("silver_rows")).cast("long").alias("dropped"),
        F.when(F.col("bronze_rows") > 0, (F.col("bronze_rows") - F.col("silver_rows")) / F.col("bronze_rows"))
        .alias("drop_rate"))


def read_quarantine(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Every month of a quarantine table, the month column back before ``received_at``."""
    df = spark.read.parquet(store.path("quarantine", table))
    cols = [c for c in df.columns if c != "snapshot_date"]
    at = cols.index("received_at")
    return df.select(*cols[:at], "snapshot_date", *cols[at:])


def register_views(spark: SparkSession, store: Store) -> list[str]:
    """Register the store's silver and gold tables as temporary views for ``spark.sql``.

    Views are named ``<layer>_<table>`` (``silver_financials``,
    ``gold_feature_store``); tables never written are skipped. Returns the
    registered names.
    """
    names = []
    written = {(r["table"], r["layer"]) for r in
               read_manifest(spark, store.root).select("table", "layer").distinct().collect()}
    for table, (_, schema) in SILVER.items():
        if (table, "silver") in written:
            read_store(spark, store.path("silver", table), schema).createOrReplaceTempView(f"silver_{table}")
            names.append(f"silver_{table}")
    for name, schema in GOLD.items():
        if (name, "gold") in written:
            read_store(spark, store.path("gold", name), schema).createOrReplaceTempView(f"gold_{name}")
            names.append(f"gold_{name}")
    return names


def read_bronze_table(spark: SparkSession, store: Store, table: str, raw_schema: T.StructType) -> DataFrame:
    return _read(spark, store.path("bronze", table), bronze_schema(raw_schema), store.bronze_format)
