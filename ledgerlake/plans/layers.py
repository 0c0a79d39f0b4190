"""Layer jobs over a landing folder of raw tables.

Each function takes a session and the folder holding the raw tables, runs
the layers it needs into a fresh store under the session's shared folder,
and returns the table it built, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.config import DEFAULT_WINDOW, RAW_TABLES, Window
from ledgerlake.operators import silver as sv
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.raw import read_raw_tables
from ledgerlake.sources.store import new_run_folder

FEATURE_RAW = ["features_attributes", "features_financials", "feature_clickstream"]


def new_store(spark: SparkSession, name: str, bronze_format: str = "parquet") -> sj.Store:
    return sj.Store(new_run_folder(spark, name), bronze_format)


def raw_sources(spark: SparkSession, raw_dir: str, tables=None) -> dict[str, DataFrame]:
    """Raw sources for layer jobs.

    The bronze cut is a cheap filter and its write rebalances rows by month
    across the cluster, so the scan is not spread first.
    """
    return read_raw_tables(spark, raw_dir, tables or RAW_TABLES, parallel=False)


def _bronze_job(spark: SparkSession, raw_dir: str, table: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    raw = raw_sources(spark, raw_dir, [sj.RAW_OF[table]])
    store = new_store(spark, f"bronze_{table}")
    per = {table: window.months}
    sj.run_layers(spark, raw, store, window, per, {}, {})
    return sj.read_bronze_table(spark, store, table, raw[sj.RAW_OF[table]].schema)


def _silver_job(spark: SparkSession, raw_dir: str, table: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    raw = raw_sources(spark, raw_dir, [sj.RAW_OF[table]])
    store = new_store(spark, f"silver_{table}")
    per = {table: window.months}
    sj.run_layers(spark, raw, store, window, per, per, {})
    return sj.read_silver(spark, store, table)


def bronze_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly bronze snapshots of raw customer attributes, values as delivered."""
    return _bronze_job(spark, raw_dir, "attributes")


def bronze_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly bronze snapshots of raw customer financials, values as delivered."""
    return _bronze_job(spark, raw_dir, "financials")


def bronze_clickstream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly bronze snapshots of raw clickstream features, values as delivered."""
    return _bronze_job(spark, raw_dir, "clickstream")


def bronze_loan_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly bronze snapshots of the raw loan panel, values as delivered."""
    return _bronze_job(spark, raw_dir, "loan_daily")


def silver_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed attribute rows with a plausible age; Name and SSN dropped."""
    return _silver_job(spark, raw_dir, "attributes")


def silver_financials(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed, flagged financial rows that pass all eleven validity rules."""
    return _silver_job(spark, raw_dir, "financials")


def silver_clickstream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer clickstream features per customer and month; no row dropped."""
    return _silver_job(spark, raw_dir, "clickstream")


def silver_loan_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed monthly loan panel; no row dropped."""
    return _silver_job(spark, raw_dir, "loan_daily")


def feature_store_backfill(spark: SparkSession, raw_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Backfill every feature layer for the window and read the gold store back."""
    raw = raw_sources(spark, raw_dir, FEATURE_RAW)
    store = new_store(spark, "feature_store")
    sj.backfill_features(spark, raw, store, window)
    return sj.read_gold(spark, store, "feature_store")


def feature_store_from_csv(spark: SparkSession, raw_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Backfill the feature store from headered CSV landings, with bronze kept as monthly CSV."""
    raw = read_raw_tables(spark, raw_dir, FEATURE_RAW, fmt="csv", parallel=False)
    store = new_store(spark, "feature_store", bronze_format="csv")
    sj.backfill_features(spark, raw, store, window)
    return sj.read_gold(spark, store, "feature_store")


def gold_feature_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The wide gold feature store: clickstream rows with financials and attributes."""
    return feature_store_backfill(spark, raw_dir)


def label_store_backfill(spark: SparkSession, raw_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Backfill the loan layers and the label store, and read the labels back."""
    raw = raw_sources(spark, raw_dir, ["lms_loan_daily"])
    store = new_store(spark, "label_store")
    sj.backfill_labels(spark, raw, store, window)
    return sj.read_gold(spark, store, "label_store")


def gold_label_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan labels at six months on book, bad when at least 30 days past due."""
    return label_store_backfill(spark, raw_dir)


def feature_store_readback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All months of a freshly backfilled gold feature store, as one table."""
    return feature_store_backfill(spark, raw_dir)


def label_store_readback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All months of a freshly backfilled label store, as one table."""
    return label_store_backfill(spark, raw_dir)


def read_snapshot_month(spark: SparkSession, raw_dir: str, month: dt.date | str = "2024-03-01") -> DataFrame:
    """One month of a backfilled gold feature store (an unwritten month raises)."""
    raw = raw_sources(spark, raw_dir, FEATURE_RAW)
    store = new_store(spark, "feature_store")
    sj.backfill_features(spark, raw, store, DEFAULT_WINDOW)
    return sj.read_gold_month(spark, store, month)


def feature_store_month_rerun(spark: SparkSession, raw_dir: str, month: str = "2024-06-01") -> DataFrame:
    """Backfill the feature store, re-run one month over it, read the store back."""
    raw = raw_sources(spark, raw_dir, FEATURE_RAW)
    store = new_store(spark, "feature_store")
    sj.backfill_features(spark, raw, store, DEFAULT_WINDOW)
    sj.rerun_month(spark, raw, store, month, "feature_store")
    return sj.read_gold(spark, store, "feature_store")


def label_store_month_rerun(spark: SparkSession, raw_dir: str, month: str = "2024-06-01") -> DataFrame:
    """Backfill the label store, re-run one month of every loan layer, read it back."""
    raw = raw_sources(spark, raw_dir, ["lms_loan_daily"])
    store = new_store(spark, "label_store")
    sj.backfill_labels(spark, raw, store, DEFAULT_WINDOW)
    sj.rerun_month(spark, raw, store, month, "label_store")
    return sj.read_gold(spark, store, "label_store")


def financials_clean_unfiltered(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every bronze financial row cleaned as in silver, with whether it passes the rules."""
    from ledgerlake.operators.bronze import select_snapshots

    raw = raw_sources(spark, raw_dir, ["features_financials"])["features_financials"]
    return sv.financials_with_rule_check(select_snapshots(raw, DEFAULT_WINDOW))


def row_audit(spark: SparkSession, raw_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Backfill the feature and label stores, then report rows per table, layer and month."""
    raw = raw_sources(spark, raw_dir)
    store = new_store(spark, "datamart")
    sj.backfill_features(spark, raw, store, window)
    sj.backfill_labels(spark, raw, store, window)
    return sj.store_audit(spark, store)


def silver_drop_rate_by_month(spark: SparkSession, raw_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Backfill every layer, then report bronze rows in and silver rows out per table and month.

    The counts come from the store's manifest, recorded while the layers were
    written, so the report reads no table a second time.
    """
    raw = raw_sources(spark, raw_dir)
    store = new_store(spark, "datamart")
    sj.backfill_features(spark, raw, store, window)
    sj.backfill_labels(spark, raw, store, window)
    return sj.drop_rates(sj.store_audit(spark, store))


def quarantine_summary_by_month(spark: SparkSession, raw_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Backfill with quarantines kept, then count quarantined rows per table, month and reason."""
    from ledgerlake.operators.quality import quarantine_summary

    raw = raw_sources(spark, raw_dir, FEATURE_RAW)
    store = sj.Store(new_run_folder(spark, "datamart"), quarantine=True)
    sj.backfill_features(spark, raw, store, window)
    return quarantine_summary(sj.read_quarantine(spark, store, "financials"),
                              sj.read_quarantine(spark, store, "attributes"))
