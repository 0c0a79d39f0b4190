"""Quality, coverage and credit reports built from the raw sources.

These jobs need layer tables but no stored copy of them: bronze, silver and
gold are computed as one lazy plan from the raw sources, so each report is
a single Spark query that Catalyst prunes to the columns it uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.config import DEFAULT_WINDOW, LABEL_DPD, LABEL_MOB, RAW_TABLES, Window
from ledgerlake.operators import credit as cr
from ledgerlake.operators import quality as q
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.gold import gold_feature_store, label_store
from ledgerlake.plans import store_jobs as sj
from ledgerlake.plans.layers import FEATURE_RAW, new_store, raw_sources
from ledgerlake.sources.raw import read_raw, read_raw_tables
from ledgerlake.sources.store import write_snapshots

# Receipt time after which rows count as late for the refresh reports.
LATE_AFTER = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
SWEEP_MOBS = [3, 6, 9]
SWEEP_DPDS = [30, 60, 90]


def _bronze(spark: SparkSession, raw_dir: str, table: str, parallel: bool = True,
            window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Bronze rows computed from the raw source.

    ``parallel`` spreads a scan with fewer splits than cores before the
    per-row work; reports whose per-row work is light (a count, a hash) skip
    it, since the spreading shuffle would cost more than it saves.
    """
    return select_snapshots(read_raw(spark, raw_dir, table, parallel=parallel), window)


def _silver(spark: SparkSession, raw_dir: str, short: str, parallel: bool = True) -> DataFrame:
    transform, _ = sj.SILVER[short]
    return transform(_bronze(spark, raw_dir, sj.RAW_OF[short], parallel))


def _gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold_feature_store(_silver(spark, raw_dir, "clickstream"), _silver(spark, raw_dir, "financials"),
                              _silver(spark, raw_dir, "attributes"))


# ------------------------------------------------------------ validation reports

def financial_rule_rejections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze financial rows each validity rule rejects, per month."""
    return q.rule_rejections(_bronze(spark, raw_dir, "features_financials", parallel=False))


def financials_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write and read back the quarantine of financial rows that silver drops."""
    rejected = q.financials_quarantine(_bronze(spark, raw_dir, "features_financials", parallel=False))
    store = new_store(spark, "financials_quarantine")
    path = store.path("quarantine", "financials")
    write_snapshots(rejected, path, DEFAULT_WINDOW.months)
    return spark.read.parquet(path).select(*rejected.columns)


def attributes_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write and read back the quarantine of attribute rows dropped for age."""
    rejected = q.attributes_quarantine(_bronze(spark, raw_dir, "features_attributes", parallel=False))
    store = new_store(spark, "attributes_quarantine")
    path = store.path("quarantine", "attributes")
    write_snapshots(rejected, path, DEFAULT_WINDOW.months)
    return spark.read.parquet(path).select(*rejected.columns)


def category_counts_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per value of the categorical silver columns, per month."""
    return q.category_counts({
        "attributes": (_silver(spark, raw_dir, "attributes"), ["Occupation"]),
        "financials": (_silver(spark, raw_dir, "financials"),
                       ["Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]),
    })


def join_key_prefix_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bronze rows per source and month whose key only joins once prefixed."""
    return q.prefix_repairs({t: _bronze(spark, raw_dir, t, parallel=False) for t in RAW_TABLES})


def duplicate_entity_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer-month keys held by several rows of a silver feature table."""
    return q.duplicate_keys({t: _silver(spark, raw_dir, t) for t in ("attributes", "financials", "clickstream")})


def stored_personal_data(spark: SparkSession, store: sj.Store) -> DataFrame:
    """Names, SSNs or SSN-shaped text in the files of a store's silver and gold feature tables.

    Files are read with the schema they carry, so a column that should not be there is seen.
    """
    paths = {t: store.path("silver", t) for t in ("attributes", "financials", "clickstream")}
    paths["gold"] = store.path("gold", "feature_store")
    return q.personal_data_hits({
        t: spark.read.option("mergeSchema", True).parquet(path) for t, path in paths.items()})


def personal_data_leak_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Backfill the feature store and look for personal data in what was written."""
    store = new_store(spark, "leak_check")
    sj.backfill_features(spark, raw_sources(spark, raw_dir, FEATURE_RAW), store)
    return stored_personal_data(spark, store)


def gold_coverage_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold rows per month, and how many found financials and attributes.

    Counted from per-key row counts of the three silver tables, which gives
    the same numbers as counting the gold store without building it.
    """
    return q.coverage_from_keys(_silver(spark, raw_dir, "clickstream"), _silver(spark, raw_dir, "financials"),
                                _silver(spark, raw_dir, "attributes"), DEFAULT_WINDOW)


def monthly_feature_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, deviation and extremes of each clickstream feature per month."""
    return q.feature_profile_by_month(_silver(spark, raw_dir, "clickstream"))


def months_to_rerun(spark: SparkSession, raw_dir: str, received_after: dt.datetime = LATE_AFTER) -> DataFrame:
    """Window months per source that received raw rows after the cutoff."""
    return q.late_months(read_raw_tables(spark, raw_dir, RAW_TABLES, parallel=False), DEFAULT_WINDOW, received_after)


def arrival_lag_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many days after its month starts each raw row lands, per source."""
    return q.arrival_lags({t: _bronze(spark, raw_dir, t, parallel=False) for t in RAW_TABLES})


def distinct_customers_by_month_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct customers per source and month."""
    return q.distinct_customers({t: _bronze(spark, raw_dir, t, parallel=False) for t in RAW_TABLES})


# ------------------------------------------------------------ credit reports

def _loans(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _silver(spark, raw_dir, "loan_daily", parallel=False)


def bad_rate_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of loan-month rows at least 30 days past due, per months on book."""
    return cr.bad_rate_curve(_loans(spark, raw_dir))


def installment_ten_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan rows at installment 10 of loans started before 2024, with the dpd flag."""
    return cr.installment_rows(_loans(spark, raw_dir))


def vintage_bad_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bad rate per origination month and months on book."""
    return cr.vintage_curves(_loans(spark, raw_dir))


def label_definition_sweep(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labelled rows and positives for each months-on-book and dpd threshold pair."""
    return cr.label_sweep(_loans(spark, raw_dir), SWEEP_MOBS, SWEEP_DPDS)


def label_rate_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labels, positives and prevalence per month of the label store."""
    return cr.label_rates(label_store(_loans(spark, raw_dir), LABEL_MOB, LABEL_DPD))


def label_feature_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month: label-store rows, and how many have a gold feature row for that customer."""
    labels = label_store(_loans(spark, raw_dir), LABEL_MOB, LABEL_DPD)
    # Gold keeps every clickstream row and takes its keys from it, so the
    # clickstream's keys are the gold keys; the join itself is not needed.
    return q.label_coverage(labels, _silver(spark, raw_dir, "clickstream"))
