"""Inputs and checks for default-risk models, built from the raw sources."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import DEFAULT_WINDOW, FEATURE_COLUMNS
from ledgerlake.functions.cleaning import parse_int
from ledgerlake.operators import credit as cr
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.drift import stability_index
from ledgerlake.operators.gold import GOLD_COLUMNS, label_store
from ledgerlake.operators.history import features_at, trailing_means
from ledgerlake.operators.scorecard import risk_bins
from ledgerlake.operators.scoring import risk_scores
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.raw import read_raw
from ledgerlake.sources.store import new_run_folder

SCORED_SINCE = dt.date(2024, 1, 1)  #: models and baselines know only what lies before
log = logging.getLogger(__name__)


def _bronze(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return select_snapshots(read_raw(spark, raw_dir, sj.RAW_OF[table], parallel=False), DEFAULT_WINDOW)


def _silver(spark: SparkSession, raw_dir: str, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return sj.SILVER[table][0](_bronze(spark, raw_dir, table), keep)


def delinquency_roll_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How loans move between days-past-due buckets from one month to the next."""
    loans = _bronze(spark, raw_dir, "loan_daily").select(
        "loan_id", "snapshot_date", parse_int("dpd").alias("dpd"), "received_at")
    return cr.roll_rates(loans, DEFAULT_WINDOW.last_month)


def clickstream_trailing_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three-month trailing average of every clickstream feature per customer and month."""
    return trailing_means(_silver(spark, raw_dir, "clickstream"), FEATURE_COLUMNS, months=3)


def labels_with_features_at_start(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loan labels with the customer's latest features as of the loan's start, and nothing later."""
    labels = label_store(_silver(spark, raw_dir, "loan_daily"), keep=("loan_start_date",))
    tables = {t: _silver(spark, raw_dir, t, ("received_at",)) for t in ("clickstream", "financials", "attributes")}
    features = [c for c in GOLD_COLUMNS if c not in labels.columns]
    return features_at(labels, tables, "loan_start_date").select(
        *labels.columns, *[f"{t}_date" for t in tables], *features)


def default_risk_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default risk of loans started since 2024, learned from those started before.

    Logs the area under the ROC curve on the scored loans.
    """
    folder = new_run_folder(spark, "default_risk")
    labels_with_features_at_start(spark, raw_dir).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    features = [c for c in GOLD_COLUMNS if c not in ("Customer_ID", "snapshot_date")]
    start = F.col("loan_start_date")
    scores = risk_scores(rows.where(start < F.lit(SCORED_SINCE)), rows.where(start >= F.lit(SCORED_SINCE)), features)
    scores.select("loan_id", "Customer_ID", "snapshot_date", "loan_start_date", "label", "score").write.parquet(
        f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    if scores.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores)
        log.info("area under the ROC curve on the scored loans: %.3f", area)
    return scores


def feature_risk_bins(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well each feature at the start of a loan tells good from bad ones, for loans started before 2024.

    Lists of loan types are left out, as hardly two customers have the same.
    """
    rows = labels_with_features_at_start(spark, raw_dir).where(F.col("loan_start_date") < F.lit(SCORED_SINCE))
    return risk_bins(rows, [c for c in GOLD_COLUMNS if c not in ("Customer_ID", "snapshot_date", "Type_of_Loan")])


def feature_stability_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Population stability index of every numeric feature, each month since 2024 against the time before."""
    tables = {}
    for t in ("clickstream", "financials", "attributes"):
        numeric = [f.name for f in sj.SILVER[t][1] if f.dataType.typeName() in ("integer", "float")]
        tables[t] = _silver(spark, raw_dir, t), numeric
    return stability_index(tables, SCORED_SINCE)
