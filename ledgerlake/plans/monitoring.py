"""Reports that watch the loan book, the label store and what changed in the feature store."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import DEFAULT_WINDOW, KEYS, LABEL_MOB
from ledgerlake.functions.cleaning import parse_int
from ledgerlake.functions.dates import parse_date, snapshot_month, utc_midnight_micros
from ledgerlake.operators import credit as cr
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.changes import changed_keys
from ledgerlake.operators.gold import gold_feature_store
from ledgerlake.operators.history import profile_periods
from ledgerlake.operators.scoring import risk_scores
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources.raw import read_raw
from ledgerlake.sources.store import new_run_folder

WARNED_SINCE = dt.date(2024, 7, 1)  #: first month with early warnings; the model learns from what lies before
log = logging.getLogger(__name__)


def _silver(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Silver rows of the window with the time at which their raw row was received."""
    bronze = select_snapshots(read_raw(spark, raw_dir, sj.RAW_OF[table]), DEFAULT_WINDOW)
    return sj.SILVER[table][0](bronze, ["received_at"])


def portfolio_at_risk_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly loan book in money: balance, the share of it at risk, and how much of what fell due was paid."""
    return cr.portfolio_at_risk(cr.loan_states(_silver(spark, raw_dir, "loan_daily")))


def loans_without_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loans that should have a label by now but have none, with the reason."""
    panel = read_raw(spark, raw_dir, sj.RAW_OF["loan_daily"]).select(
        "loan_id", parse_date("loan_start_date").alias("start"), parse_int("mob").alias("mob"),
        snapshot_month("snapshot_date", DEFAULT_WINDOW).alias("month"))
    return cr.loans_without_label(panel, DEFAULT_WINDOW, LABEL_MOB)


def customer_profile_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's financial and personal profile as periods of validity."""
    return profile_periods([_silver(spark, raw_dir, t) for t in ("financials", "attributes")])


def features_changed_since_close(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and months whose gold features changed after the month had closed.

    Only a key with a row that came late can differ, so both versions of the feature
    store are built for these keys alone.
    """
    late = F.unix_micros("received_at") >= utc_midnight_micros(F.add_months("snapshot_date", 1))
    folder, tables = new_run_folder(spark, "changed"), {}
    for name in sj.FEATURE_TABLES:
        tables[name] = _silver(spark, raw_dir, name).withColumn("late", late).drop("received_at")
    concerned = reduce(DataFrame.unionAll, [t.where("late").select(*KEYS) for t in tables.values()]).distinct()
    concerned.write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    for name, table in tables.items():
        table.join(keys, KEYS, "left_semi").write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")

    def gold(closed: bool) -> DataFrame:
        rows = {t: (df.where("not late") if closed else df).drop("late") for t, df in tables.items()}
        return gold_feature_store(rows["clickstream"], rows["financials"], rows["attributes"])

    return changed_keys(gold(True), gold(False), KEYS).withColumnRenamed("rows_before", "rows_at_close")


def arrears_early_warning(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The risk of each loan not yet 30 days past due to get there next month, since July 2024.

    The model learns from months whose outcome was known before. Logs the area under
    the ROC curve on the known outcomes.
    """
    signals = ["dpd", "dpd_before", "late_months", "worst_dpd", "unpaid", "overdue_amt", "balance", "mob", "standing"]
    folder = new_run_folder(spark, "early_warning")
    rows = cr.arrears_signals(cr.loan_states(_silver(spark, raw_dir, "loan_daily"), keep=("mob",))).where("dpd < 30")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # The outcome of a month is read from the next one.
    known = rows.where((F.add_months("snapshot_date", 1) < F.lit(WARNED_SINCE)) & F.col("outcome").isNotNull())
    scores = risk_scores(known.withColumnRenamed("outcome", "label"), rows.where(F.col("snapshot_date") >= F.lit(WARNED_SINCE)),
                         signals, strength=0.001)
    scores.select("loan_id", "snapshot_date", "dpd", "outcome", "score").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    outcomes = scores.where("outcome is not null").withColumnRenamed("outcome", "label")
    if outcomes.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(outcomes)
        log.info("area under the ROC curve on the known outcomes: %.3f", area)
    return scores
