"""Credit-risk analytics on the loan panel and the label store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlake.config import LABEL_DPD, Window
from ledgerlake.functions.cleaning import flag_at_least
from ledgerlake.functions.dates import month_floor

# Loans started before this date count as completed for bad-rate curves.
COMPLETED_BEFORE = dt.date(2024, 1, 1)


def started_before(loans: DataFrame, cutoff: dt.date = COMPLETED_BEFORE) -> DataFrame:
    """Loans whose start date is strictly before ``cutoff`` (NULL starts dropped)."""
    return loans.where(F.col("loan_start_date") < F.lit(cutoff))


def with_dpd_flag(loans: DataFrame, dpd: int = LABEL_DPD) -> DataFrame:
    """Adds ``dpd_flag``: 1 when days past due reach ``dpd``, else 0 (NULL gives 0)."""
    return loans.withColumn("dpd_flag", flag_at_least("dpd", dpd))


def bad_rate_curve(loans: DataFrame, dpd: int = LABEL_DPD, cutoff: dt.date = COMPLETED_BEFORE,
                   by: str = "mob") -> DataFrame:
    """Share of loan-month rows past the dpd threshold, per months on book.

    Not cumulative; rows with a NULL ``by`` are dropped; ordered by ``by``.
    """
    flagged = with_dpd_flag(started_before(loans, cutoff), dpd)
    return (flagged.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.avg("dpd_flag").alias("bad_rate")).orderBy(by))


def installment_rows(loans: DataFrame, installment: int = 10, dpd: int = LABEL_DPD,
                     cutoff: dt.date = COMPLETED_BEFORE) -> DataFrame:
    """Rows at one installment number of loans started before ``cutoff``, with the dpd flag."""
    rows = started_before(loans, cutoff).where(F.col("installment_num") == installment)
    return with_dpd_flag(rows, dpd).select("loan_id", "Customer_ID", "snapshot_date", "dpd", "dpd_flag")


def vintage_curves(loans: DataFrame, dpd: int = LABEL_DPD) -> DataFrame:
    """Bad rate per origination month (cohort) and months on book."""
    flagged = with_dpd_flag(loans, dpd).withColumn("cohort", month_floor("loan_start_date"))
    return (flagged.where(F.col("cohort").isNotNull() & F.col("mob").isNotNull())
            .groupBy("cohort", "mob")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("dpd_flag").alias("bad_rate")))


def label_sweep(loans: DataFrame, mobs: list[int], dpds: list[int]) -> DataFrame:
    """Labelled rows and positives for every (mob, dpd threshold) pair, in one pass."""
    spark: SparkSession = loans.sparkSession
    agg = loans.where(F.col("mob").isin(mobs)).groupBy("mob").agg(
        F.count(F.lit(1)).alias("labelled"),
        *[F.count_if(F.col("dpd") >= t).alias(f"p{t}") for t in dpds])
    grid = spark.createDataFrame([(m, t) for m in mobs for t in dpds], "mob int, dpd_threshold int")
    pos = F.coalesce(F.element_at(F.create_map(*[x for t in dpds for x in (F.lit(t), F.col(f"p{t}"))]),
                                  F.col("dpd_threshold")), F.lit(0))
    out = grid.join(F.broadcast(agg), "mob", "left").select(
        "mob", "dpd_threshold", F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled"),
        pos.cast("long").alias("positives"))
    return out.withColumn(
        "positive_rate", F.when(F.col("labelled") > 0, F.col("positives") / F.col("labelled")))


def label_rates(labels: DataFrame) -> DataFrame:
    """Labels, positives and prevalence per snapshot month of a label store."""
    return labels.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(F.col("label") == 1).alias("positives")
    ).select("snapshot_date", "labels", F.col("positives").cast("long"),
             (F.col("positives") / F.col("labels")).alias("positive_rate"))


def dpd_bucket(dpd: Column) -> Column:
    """Days past due as a reporting bucket."""
    return (F.when(dpd.isNull(), "unknown").when(dpd <= 0, "0").when(dpd < 30, "1-29")
            .when(dpd < 60, "30-59").when(dpd < 90, "60-89").otherwise("90+"))


def roll_rates(loans: DataFrame, last_month: dt.date) -> DataFrame:
    """Loans per month that move from one days-past-due bucket to another by the next month.

    Of several rows of a loan for a month, the one received last counts, and of
    these the one with the highest ``dpd``. A loan without a row in the next month
    moves to ``absent``. ``last_month`` has no next month and starts no move.
    """
    # Both steps below need a loan's rows together, so they share one shuffle.
    state = loans.repartition("loan_id").groupBy("loan_id", "snapshot_date").agg(
        F.max(F.struct("received_at", "dpd")).alias("last"))
    state = state.select("loan_id", "snapshot_date", dpd_bucket(F.col("last.dpd")).alias("from_bucket"))
    later = W.partitionBy("loan_id").orderBy("snapshot_date")
    follows = F.lead("snapshot_date").over(later) == F.add_months("snapshot_date", 1)
    moves = state.withColumn("to_bucket", F.when(follows, F.lead("from_bucket").over(later)).otherwise("absent"))
    counts = moves.where(F.col("snapshot_date") < F.lit(last_month)).groupBy(
        "snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    return counts.withColumn(
        "share", F.col("loans") / F.sum("loans").over(W.partitionBy("snapshot_date", "from_bucket")))


AMOUNTS = ["balance", "overdue_amt", "due_amt", "paid_amt"]


def loan_states(loans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per loan and month with ``dpd``, the amounts and ``keep``: the one received last.

    Ties go to the highest ``dpd``, then the highest amounts, null lowest. Rows are
    combined before they are shuffled, so repeated and restated rows cost little.
    """
    values = ["dpd", *AMOUNTS, *keep]
    last = loans.groupBy("loan_id", "snapshot_date").agg(F.max(F.struct("received_at", *values)).alias("last"))
    return last.select("loan_id", "snapshot_date", *[F.col(f"last.{c}").alias(c) for c in values])


def portfolio_at_risk(states: DataFrame, dpd: int = 30) -> DataFrame:
    """The loan book per month in money: balance, how much of it is at risk, and what was paid of what fell due.

    A balance is at risk if the loan is at least ``dpd`` days past due. Null amounts count as 0.
    """
    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount.cast("double")), F.lit(0.0))

    sums = states.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"), total(F.col("balance")).alias("balance"), total(F.col("overdue_amt")).alias("overdue"),
        total(F.col("due_amt")).alias("due"), total(F.col("paid_amt")).alias("paid"),
        total(F.when(F.col("dpd") >= dpd, F.col("balance"))).alias("balance_at_risk"))
    return sums.withColumns({"risk_share": F.try_divide("balance_at_risk", "balance"), "paid_share": F.try_divide("paid", "due")})


def loans_without_label(panel: DataFrame, window: Window, mob: int) -> DataFrame:
    """Loans that should have a label by now but have none, with the first reason that holds.

    ``panel`` has ``loan_id``, ``start`` and ``mob`` of all rows as delivered, and their
    ``month``, which is null outside the monthly snapshots. ``month lost``: a row at ``mob``
    months on book belongs to no month. ``mob lost``: the loan has a row in the month of
    its label, with another ``mob`` or none. ``no row``: it has none.
    """
    at_label = F.coalesce(F.col("mob") == mob, F.lit(False))
    loans = panel.groupBy("loan_id").agg(
        F.min("start").alias("loan_start_date"), F.collect_set("month").alias("months"),  # at most those of the window
        F.bool_or(at_label & F.col("month").isNotNull()).alias("labelled"),
        F.bool_or(at_label & F.col("month").isNull()).alias("lost"))
    due = F.add_months(F.trunc("loan_start_date", "month"), mob)
    reason = F.when(F.col("lost"), "month lost").when(F.array_contains("months", F.col("label_month")), "mob lost").otherwise("no row")
    return loans.withColumn("label_month", due).where(
        ~F.col("labelled") & F.col("label_month").between(F.lit(window.start), F.lit(window.last_month))
    ).select("loan_id", "loan_start_date", "label_month", reason.alias("reason"))


def arrears_signals(states: DataFrame) -> DataFrame:
    """``states`` with ``outcome`` (30 days past due in the next month) and what a loan's past says about it.

    A signal uses only the loan's rows up to its month. ``outcome`` is null without a
    row in the next month.
    """
    order = W.partitionBy("loan_id").orderBy("snapshot_date")
    past = order.rowsBetween(W.unboundedPreceding, 0)
    follows = F.lead("snapshot_date").over(order) == F.add_months("snapshot_date", 1)
    late = F.coalesce(F.col("dpd") > 0, F.lit(False))
    return states.withColumns({
        "outcome": F.when(follows, F.coalesce(F.lead("dpd").over(order) >= 30, F.lit(False)).cast("int")),
        "dpd_before": F.lag("dpd").over(order),
        "late_months": F.count_if(late).over(past),
        "worst_dpd": F.max("dpd").over(past),
        "unpaid": F.col("due_amt") - F.col("paid_amt"),
        # A category of its own for each mix of days past due and a missed payment.
        "standing": F.concat_ws(" ", dpd_bucket(F.col("dpd")), (F.col("overdue_amt") > 0).cast("string"),
                                (F.col("due_amt") > F.col("paid_amt")).cast("string")),
    })
