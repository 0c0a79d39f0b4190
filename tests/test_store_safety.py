"""Writes keep every month's rows, few files and whole values; stored personal data is found."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality as q
from ledgerlake.operators import silver as sv
from ledgerlake.operators.profile import column_profile
from ledgerlake.plans import reports
from ledgerlake.plans import store_jobs as sj
from ledgerlake.sources import store as st

MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
# A made-up financial row that meets every rule, and values on both sides of each.
GOOD = {n: "5" for n in sv.FINANCIALS_SCHEMA.names
        if n not in ("snapshot_date", "Is_Min_Payment_Only", "Frequent_Late_Payer")}
EDGES = {
    "Monthly_Inhand_Salary": (["0", "0.01"], ["-0.01", None, "5_"]), "Num_Bank_Accounts": (["0", ".5"], ["-0.5", "-1", "x"]),
    "Num_Credit_Card": (["0"], ["-0.5", "-1"]), "Num_of_Loan": (["0", "3_"], ["-0.5", "_"]),
    "Delay_from_due_date": (["0"], ["-0.5", None]), "Num_of_Delayed_Payment": (["0", "4_"], ["-0.5", "-1_"]),
    "Num_Credit_Inquiries": (["0.0"], ["-0.5"]), "Monthly_Balance": (["0", "1_2"], ["-0.5_"]),
    "Interest_Rate": (["1", "100"], ["0.9", "100.5"]), "Changed_Credit_Limit": (["0.1", "7_"], ["0", "-1"]),
    "Credit_Utilization_Ratio": (["0", "100"], ["-0.5", "100.5"]),
}


def monthly(spark, months=MONTHS):
    return spark.range(300).select("id", F.element_at(F.array(*map(F.lit, months)), (F.col("id") % 2 + 1).cast("int"))
                                   .alias("snapshot_date"))


def test_months_survive_missing_metrics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "observed_metrics", lambda obs: {})
    counts = st.write_snapshots(monthly(spark), str(tmp_path / "t"), MONTHS)
    assert counts == dict(zip(MONTHS, (150, 150, 0)))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 300


def test_many_tasks_write_few_files(spark, tmp_path):
    st.write_snapshots(monthly(spark).repartition(8), str(tmp_path / "t"), MONTHS)
    assert len(glob.glob(str(tmp_path / "t" / "snapshot_date=2024-01-01" / "part-*"))) <= 2


def test_line_breaks_survive_csv(spark, tmp_path):
    rows = [('a "quoted"\nvalue, with comma', MONTHS[0]), (" spaced ", MONTHS[0])]
    df = spark.createDataFrame(rows, "v string, snapshot_date date")
    st.write_snapshots(df, str(tmp_path / "t"), MONTHS[:1], "csv")
    assert {tuple(r) for r in st.read_store(spark, str(tmp_path / "t"), df.schema, "csv").collect()} == set(rows)


@pytest.mark.parametrize("rule", EDGES)
def test_both_sides_of_each_rule(spark, rule):
    good, bad = EDGES[rule]
    rows = [GOOD | {rule: v} for v in good + bad]
    bronze = spark.createDataFrame([(i, *r.values()) for i, r in enumerate(rows)], "n int, " + ", ".join(f"{k} string" for k in GOOD))
    bronze = bronze.withColumn("snapshot_date", F.lit(MONTHS[0]))
    flags = bronze.select("n", sv.all_rules_pass().alias("ok")).orderBy("n").collect()
    assert [r["ok"] for r in flags] == [True] * len(good) + [False] * len(bad)
    assert sv.silver_financials(bronze).count() == len(good)
    assert [r["failed_rules"] for r in q.financials_quarantine(bronze).collect()] == [[rule]] * len(bad)


def test_fractions_without_a_leading_digit_count_in_financials_alone(spark):
    values = [".5", "-.5", ".", "7.", ".5\n", "-0.5", "41.7"]
    months = [F.lit(MONTHS[0]).alias("snapshot_date")]

    def read(transform, columns, shown):
        rows = spark.createDataFrame([(v,) for v in values], "v string")
        bronze = rows.select(*[F.col("v").alias(n) for n in columns], *months)
        return [tuple(r) for r in transform(bronze).select(*shown).collect()]

    whole = [None, None, None, 7, None, 0, 41]
    clicks = read(sv.silver_clickstream, ["fe_1", "fe_20", "Customer_ID"], ["fe_1", "fe_20"])
    assert clicks == [(n, n) for n in whole]
    loans = read(sv.silver_loan_daily, [n for n in sv.LOANS_SCHEMA.names if n != "snapshot_date"], ["tenure", "installment_num", "mob", "dpd"])
    assert loans == [(n,) * 4 for n in whole]
    money = read(sv.clean_financials, [*GOOD],
                 ["Num_Bank_Accounts", "Num_Credit_Card", "Delay_from_due_date", "Num_of_Delayed_Payment", "Monthly_Balance"])
    decimals = [0.5, -0.5, None, 7.0, None, -0.5]
    assert [r[:4] for r in money] == [(n,) * 4 for n in [0, 0, None, 7, None, 0, 41]]
    assert [r[4] for r in money][:6] == decimals


def test_planted_name_column_is_found(spark, tmp_path):
    store = sj.Store(str(tmp_path))
    clean = spark.createDataFrame([("CUS_1", MONTHS[0])], "Customer_ID string, snapshot_date date")
    for table in ("attributes", "financials", "clickstream"):
        clean.write.partitionBy("snapshot_date").parquet(store.path("silver", table))
    leaked = clean.withColumn("Name", F.lit("Made Up")).withColumn("note", F.lit("id 123-45-6789"))
    leaked.write.partitionBy("snapshot_date").parquet(store.path("gold", "feature_store"))
    found = {tuple(r) for r in reports.stored_personal_data(spark, store).collect()}
    assert found == {("gold", "Name", 1), ("gold", "note", 1)}


def test_instants_of_a_repeated_hour_are_distinct(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(2).select(F.timestamp_micros(F.lit(1_730_611_800_000_000) + F.col("id") * 3_600_000_000).alias("t"))
        assert column_profile({"x": times}).first()["distinct"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
