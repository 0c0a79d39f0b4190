"""Column functions on hand-made edge cases, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.config import Window
from ledgerlake.functions import cleaning as c
from ledgerlake.functions.dates import month_spine, parse_date, snapshot_month
from ledgerlake.operators import silver as sv


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_ensure_prefix(session):
    got = apply(session, ["CUS_1", "1", "cus_1", "CUSX1", None, " CUS_1"], c.ensure_prefix)
    assert got == ["CUS_1", "CUS_1", "CUS_cus_1", "CUS_CUSX1", None, "CUS_ CUS_1"]


def test_clean_int(session):
    got = apply(session, ["23_", "2_5", "23.7", "23.0", "1e2", "_", "abc", " 12", "-0.5", "", None], c.clean_int)
    assert got == [23, 25, 23, 23, None, None, None, 12, 0, None, None]


def test_clean_decimal(session):
    got = apply(session, ["__10000__", "_", "5.72_", "-333_", "1_0", "abc", None], c.clean_decimal)
    assert got == [10000.0, None, pytest.approx(5.72), -333.0, 10.0, None, None]


def test_leading_int(session):
    got = apply(session, ["10 Years and 9 Months", None, "NA", " 3 Years"], c.leading_int)
    assert got == [10, 0, None, None]


def test_missing_then_clean(session):
    got = apply(session, [None, "_", "abc"], lambda v: c.clean_decimal(F.coalesce(v, F.lit("0"))))
    assert got == [0.0, None, None]


def test_replace_and_flags(session):
    assert apply(session, ["!@9#%8", "Low_spent", None], lambda v: c.replace_value(v, "!@9#%8", "Unknown")) == \
        ["Unknown", "Low_spent", None]
    assert apply(session, ["Yes", "yes", None], lambda v: c.flag_equals(v, "Yes")) == [1, 0, 0]
    assert apply(session, [29, 30, None], lambda v: c.flag_at_least(v, 30), "int") == [0, 1, 0]


def test_late_payer_flag_uses_value_before_truncation(session):
    df = session.createDataFrame([("6",), ("6.5",), ("7",)], "Num_of_Delayed_Payment string")
    spec = dict(sv.financials_spec())
    rows = df.select(spec["Frequent_Late_Payer"].alias("f"), spec["Num_of_Delayed_Payment"].alias("n")).collect()
    assert [(r.f, r.n) for r in rows] == [(0, 6), (1, 6), (1, 7)]


def test_parse_date(session):
    got = apply(session, ["2023-02-01", "2023-2-1", "2023-02-01 10:00:00", "2023-02-30", "junk", None], parse_date)
    d = dt.date(2023, 2, 1)
    assert got == [d, d, d, None, None, None]


def test_snapshot_month_keeps_only_first_of_month_midnight(session):
    w = Window("2023-01-01", "2024-12-01")
    vals = ["2023-05-01", "2023-5-1", "2023-05-01 00:00:00", "2023-05-01 09:30:00", "2023-05-15", "not a date",
            "", None, "2022-12-01", "2025-01-01"]
    got = apply(session, vals, lambda v: snapshot_month(v, w))
    m = dt.date(2023, 5, 1)
    assert got == [m, m, m, None, None, None, None, None, None, None]


def test_profiling_age_parse(session):
    got = apply(session, ["23_", "2_5", "_25", "23.7", "abc", " 41 ", "NaN", "Infinity"], c.number_before_underscore)
    assert got == [23.0, 2.0, None, 23.7, None, 41.0, None, None]


def test_is_between_and_ssn(session):
    # The SSN-shaped values are made up for the test.
    assert apply(session, [17.0, 18.0, 99.0, 99.5, None], lambda v: c.is_between(v, 18, 99), "double") == \
        [False, True, True, False, False]
    assert apply(session, ["000-00-1234", "000001234", "١٢٣-45-6789", "123-45-6789\n", None], c.is_ssn) == \
        [True, False, False, False, None]


def test_month_spine(session):
    months = [r[0] for r in month_spine(session, Window("2023-11-20", "2024-01-15")).collect()]
    assert months == [dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
    assert month_spine(session, Window("2024-03-01", "2024-01-15")).count() == 0


def test_financial_rules(session):
    df = session.createDataFrame(
        [("0", "1"), ("1", "1"), ("100", "1"), ("101", "1"), ("5", "0"), ("5", None)],
        "Interest_Rate string, Changed_Credit_Limit string")
    out = df.select(sv.rule_check("Interest_Rate", c.parse_decimal("Interest_Rate")).alias("ir"),
                    sv.rule_check("Changed_Credit_Limit", c.clean_decimal("Changed_Credit_Limit")).alias("ccl"))
    assert [tuple(r) for r in out.collect()] == [
        (False, True), (True, True), (True, True), (False, True), (True, False), (True, False)]


def test_cluster_conf_scales_partitions():
    from ledgerlake.config import cluster_conf

    conf = cluster_conf(100 * 2**40, executor_cores=4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert cluster_conf(1, executor_cores=8)["spark.sql.shuffle.partitions"] == "16"
