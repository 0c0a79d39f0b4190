"""Silver: clean, type and validate bronze snapshots.

Each silver table is described as data: an ordered list of (output column,
cleaning expression) pairs, plus, for financials, a list of validity rules.
The description compiles into one projection and at most one filter, so a
silver job is a single narrow stage with no shuffle and no Python. Every silver
function can ``keep`` further bronze columns, as delivered, after its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import FEATURE_COLUMNS
from ledgerlake.functions.cleaning import (
    clean_decimal,
    clean_int,
    ensure_prefix,
    flag_above,
    flag_equals,
    leading_int,
    parse_decimal,
    parse_int,
    replace_value,
    strip_underscores,
    truncated_decimal,
)
from ledgerlake.functions.dates import parse_date

# ---------------------------------------------------------------- attributes

def attributes_spec() -> list[tuple[str, Column]]:
    """Silver attribute columns and how each is cleaned."""
    return [
        ("Customer_ID", ensure_prefix("Customer_ID")),
        ("Age", clean_int("Age")),
        ("Occupation", F.col("Occupation")),
        ("snapshot_date", F.col("snapshot_date")),
    ]


# Plausible ages, inclusive.
AGE_MIN, AGE_MAX = 18, 99


def clean_attributes(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed attribute rows before the age filter; Name and SSN are dropped."""
    return bronze.select(*[e.alias(n) for n, e in attributes_spec()], *keep)


def silver_attributes(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver attributes: typed rows with an age of 18 to 99, no personal data."""
    return clean_attributes(bronze, keep).where(F.col("Age").between(AGE_MIN, AGE_MAX))


# ---------------------------------------------------------------- financials

def financials_spec() -> list[tuple[str, Column]]:
    """Silver financial columns, in output order, and how each is cleaned."""
    ndp_value = clean_decimal("Num_of_Delayed_Payment")
    return [
        ("Customer_ID", ensure_prefix("Customer_ID")),
        ("Annual_Income", clean_decimal("Annual_Income")),
        ("Monthly_Inhand_Salary", parse_decimal("Monthly_Inhand_Salary")),
        ("Num_Bank_Accounts", truncated_decimal("Num_Bank_Accounts")),
        ("Num_Credit_Card", truncated_decimal("Num_Credit_Card")),
        ("Interest_Rate", parse_decimal("Interest_Rate")),
        ("Num_of_Loan", clean_decimal("Num_of_Loan")),
        ("Type_of_Loan", F.col("Type_of_Loan")),
        ("Delay_from_due_date", truncated_decimal("Delay_from_due_date")),
        ("Num_of_Delayed_Payment", truncated_decimal(strip_underscores("Num_of_Delayed_Payment"))),
        ("Changed_Credit_Limit", clean_decimal("Changed_Credit_Limit")),
        ("Num_Credit_Inquiries", parse_decimal("Num_Credit_Inquiries")),
        ("Credit_Mix", F.col("Credit_Mix")),
        ("Outstanding_Debt", clean_decimal("Outstanding_Debt")),
        ("Credit_Utilization_Ratio", parse_decimal("Credit_Utilization_Ratio")),
        ("Credit_History_Age", leading_int("Credit_History_Age")),
        ("Payment_of_Min_Amount", F.col("Payment_of_Min_Amount")),
        ("Total_EMI_per_month", parse_decimal("Total_EMI_per_month")),
        ("Amount_invested_monthly", clean_decimal(F.coalesce(F.col("Amount_invested_monthly"), F.lit("0")))),
        ("Payment_Behaviour", replace_value("Payment_Behaviour", "!@9#%8", "Unknown")),
        ("Monthly_Balance", clean_decimal("Monthly_Balance")),
        ("snapshot_date", F.col("snapshot_date")),
        ("Is_Min_Payment_Only", flag_equals("Payment_of_Min_Amount", "Yes")),
        # Late payments in more than half a year, decided on the value before truncation.
        ("Frequent_Late_Payer", flag_above(ndp_value, 6)),
    ]


# Validity rules on the parsed values, before integer columns truncate them, in
# reporting order. A NULL fails.
FINANCIAL_RULES: list[tuple[str, Callable[[Column], Column]]] = [
    ("Monthly_Inhand_Salary", lambda c: c >= 0),
    ("Num_Bank_Accounts", lambda c: c >= 0),
    ("Num_Credit_Card", lambda c: c >= 0),
    ("Num_of_Loan", lambda c: c >= 0),
    ("Delay_from_due_date", lambda c: c >= 0),
    ("Num_of_Delayed_Payment", lambda c: c >= 0),
    ("Num_Credit_Inquiries", lambda c: c >= 0),
    ("Monthly_Balance", lambda c: c >= 0),
    ("Interest_Rate", lambda c: c.between(1, 100)),
    ("Changed_Credit_Limit", lambda c: c > 0),
    ("Credit_Utilization_Ratio", lambda c: c.between(0, 100)),
]
RULE_NAMES = [n for n, _ in FINANCIAL_RULES]


def rule_check(name: str, value: Column) -> Column:
    """True when ``value`` meets the rule named ``name`` (NULL fails)."""
    check = dict(FINANCIAL_RULES)[name]
    return F.coalesce(check(value), F.lit(False))


# Columns whose underscores are deleted before a rule reads them.
_STRIPPED = {"Num_of_Loan", "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Monthly_Balance"}


def breaks_rule(name: str) -> Column:
    """True when a bronze row breaks the rule named ``name``.

    The value keeps its fraction, so ``-0.5`` fails ``>= 0`` though it is stored as 0.
    """
    parse = clean_decimal if name in _STRIPPED else parse_decimal
    return ~rule_check(name, parse(name))


def all_rules_pass() -> Column:
    """True when a bronze row meets every validity rule."""
    return ~reduce(or_, map(breaks_rule, RULE_NAMES))


def clean_financials(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every bronze financial row cleaned, typed and flagged, none dropped."""
    return bronze.select(*[e.alias(n) for n, e in financials_spec()], *keep)


def financials_with_rule_check(bronze: DataFrame) -> DataFrame:
    """Cleaned financial rows plus ``passes_rules``."""
    return bronze.select(*[e.alias(n) for n, e in financials_spec()], all_rules_pass().alias("passes_rules"))


def silver_financials(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver financials: cleaned rows that meet all eleven validity rules."""
    return clean_financials(bronze.where(all_rules_pass()), keep)


# ---------------------------------------------------------------- clickstream

def silver_clickstream(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver clickstream: integer features, normalised key, no row dropped.

    Feature columns that a delivery lacks are skipped, not invented.
    """
    feats = [parse_int(c).alias(c) for c in FEATURE_COLUMNS if c in bronze.columns]
    return bronze.select(*feats, ensure_prefix("Customer_ID").alias("Customer_ID"), F.col("snapshot_date"), *keep)


# ---------------------------------------------------------------- loan panel

def loans_spec() -> list[tuple[str, Column]]:
    """Silver loan panel columns and how each is typed."""
    return [
        ("loan_id", F.col("loan_id")),
        ("Customer_ID", ensure_prefix("Customer_ID")),
        ("loan_start_date", parse_date("loan_start_date")),
        ("tenure", parse_int("tenure")),
        ("installment_num", parse_int("installment_num")),
        ("loan_amt", parse_decimal("loan_amt")),
        ("due_amt", parse_decimal("due_amt")),
        ("paid_amt", parse_decimal("paid_amt")),
        ("overdue_amt", parse_decimal("overdue_amt")),
        ("balance", parse_decimal("balance")),
        ("mob", parse_int("mob")),
        ("dpd", parse_int("dpd")),
        ("snapshot_date", F.col("snapshot_date")),
    ]


def silver_loan_daily(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver loan panel: typed dates, counts and amounts; no row dropped."""
    return bronze.select(*[e.alias(n) for n, e in loans_spec()], *keep)


# ---------------------------------------------------------------- schemas

def _schema(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, I, FL, D = T.StringType(), T.IntegerType(), T.FloatType(), T.DateType()

ATTRIBUTES_SCHEMA = _schema([("Customer_ID", S), ("Age", I), ("Occupation", S), ("snapshot_date", D)])
FINANCIALS_SCHEMA = _schema([
    ("Customer_ID", S), ("Annual_Income", FL), ("Monthly_Inhand_Salary", FL), ("Num_Bank_Accounts", I),
    ("Num_Credit_Card", I), ("Interest_Rate", FL), ("Num_of_Loan", FL), ("Type_of_Loan", S),
    ("Delay_from_due_date", I), ("Num_of_Delayed_Payment", I), ("Changed_Credit_Limit", FL),
    ("Num_Credit_Inquiries", FL), ("Credit_Mix", S), ("Outstanding_Debt", FL), ("Credit_Utilization_Ratio", FL),
    ("Credit_History_Age", I), ("Payment_of_Min_Amount", S), ("Total_EMI_per_month", FL),
    ("Amount_invested_monthly", FL), ("Payment_Behaviour", S), ("Monthly_Balance", FL), ("snapshot_date", D),
    ("Is_Min_Payment_Only", I), ("Frequent_Late_Payer", I),
])
CLICKSTREAM_SCHEMA = _schema([(c, I) for c in FEATURE_COLUMNS] + [("Customer_ID", S), ("snapshot_date", D)])
LOANS_SCHEMA = _schema([
    ("loan_id", S), ("Customer_ID", S), ("loan_start_date", D), ("tenure", I), ("installment_num", I),
    ("loan_amt", FL), ("due_amt", FL), ("paid_amt", FL), ("overdue_amt", FL), ("balance", FL), ("mob", I),
    ("dpd", I), ("snapshot_date", D),
])
