"""Static configuration: the month window, source names and column layouts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def first_of_month(day: dt.date | str) -> dt.date:
    """Floor a date (or ``yyyy-MM-dd`` text) to the first of its month."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day[:10])
    return day.replace(day=1)


def add_months(day: dt.date, n: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + n
    return dt.date(total // 12, total % 12 + 1, 1)


@dataclass(frozen=True)
class Window:
    """An inclusive range of snapshot months.

    The start is floored to its month and the end is inclusive, so
    ``Window('2023-01-15', '2024-12-01')`` holds the 24 months 2023-01 to
    2024-12. A reversed range holds no month.
    """

    start: dt.date
    end: dt.date

    def __init__(self, start: dt.date | str, end: dt.date | str):
        object.__setattr__(self, "start", first_of_month(start))
        end_day = dt.date.fromisoformat(end[:10]) if isinstance(end, str) else end
        object.__setattr__(self, "end", end_day)

    @property
    def months(self) -> list[dt.date]:
        out = []
        m = self.start
        while m <= self.end:
            out.append(m)
            m = add_months(m, 1)
        return out

    @property
    def last_month(self) -> dt.date:
        return first_of_month(self.end)

    @classmethod
    def single(cls, month: dt.date | str) -> "Window":
        m = first_of_month(month)
        return cls(m, m)


# The backfill window of the data mart: 24 snapshot months.
DEFAULT_WINDOW = Window("2023-01-01", "2024-12-01")

# Raw source tables, keyed by the short name used for store folders.
FEATURE_SOURCES = {
    "attributes": "features_attributes",
    "financials": "features_financials",
    "clickstream": "feature_clickstream",
}
LOAN_SOURCE = "lms_loan_daily"
RAW_TABLES = ["features_attributes", "features_financials", "feature_clickstream", "lms_loan_daily"]

CUSTOMER_PREFIX = "CUS_"
KEYS = ["Customer_ID", "snapshot_date"]
FEATURE_COLUMNS = [f"fe_{i}" for i in range(1, 21)]

# Label definition used by the label store: months on book and days past due.
LABEL_MOB = 6
LABEL_DPD = 30

# Raw column layouts, as delivered (every source column is text).
RAW_COLUMNS = {
    "features_attributes": ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date", "received_at"],
    "features_financials": [
        "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
        "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
        "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
        "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month",
        "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance", "snapshot_date", "received_at",
    ],
    "feature_clickstream": FEATURE_COLUMNS + ["Customer_ID", "snapshot_date", "received_at"],
    "lms_loan_daily": [
        "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
        "paid_amt", "overdue_amt", "balance", "mob", "dpd", "snapshot_date", "received_at",
    ],
}

# Columns the silver tables type as numbers; profiling treats them as numeric.
NUMERIC_COLUMNS = {
    "features_attributes": ["Age"],
    "features_financials": [
        "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
        "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
        "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio", "Total_EMI_per_month",
        "Amount_invested_monthly", "Monthly_Balance",
    ],
    "feature_clickstream": FEATURE_COLUMNS,
    "lms_loan_daily": [
        "tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "mob", "dpd",
    ],
}

# Text columns summarised by the categorical profile (clickstream is skipped).
CATEGORICAL_COLUMNS = {
    "features_attributes": ["Customer_ID", "Name", "SSN", "Occupation", "snapshot_date"],
    "features_financials": [
        "Customer_ID", "Type_of_Loan", "Credit_Mix", "Credit_History_Age", "Payment_of_Min_Amount",
        "Payment_Behaviour", "snapshot_date",
    ],
    "lms_loan_daily": ["loan_id", "Customer_ID", "loan_start_date", "snapshot_date"],
}

# Personal data carried by the attributes source; it must stop at bronze.
PERSONAL_COLUMNS = ["Name", "SSN"]

# Sources whose new columns are carried on; attributes keep a closed list, as they hold personal data.
OPEN_SOURCES = ["features_financials", "feature_clickstream"]


def new_columns(table: str, delivered: list[str]) -> list[str]:
    """Columns that a source has begun to deliver and that silver and gold carry as text."""
    if table not in OPEN_SOURCES:
        return []
    return [c for c in delivered if c not in RAW_COLUMNS[table] and c not in PERSONAL_COLUMNS]


def cluster_conf(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of raw data.

    Shuffles start with enough partitions for ``partition_bytes`` each (and
    at least two waves of the cluster's cores); adaptive execution then
    merges small ones, splits skewed ones and switches joins to broadcast
    when a side measures under the broadcast threshold. Scans split files at
    the same size. Apply with ``SparkSession.builder.config(map=...)``.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
