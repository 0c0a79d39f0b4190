"""ledgerlake: monthly customer feature store and credit-risk labels on Spark.

Raw, dirty text sources are cut into monthly bronze snapshots, cleaned and
validated into typed silver tables, joined into a gold feature store and a
gold label store, and profiled for data quality. Every step is a DataFrame
job; all months of a range run in one job per table and layer.
"""

from ledgerlake.config import DEFAULT_WINDOW, Window, cluster_conf
from ledgerlake.plans.store_jobs import (
    Store,
    backfill_features,
    backfill_labels,
    read_gold,
    read_gold_month,
    refresh_late,
    register_views,
    rerun_month,
    resume,
    store_audit,
)
from ledgerlake.sources.raw import read_raw_tables

__all__ = [
    "DEFAULT_WINDOW", "Window", "cluster_conf", "Store", "backfill_features", "backfill_labels", "read_gold",
    "read_gold_month", "refresh_late", "register_views", "rerun_month", "resume", "store_audit", "read_raw_tables",
]
