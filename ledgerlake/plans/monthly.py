"""One-month entry points with the call shapes of the original month-by-month scripts.

Each function processes a single snapshot month and returns that month's
table, so code written as a loop over months keeps working. Every call is
the same Spark job the set-based backfills run, narrowed to one month: the
month is replaced in place, other months are never touched, and a month
with no rows ends empty. Prefer the backfills in ``store_jobs`` for ranges
of months: they read each raw source once for all months. Columns that a
source has begun to deliver are carried along, as in the backfills.

Layout: bronze and silver tables live in ``<dir>/<name>``, the gold tables
directly in their own folder, all partitioned by ``snapshot_date``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.config import FEATURE_SOURCES, LABEL_DPD, LABEL_MOB, Window, new_columns
from ledgerlake.operators import silver as sv
from ledgerlake.operators.bronze import select_snapshots
from ledgerlake.operators.gold import GOLD_SCHEMA, LABEL_SCHEMA, gold_feature_store, label_store
from ledgerlake.plans.store_jobs import text_columns
from ledgerlake.sources.raw import read_csv_text
from ledgerlake.sources.store import read_snapshot, stored_columns, write_snapshots

SILVER_OF = {
    "attributes": (sv.silver_attributes, sv.ATTRIBUTES_SCHEMA),
    "financials": (sv.silver_financials, sv.FINANCIALS_SCHEMA),
    "clickstream": (sv.silver_clickstream, sv.CLICKSTREAM_SCHEMA),
}


def _read_raw_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path) if path.endswith(".parquet") else read_csv_text(spark, path)


def _read_month(spark: SparkSession, root: str, month: Window) -> DataFrame:
    """One month of a table whose schema is taken from its own files."""
    return spark.read.option("basePath", root).parquet(
        os.path.join(root, f"snapshot_date={month.start.isoformat()}"))


def _write_month(df: DataFrame, root: str, month: Window, schema=None) -> DataFrame:
    write_snapshots(df, root, month.months)
    if schema is None:
        return _read_month(df.sparkSession, root, month).select(*df.columns)
    return read_snapshot(df.sparkSession, root, month.start, schema)


def process_feature_to_bronze(snapshot_date_str: str, bronze_base_dir: str, feature_name: str,
                              raw_csv_path: str, spark: SparkSession) -> DataFrame:
    """Cut one month of a raw source into ``<bronze_base_dir>/<feature_name>``."""
    month = Window.single(snapshot_date_str)
    bronze = select_snapshots(_read_raw_file(spark, raw_csv_path), month)
    return _write_month(bronze, os.path.join(bronze_base_dir, feature_name), month)


def _process_silver(name: str, snapshot_date_str: str, bronze_dir: str, silver_dir: str,
                    spark: SparkSession) -> DataFrame:
    month = Window.single(snapshot_date_str)
    transform, schema = SILVER_OF[name]
    bronze = _read_month(spark, os.path.join(bronze_dir, name), month)
    new = new_columns(FEATURE_SOURCES[name], bronze.columns)
    return _write_month(transform(bronze, new), os.path.join(silver_dir, name), month, text_columns(schema, new))


def process_silver_attributes(snapshot_date_str: str, bronze_features_dir: str, silver_features_dir: str,
                              spark: SparkSession) -> DataFrame:
    """One month of silver attributes from bronze attributes."""
    return _process_silver("attributes", snapshot_date_str, bronze_features_dir, silver_features_dir, spark)


def process_silver_financials(snapshot_date_str: str, bronze_features_dir: str, silver_features_dir: str,
                              spark: SparkSession) -> DataFrame:
    """One month of silver financials from bronze financials."""
    return _process_silver("financials", snapshot_date_str, bronze_features_dir, silver_features_dir, spark)


def process_silver_clickstream(snapshot_date_str: str, bronze_features_dir: str, silver_features_dir: str,
                               spark: SparkSession) -> DataFrame:
    """One month of silver clickstream from bronze clickstream."""
    return _process_silver("clickstream", snapshot_date_str, bronze_features_dir, silver_features_dir, spark)


def process_feature_store_gold_table(snapshot_date_str: str, silver_features_dir: str,
                                     gold_feature_store_dir: str, spark: SparkSession) -> DataFrame:
    """One month of the gold feature store from the three silver tables of that month."""
    month = Window.single(snapshot_date_str)
    tables = {}
    for name, (_, schema) in SILVER_OF.items():
        path = os.path.join(silver_features_dir, name)
        new = new_columns(FEATURE_SOURCES[name], stored_columns(spark, path, month.months))
        tables[name] = read_snapshot(spark, path, month.start, text_columns(schema, new))
    gold = gold_feature_store(tables["clickstream"], tables["financials"], tables["attributes"])
    return _write_month(gold, gold_feature_store_dir, month, text_columns(GOLD_SCHEMA, gold.columns))


def process_bronze_table(date_str: str, bronze_lms_directory: str, spark: SparkSession,
                         raw_csv_path: str) -> DataFrame:
    """One month of the bronze loan panel from the raw loan file."""
    month = Window.single(date_str)
    bronze = select_snapshots(_read_raw_file(spark, raw_csv_path), month)
    return _write_month(bronze, bronze_lms_directory, month)


def process_silver_table(date_str: str, bronze_lms_directory: str, silver_loan_daily_directory: str,
                         spark: SparkSession) -> DataFrame:
    """One month of the silver loan panel from the bronze loan panel."""
    month = Window.single(date_str)
    loans = sv.silver_loan_daily(_read_month(spark, bronze_lms_directory, month))
    return _write_month(loans, silver_loan_daily_directory, month, sv.LOANS_SCHEMA)


def process_labels_gold_table(date_str: str, silver_loan_daily_directory: str, gold_label_store_directory: str,
                              spark: SparkSession, dpd: int = LABEL_DPD, mob: int = LABEL_MOB) -> DataFrame:
    """One month of the label store from the silver loan panel."""
    month = Window.single(date_str)
    loans = read_snapshot(spark, silver_loan_daily_directory, month.start, sv.LOANS_SCHEMA)
    return _write_month(label_store(loans, mob, dpd), gold_label_store_directory, month, LABEL_SCHEMA)
