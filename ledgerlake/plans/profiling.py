"""Profiling jobs over the raw sources, as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, RAW_TABLES
from ledgerlake.operators import profile as pf
from ledgerlake.sources.raw import read_raw, read_raw_tables

# Rows shown by the preview report.
PREVIEW_ROWS = 20


def _raw(spark: SparkSession, raw_dir: str, parallel: bool = True) -> dict[str, DataFrame]:
    """The raw sources; ``parallel`` spreads single-split scans before heavy per-row work."""
    return read_raw_tables(spark, raw_dir, RAW_TABLES, parallel=parallel)


def table_shape(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count, column count and column names and types of each raw source."""
    return pf.table_shape(_raw(spark, raw_dir, parallel=False))


def null_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null cells per column of each raw source."""
    return pf.null_counts(_raw(spark, raw_dir, parallel=False))


def raw_source_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Position, type, rows, nulls and distinct values of every raw column."""
    return pf.column_profile(_raw(spark, raw_dir))


def describe_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of numeric raw columns."""
    raw = _raw(spark, raw_dir)
    return pf.describe_numeric({t: (raw[t], NUMERIC_COLUMNS[t]) for t in RAW_TABLES})


def describe_numeric_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As describe_numeric, with sketch-based quartiles for very large tables."""
    raw = _raw(spark, raw_dir)
    return pf.describe_numeric({t: (raw[t], NUMERIC_COLUMNS[t]) for t in RAW_TABLES}, approx=True)


def describe_categorical(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, distinct values, top value and its frequency per text column."""
    raw = _raw(spark, raw_dir, parallel=False)
    return pf.describe_categorical({t: (raw[t], cols) for t, cols in CATEGORICAL_COLUMNS.items()})


def csv_landing_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type, missing cells and statistics of every column of raw tables that landed as CSV."""
    raw = read_raw_tables(spark, raw_dir, RAW_TABLES, fmt="csv")
    return pf.describe_text_tables({t: df.drop("received_at") for t, df in raw.items()})


def snapshot_date_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earliest and latest parsed snapshot date of each raw source."""
    return pf.date_range(_raw(spark, raw_dir, parallel=False))


def missing_tokens_by_column(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nulls, blanks and missing-value tokens per raw text column."""
    return pf.missing_tokens(_raw(spark, raw_dir))


def unparseable_numbers_by_column(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values of numeric raw columns that are not numbers, before and after deleting '_'."""
    raw = _raw(spark, raw_dir)
    return pf.unparseable_numbers({t: (raw[t], NUMERIC_COLUMNS[t]) for t in RAW_TABLES})


def _flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pf.attribute_flags(read_raw(spark, raw_dir, "features_attributes", parallel=False))


def attribute_validity_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each attribute row with its parsed age and age and SSN validity flags."""
    return _flags(spark, raw_dir).select("Customer_ID", "age_value", "is_age_valid", "is_ssn_valid", "snapshot_date")


def validity_value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each validity flag is true and false."""
    return pf.value_counts(_flags(spark, raw_dir), ["is_age_valid", "is_ssn_valid"])


def total_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null cells of the flagged attribute table (parsed age, parsed date, flags)."""
    counted = pf.count_null_cells(_flags(spark, raw_dir))
    return counted.select(F.lit("features_attributes").alias("table"), "null_cells")


def preview_rows(spark: SparkSession, raw_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` flagged attribute rows under a fixed total order."""
    flags = _flags(spark, raw_dir)
    order = ["Customer_ID", "received_at"] + [c for c in flags.columns if c not in ("Customer_ID", "received_at")]
    return flags.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def age_validity_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per parsed month: rows, plausible ages, and valid, malformed and missing SSNs."""
    flags = _flags(spark, raw_dir)
    return flags.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_age_valid")).alias("age_valid"),
        F.count_if(F.col("is_ssn_valid")).alias("ssn_valid"),
        F.count_if(~F.col("is_ssn_valid")).alias("ssn_invalid"),
        F.count_if(F.col("SSN").isNull()).alias("ssn_missing"))
