"""Readers for the raw sources as they land.

Raw sources are read with every source column as text: no type inference,
so a dirty cell never changes a column's type and results never depend on
neighbouring rows. Parquet landings keep their typed ``received_at``; CSV
landings are read with a header and the same all-text rule.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import RAW_TABLES


def raw_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table inside a landing folder."""
    return os.path.join(raw_dir, f"{table}.{fmt}")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV with every column as text.

    Doubled quotes inside quoted fields are read back as one quote, and
    leading or trailing spaces are kept, so values arrive as delivered. Quoted
    values may hold line breaks. A file with such a value can't be cut anywhere, so
    one task reads it; all other files are split by size. Which is which, a first
    look at the quotes of every line tells.
    """
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    schema = spark.read.options(**options, multiLine=True).csv(path).schema
    parts = [spark.read.schema(schema).options(**options, multiLine=broken).csv(files)
             for broken, files in _files_by_line_breaks(spark, path).items() if files]
    df = reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
    if "received_at" in df.columns:
        df = df.withColumn("received_at", F.col("received_at").try_cast("timestamp"))
    return df


def _files_by_line_breaks(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """The files of a landing by whether a quoted value goes on beyond the end of a line.

    Quotes that belong to a value come in pairs, so a line that leaves one open has an odd
    number. A stray quote has too; its file is then read whole, which is right as well.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), (quotes % 2 == 1).alias("open"))
             .groupBy("file").agg(F.bool_or("open").alias("broken")).collect())  # one row per file
    out: dict[bool, list[str]] = {False: [], True: []}
    for row in found:
        out[row["broken"]].append(unquote(row["file"]))
    return out


def few_splits(df: DataFrame, want: int) -> bool:
    """Whether a scan has fewer splits than ``want``."""
    return df.rdd.getNumPartitions() < want


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cores).

    A landing made of a few large unsplittable files (one Parquet row group,
    a compressed CSV) scans in a handful of tasks, and every per-row step up
    to the first shuffle would run there. Only such scans are redistributed,
    by row position; a scan that already has enough splits is left as it is.
    Row positions of a file scan are stable, so a retried task sends every
    row to the same place, and exact repeats of a row are still spread.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        if not few_splits(df, want):
            return df
    except Exception:
        # Sessions without direct access to the scan's splits (Spark Connect)
        # keep the scan as it is.
        return df
    return df.withColumn("__pos", F.monotonically_increasing_id()).repartition(want, "__pos").drop("__pos")


def read_raw(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet",
             parallel: bool = False) -> DataFrame:
    """Read one raw source from a landing folder (Parquet or CSV).

    With ``parallel`` a scan with fewer splits than cores is spread across the
    cores, see :func:`spread`; it pays off before heavy work on each row.
    """
    path = raw_path(raw_dir, table, fmt)
    df = read_csv_text(spark, path) if fmt == "csv" else spark.read.parquet(path)
    return spread(df) if parallel else df


def read_raw_tables(spark: SparkSession, raw_dir: str, tables: list[str] | None = None,
                    fmt: str = "parquet", parallel: bool = False) -> dict[str, DataFrame]:
    """Read several raw sources, keyed by table name."""
    return {t: read_raw(spark, raw_dir, t, fmt, parallel) for t in (tables or RAW_TABLES)}
