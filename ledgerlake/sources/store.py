"""Month-partitioned table storage: write, replace and read snapshots.

A table is a folder partitioned by ``snapshot_date`` (``snapshot_date=2024-06-01``
sub-folders). Writes replace exactly the months they are asked to write:

* months with rows are replaced with Spark's dynamic partition overwrite, which
  stages each month's files and moves them into place only when the job
  commits, so a month is never published half written;
* months of the request that end with no rows are replaced by an empty table,
  so a re-run that drops every row of a month really empties it;
* months outside the request are never touched.

Rows per month are counted with ``DataFrame.observe`` during the same pass
that writes them, and appended to the store's manifest, which doubles as the
row audit and as the record of which (table, month) pairs are complete.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "snapshot_date"
MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("digest", T.StringType()),
])


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a cluster it must be set to a folder every executor can reach. Only a
    local session without the setting gets a fresh temporary folder, which
    also becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return os.path.join(shared_root(spark), "ledgerlake", f"{name}-{uuid.uuid4().hex[:12]}")


def month_dir(root: str, month: dt.date) -> str:
    return os.path.join(root, f"{PARTITION}={month.isoformat()}")


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        w = (w.option("header", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             # Values may hold line breaks, so these files are never split anyway.
             .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED"))
    return w.format(fmt)


def write_snapshots(df: DataFrame, root: str, months: list[dt.date], fmt: str = "parquet",
                    rebalance: bool = True, counts: dict[dt.date, int] | None = None) -> dict[dt.date, int]:
    """Replace the given months of a month-partitioned table with ``df``.

    ``df`` must carry a ``snapshot_date`` date column. Rows of other months
    are never written, so months outside ``months`` stay untouched. Returns
    rows written per month (zero months included), counted during the write
    itself.

    ``rebalance`` asks adaptive execution to hash rows by month and then split
    oversized months and merge small ones, so each month lands in a few
    well-sized files even when one month holds a large share of the rows.

    ``counts`` gives the rows per month if they are known. It is needed where ``df`` reads
    the very months that it replaces, as it can't be counted again afterwards.
    """
    spark = df.sparkSession
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    metrics = [F.count_if(F.col(PARTITION) == F.lit(m)).alias(m.isoformat()) for m in months]
    metrics.append(F.count(F.lit(1)).alias("__total__"))
    wanted = df.where(F.col(PARTITION).isin(list(months)))
    if rebalance:
        wanted = wanted.hint("rebalance", PARTITION)
    # Counted after the shuffle, in the tasks that write, so a map task that runs again adds nothing.
    _writer(wanted if counts else wanted.observe(obs, *metrics), fmt).partitionBy(PARTITION).save(root)
    if counts is None:
        got = observed_metrics(obs)
        if got.get("__total__") is None:
            # Without metrics nothing is known about any month, and only a real count can tell which are empty.
            got = {r[PARTITION].isoformat(): r["count"] for r in wanted.groupBy(PARTITION).count().collect()}
        counts = {m: int(got.get(m.isoformat(), 0) or 0) for m in months}
    empty = [m for m, n in counts.items() if n == 0]
    if empty:
        schema = T.StructType([f for f in df.schema.fields if f.name != PARTITION])
        blank = spark.createDataFrame([], schema)

        def clear(m: dt.date) -> None:
            w = blank.coalesce(1).write.mode("overwrite").format(fmt)
            if fmt == "csv":
                w = w.option("header", True)
            w.save(month_dir(root, m))

        # Each empty month is its own tiny job; run them side by side.
        with ThreadPoolExecutor(max_workers=min(8, len(empty))) as pool:
            list(pool.map(clear, empty))
    return counts


def observed_metrics(obs: Observation) -> dict:
    """Metrics of an observation; a write that ran no task (no input rows) has none."""
    try:
        return obs.get or {}
    except Py4JJavaError:
        return {}


def stored_columns(spark: SparkSession, root: str, months: list[dt.date]) -> list[str]:
    """Columns that the Parquet files of some months hold; months never written have none."""
    pattern = os.path.join(root, f"{PARTITION}={{{','.join(m.isoformat() for m in months)}}}")
    try:
        return spark.read.option("mergeSchema", True).option("recursiveFileLookup", True).parquet(pattern).columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise


def read_store(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read every month of a table as one DataFrame, columns in ``schema`` order.

    An absent or empty store gives an empty DataFrame rather than an error.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    try:
        df = reader.load(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


def read_snapshot(spark: SparkSession, root: str, month: dt.date | str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read one month of a table; a month never written raises an error.

    Only that month's folder is listed and read. A month that was written
    with no rows gives an empty DataFrame.
    """
    if isinstance(month, str):
        month = dt.date.fromisoformat(month[:10])
    path = month_dir(root, month)
    reader = spark.read.schema(schema).option("basePath", root).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    try:
        df = reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"month {month.isoformat()} was never written to {root}") from err
        raise
    return df.select(*[f.name for f in schema.fields])


def append_manifest(spark: SparkSession, store: str,
                    done: list[tuple[str, str, dict[dt.date | None, int]]], run_id: str,
                    columns: dict[tuple[str, str], list[str]] | None = None,
                    digests: dict[tuple[str, dt.date], str] | None = None) -> None:
    """Record the (table, layer, month) triples a job completed, with row counts.

    A ``None`` month records a count without a month (rows read from a source).
    ``columns`` names the written columns per table and layer, and ``digests`` holds
    what :func:`~ledgerlake.operators.changes.month_digests` says per table and month.
    """
    now = dt.datetime.now(dt.timezone.utc)
    rows = [
        (table, layer, m, int(n), run_id, now, (columns or {}).get((table, layer)), (digests or {}).get((table, m)))
        for table, layer, counts in done
        for m, n in sorted(counts.items(), key=lambda kv: (kv[0] is not None, kv[0] or dt.date.min))
    ]
    if not rows:
        return
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(store, MANIFEST))


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Every completion record of a store (empty if nothing completed yet)."""
    return read_store(spark, os.path.join(store, MANIFEST), MANIFEST_SCHEMA)
