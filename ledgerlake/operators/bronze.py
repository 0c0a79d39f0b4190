"""Bronze: cut a raw source into monthly snapshots of as-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import Window
from ledgerlake.functions.dates import snapshot_month


def select_snapshots(raw: DataFrame, window: Window, months=None) -> DataFrame:
    """Keep the raw rows that belong to a snapshot month of ``window``.

    A row belongs to a month when its ``snapshot_date`` text, read as a
    timestamp, is midnight on the first of that month. ``snapshot_date`` is
    replaced by the matched date in place; every other column is copied as
    delivered and repeated rows stay repeated. ``months`` narrows the cut to
    some months of the window (used by re-runs).
    """
    matched = snapshot_month("snapshot_date", window)
    cols = [matched.alias(c) if c == "snapshot_date" else F.col(c) for c in raw.columns]
    out = raw.select(*cols).where(F.col("snapshot_date").isNotNull())
    if months is not None:
        out = out.where(F.col("snapshot_date").isin(list(months)))
    return out


def bronze_schema(raw_schema: T.StructType) -> T.StructType:
    """Schema of a bronze table: the raw schema with ``snapshot_date`` as a date."""
    return T.StructType([
        T.StructField(f.name, T.DateType(), True) if f.name == "snapshot_date" else f
        for f in raw_schema.fields
    ])
