"""Date handling: lenient parsing, snapshot matching and month calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import Window
from ledgerlake.functions.cleaning import ColumnOrName, _col


def parse_date(c: ColumnOrName) -> Column:
    """Read ``yyyy-MM-dd`` text leniently as a date, else NULL.

    Unpadded fields (``'2023-5-1'``) and a trailing time are accepted;
    impossible dates and words give NULL.
    """
    return _col(c).try_cast("date")


def snapshot_month(c: ColumnOrName, window: Window) -> Column:
    """The snapshot month a raw ``snapshot_date`` text belongs to, else NULL.

    The text is read as a timestamp without time zone. It belongs to a
    snapshot only when that timestamp is exactly midnight on the first of a
    month inside ``window``: ``'2023-05-01'``, ``'2023-5-1'`` and
    ``'2023-05-01 00:00:00'`` qualify; the 15th, ``'... 09:30:00'``, words,
    empty text and NULL do not.
    """
    text = _col(c)
    ts = text.try_cast("timestamp_ntz")
    day = ts.cast("date")
    matched = (
        (F.dayofmonth(day) == 1)
        & (ts == day.cast("timestamp_ntz"))
        & day.between(F.lit(window.start), F.lit(window.last_month))
    )
    # Most rows have a month's plain text. The others are read as timestamps, which takes far longer.
    plain = text.isin([m.isoformat() for m in window.months])
    return F.when(plain, text.try_cast("date")).when(matched, day)


def month_spine(spark: SparkSession, window: Window, name: str = "snapshot_date") -> DataFrame:
    """One row per month of the window (a calendar table; empty if reversed)."""
    a, b = F.lit(window.start), F.lit(window.last_month)
    months = F.when(a <= b, F.sequence(a, b, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(months).alias(name))


def month_floor(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def utc_midnight_micros(day: ColumnOrName) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of ``day``."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86_400_000_000)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value[:10]) if isinstance(value, str) else value
