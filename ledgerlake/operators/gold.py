"""Gold: the wide feature store join and the loan label store."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import FEATURE_COLUMNS, KEYS, LABEL_DPD, LABEL_MOB
from ledgerlake.functions.cleaning import flag_at_least
from ledgerlake.operators.silver import ATTRIBUTES_SCHEMA, CLICKSTREAM_SCHEMA, FINANCIALS_SCHEMA
from ledgerlake.sources.store import shared_root

# Keys with at least this many rows in one table are spread over several join tasks.
HOT_KEY_ROWS = 1_000_000
# Rows each bucket of a hot key should receive.
ROWS_PER_BUCKET = 500_000

_SALT, _BUCKETS, _OWN, _SPLIT, _MATCHED = "__salt", "__buckets", "__own", "__split", "__matched"
_PART = "__part"


def hot_keys(base: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS,
             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Join keys with at least ``hot_rows`` rows of ``base``, and how many salt buckets each gets.

    Counting is a map-side-combined aggregation, so a hot key costs one
    partial count per task. There are at most rows / ``hot_rows`` such keys.
    """
    counts = base.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    buckets = F.greatest(F.ceil(F.col("__rows") / F.lit(rows_per_bucket)).cast("int"), F.lit(2))
    return counts.where(F.col("__rows") >= hot_rows).select(*keys, buckets.alias(_BUCKETS))


def join_features(base: DataFrame, sides: list[DataFrame], keys: list[str] = KEYS,
                  hot_rows: int = HOT_KEY_ROWS, rows_per_bucket: int = ROWS_PER_BUCKET,
                  month_parts: dict[dt.date, int] | None = None) -> DataFrame:
    """Chain of left outer equi-joins of ``base`` with each side on ``keys``.

    Every base row survives; it gets one output row per matching side row,
    or one row of NULLs when none matches. NULL keys never match. Repeated
    keys multiply rows. Columns come out as the keys, the base's other
    columns, then each side's other columns.

    Skew: a key holding a large share of the base or of a side (an anonymous
    customer bucket, say) would otherwise land in one join task, and adaptive skew
    handling cannot split it inside a chain of joins. So each table deals its rows
    of such a key into buckets, and every combination of buckets is a cell of its
    own. A row is copied to the cells of its bucket, so each combination of rows meets
    in exactly one cell. All other keys have one cell. Cells stay the same for all
    joins, so each input is shuffled only once. Hot keys are counted once and
    broadcast; there is at most one per ``hot_rows`` rows of each table.

    ``month_parts`` says into how many parts the keys of a ``snapshot_date`` are dealt. Tasks
    then join whole parts, in the order of their months, so the result can be written by
    month without being shuffled again.
    """
    shared_root(base.sparkSession)  # where the checkpoint goes
    tables = [base, *sides]
    hot = None
    for i, table in enumerate(tables):
        found = hot_keys(table, keys, hot_rows, rows_per_bucket).withColumnRenamed(_BUCKETS, f"{_BUCKETS}{i}")
        hot = found if hot is None else hot.join(found, keys, "full")
    hot = hot.checkpoint()
    spread = hot.count() > 0  # else each key has one cell, and rows need none of what follows to find theirs
    hot = F.broadcast(hot)
    salt = [_SALT] if spread else []
    buckets = [F.coalesce(F.col(f"{_BUCKETS}{i}"), F.lit(1)) for i in range(len(tables))]

    def dealt(i: int, *more: Column) -> DataFrame:
        """Rows of a table with the number of their cell; buckets are its digits."""
        if spread:
            others = reduce(mul, buckets[i + 1:], F.lit(1))
            cells = F.sequence(F.lit(0), reduce(mul, buckets) - 1)
            rows = tables[i].join(hot, keys, "left").withColumn(_OWN, F.pmod(F.monotonically_increasing_id(), buckets[i]))
            mine = F.filter(cells, lambda cell: F.pmod(F.floor(cell / others), buckets[i]) == F.col(_OWN))
            rows = rows.select(*tables[i].columns, *more, F.explode(mine).alias(_SALT))
        else:
            rows = tables[i]
        if month_parts is None:
            return rows
        parts = F.coalesce(*(F.when(F.col("snapshot_date") == F.lit(m), n) for m, n in month_parts.items()), F.lit(1))
        return rows.withColumn(_PART, F.pmod(F.xxhash64(*keys), parts)).repartition("snapshot_date", _PART, *salt)

    on = [*keys, *salt] if month_parts is None else [
        "snapshot_date", _PART, *salt, *(k for k in keys if k != "snapshot_date")]
    split = [(buckets[i] > 1).alias(f"{_SPLIT}{i}") for i in range(1, len(tables))]
    out, out_cols = dealt(0, *split), [*keys, *(c for c in base.columns if c not in keys)]
    for i, side in enumerate(sides, 1):
        out = out.join(dealt(i, F.lit(True).alias(f"{_MATCHED}{i}")), on, "left")
        if spread:
            # A side with several buckets has the key, so a cell without a match is only an empty bucket.
            out = out.where(~F.col(f"{_SPLIT}{i}") | F.col(f"{_MATCHED}{i}").isNotNull())
        out_cols += [c for c in side.columns if c not in keys]
    return out.select(*out_cols)


def gold_feature_store(clickstream: DataFrame, financials: DataFrame, attributes: DataFrame,
                       **skew) -> DataFrame:
    """The wide feature row per clickstream row: features, financials, age, occupation.

    Further clickstream and financial columns follow at the end. A name that both
    have starts with ``financials_`` for the latter.
    """
    attrs = attributes.select(*KEYS, "Age", "Occupation")
    both = {c: f"financials_{c}" for c in financials.columns if c in clickstream.columns and c not in KEYS}
    joined = join_features(clickstream, [financials.withColumnsRenamed(both), attrs], KEYS, **skew)
    return joined.select(*GOLD_COLUMNS, *[c for c in joined.columns if c not in GOLD_COLUMNS])


GOLD_COLUMNS = (
    KEYS + FEATURE_COLUMNS
    + [f.name for f in FINANCIALS_SCHEMA.fields if f.name not in KEYS]
    + ["Age", "Occupation"]
)
_TYPES = {f.name: f.dataType for s in (CLICKSTREAM_SCHEMA, FINANCIALS_SCHEMA, ATTRIBUTES_SCHEMA) for f in s.fields}
GOLD_SCHEMA = T.StructType([T.StructField(c, _TYPES[c], True) for c in GOLD_COLUMNS])


def label_store(loans: DataFrame, mob: int = LABEL_MOB, dpd: int = LABEL_DPD,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One label per loan-month row at ``mob`` months on book.

    ``label`` is 1 when days past due reach ``dpd``, else 0 (NULL gives 0).
    Repeated and restated rows keep their own label rows. ``keep`` names further
    panel columns to return.
    """
    return loans.where(F.col("mob") == mob).select(
        "loan_id", "Customer_ID", flag_at_least("dpd", dpd).alias("label"), "snapshot_date", *keep)


LABEL_SCHEMA = T.StructType([
    T.StructField("loan_id", T.StringType(), True),
    T.StructField("Customer_ID", T.StringType(), True),
    T.StructField("label", T.IntegerType(), True),
    T.StructField("snapshot_date", T.DateType(), True),
])
