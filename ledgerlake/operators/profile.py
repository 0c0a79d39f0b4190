"""Data-quality profiles of raw tables.

Every profile is one aggregation over a long-format union of all the tables
it covers, so the cluster reads each table once per profile no matter how
many columns it has, and partial aggregation combines values map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.cleaning import is_number, is_ssn, number_before_underscore, parse_number, strip_underscores
from ledgerlake.functions.dates import parse_date
from ledgerlake.operators.stats import counted_ranges, exact_quantiles, moments, unpivot_values, weighted_moments
from ledgerlake.sources.store import shared_root

# Text tokens that spreadsheet and dataframe tools read as a missing value.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

QUARTILES = [0.25, 0.5, 0.75]
# Rank accuracy of the approximate quartiles: relative rank error 1 / accuracy.
APPROX_ACCURACY = 1_000


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count, column names and Spark SQL types of each table."""
    frames = []
    for name, df in tables.items():
        names = F.array(*[F.lit(f.name) for f in df.schema.fields]).cast("array<string>")
        types = F.array(*[F.lit(f.dataType.simpleString()) for f in df.schema.fields]).cast("array<string>")
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"),
            names.alias("column_names"), types.alias("column_types")))
    return _union(frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null cells per table and column, every column listed."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        frames.append(unpivot_values(agg, df.columns, value_name="nulls").select(
            F.lit(name).alias("table"), "column", F.col("nulls").cast("long")))
    return _union(frames)


def count_null_cells(df: DataFrame) -> DataFrame:
    """Total null cells of a table, as one row ``null_cells``."""
    per_row = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    return df.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("long").alias("null_cells"))


def numeric_long(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(table, column, value) for every listed numeric column, text read as double."""
    return _union([
        unpivot_values(df, cols, value=lambda c: parse_number(c)).select(F.lit(name).alias("table"), "column", "value")
        for name, (df, cols) in tables.items()
    ])


def _quartiles(values: DataFrame, **counts) -> DataFrame:
    """Exact quartiles of ``value`` per table and column."""
    by = ["table", "column"]
    return exact_quantiles(values, by, "value", QUARTILES, **counts).select(
        *by, F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))


def describe_numeric(tables: dict[str, tuple[DataFrame, list[str]]], approx: bool = False,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of numeric text columns.

    Quartiles are exact with linear interpolation by default: a first pass
    takes the moments and counts values per narrow range, a second one ranks
    the values of the ranges that hold a quartile. ``approx=True`` instead
    uses bounded-memory sketches whose quartiles are values of the column
    within ``1/accuracy`` of the rank. Every listed column gets a row; its
    statistics are NULL when it has no number.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    listed = spark.createDataFrame([(t, c) for t, (_, cols) in tables.items() for c in cols],
                                   "table string, column string")
    long = numeric_long(tables)
    cols = ["table", "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    if approx:
        qs = F.percentile_approx("value", QUARTILES, accuracy)
        stats = long.groupBy("table", "column").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max"), qs.alias("qs"))
        stats = stats.select("table", "column", "count", "mean", "std", "min", "max",
                             F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"))
    else:
        ranges = counted_ranges(long, ["table", "column"], "value")
        stats = moments(ranges, ["table", "column"]).join(_quartiles(long, ranges=ranges), ["table", "column"])
    out = listed.join(stats, ["table", "column"], "left")
    return out.select(*[F.coalesce("count", F.lit(0)).cast("long").alias("count") if c == "count" else c
                        for c in cols])


def describe_categorical(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per text column.

    Ties for the most frequent value go to the smallest value (code-point order).
    """
    long = _union([
        unpivot_values(df, cols, value=lambda c: F.col(c).cast("string")).select(
            F.lit(name).alias("table"), "column", "value")
        for name, (df, cols) in tables.items()
    ])
    freq = long.where(F.col("value").isNotNull()).groupBy("table", "column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    out = freq.groupBy("table", "column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"))
    # Columns holding only nulls still get a row; the list comes from the schema.
    spark = long.sparkSession
    cols = spark.createDataFrame([(t, c) for t, (_, cs) in tables.items() for c in cs], "table string, column string")
    return cols.join(F.broadcast(out), ["table", "column"], "left").select(
        "table", "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top", F.col("freq").cast("long").alias("freq"))


def describe_text_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Inferred type, missing cells and summary statistics of every text column.

    Cells that are null, empty or a missing-value token are missing; all others
    count. A column is a ``number`` if each of these reads as one (so is a column
    without any), else ``text``. Texts get their distinct values, the most frequent
    one (ties go to the smallest) and its count; numbers get mean, sample
    deviation, extremes and exact quartiles. What belongs to the other type is null.
    Cells are read and counted once; both kinds of statistics start from the counts.
    """
    by = ["table", "column"]
    columns = {t: [f.name for f in df.schema if isinstance(f.dataType, T.StringType)] for t, df in tables.items()}
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        [(t, c, tables[t].columns.index(c) + 1) for t, names in columns.items() for c in names],
        "table string, column string, position int")
    cells = _union([unpivot_values(df, columns[t]).select(F.lit(t).alias("table"), "column", "value")
                    for t, df in tables.items()])
    shared_root(cells.sparkSession)
    counted = cells.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    absent = F.col("value").isNull() | F.col("value").isin("", *MISSING_TOKENS)
    present = F.when(~absent, F.col("value"))
    found = counted.groupBy(*by).agg(
        F.sum(F.when(absent, 0).otherwise(F.col("n"))).alias("count"),
        F.sum(F.when(absent, F.col("n")).otherwise(0)).alias("missing"),
        F.count(present).alias("unique"),
        F.min_by(present, F.when(~absent, F.struct(-F.col("n"), "value"))).alias("top"),
        F.max(F.when(~absent, F.col("n"))).alias("freq"),
        F.coalesce(F.bool_and(is_number(present)), F.lit(True)).alias("numeric"))
    numbers = counted.where(~absent).join(F.broadcast(found.where("numeric").select(*by)), by).select(
        *by, parse_number("value").alias("value"), "n")
    statistics = weighted_moments(numbers, by, "value", "n").drop("count").join(_quartiles(numbers, rows="n"), by)
    is_text = ~F.coalesce("numeric", F.lit(True))
    return listed.join(found, by, "left").join(statistics, by, "left").select(
        *by, "position", F.when(is_text, "text").otherwise("number").alias("type"),
        F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("missing", F.lit(0)).alias("missing"),
        *[F.when(is_text, F.col(c)).alias(c) for c in ("unique", "top", "freq")],
        "mean", "std", "min", "q25", "q50", "q75", "max")


def date_range(tables: dict[str, DataFrame], column: str = "snapshot_date") -> DataFrame:
    """Earliest and latest parsed date per table; tables lacking the column are skipped."""
    return _union([
        df.agg(F.min(parse_date(column)).alias("min_date"), F.max(parse_date(column)).alias("max_date"))
        .select(F.lit(name).alias("table"), "min_date", "max_date")
        for name, df in tables.items() if column in df.columns
    ])


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Position, type, rows, nulls and exact distinct values of every column."""
    frames = []
    for name, df in tables.items():
        meta = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
        # Timestamps are compared as instants: local text repeats an hour when clocks go back.
        pairs = [F.struct(F.lit(p).alias("position"), F.lit(c).alias("column"), F.lit(t).alias("type"),
                          (F.unix_micros(c) if t == "timestamp" else F.col(c)).cast("string").alias("value"))
                 for p, c, t in meta]
        frames.append(df.select(F.lit(name).alias("table"), F.explode(F.array(*pairs)).alias("kv"))
                      .select("table", "kv.*"))
    long = _union(frames)
    # First combine repeats of a value, then count values per column.
    per_value = long.groupBy("table", "column", "position", "type", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table", "column", "position", "type").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.count("value").cast("long").alias("distinct"),
    ).select("table", "column", F.col("position").cast("int"), "type", "rows", "nulls", "distinct")


def missing_tokens(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls, blank values and missing-value tokens per text column."""
    frames = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c)
            aggs += [F.count_if(v.isNull()).alias(f"n{i}"), F.count_if(v.rlike(r"^\s*\z")).alias(f"b{i}"),
                     F.count_if(v.isin(MISSING_TOKENS)).alias(f"t{i}")]
        agg = df.agg(*aggs)
        per = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"),
                        F.col(f"b{i}").alias("blanks"), F.col(f"t{i}").alias("tokens")) for i, c in enumerate(cols)]
        frames.append(agg.select(F.explode(F.array(*per)).alias("kv")).select(
            F.lit(name).alias("table"), "kv.column", F.col("kv.nulls").cast("long").alias("nulls"),
            F.col("kv.blanks").cast("long").alias("blanks"), F.col("kv.tokens").cast("long").alias("tokens")))
    return _union(frames)


def unparseable_numbers(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Non-null values that are not numbers, as delivered and after deleting '_'."""
    frames = []
    for name, (df, cols) in tables.items():
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c)
            aggs += [F.count(v).alias(f"a{i}"), F.count_if(v.isNotNull() & ~is_number(v)).alias(f"u{i}"),
                     F.count_if(v.isNotNull() & ~is_number(strip_underscores(v))).alias(f"c{i}")]
        agg = df.agg(*aggs)
        per = [F.struct(F.lit(c).alias("column"), F.col(f"a{i}").alias("non_null"),
                        F.col(f"u{i}").alias("unparseable"),
                        F.col(f"c{i}").alias("unparseable_after_cleaning")) for i, c in enumerate(cols)]
        frames.append(agg.select(F.explode(F.array(*per)).alias("kv")).select(
            F.lit(name).alias("table"), "kv.column", F.col("kv.non_null").cast("long").alias("non_null"),
            F.col("kv.unparseable").cast("long").alias("unparseable"),
            F.col("kv.unparseable_after_cleaning").cast("long").alias("unparseable_after_cleaning")))
    return _union(frames)


# ------------------------------------------------------------ attribute validity

AGE_VALID_MIN, AGE_VALID_MAX = 18, 99


def attribute_flags(attributes: DataFrame) -> DataFrame:
    """Raw attributes with the profiling age parse and validity flags.

    ``Age`` becomes ``age_value`` (text cut at the first '_', read as double),
    ``snapshot_date`` is parsed leniently, and ``is_age_valid`` (18 to 99,
    false when NULL) and ``is_ssn_valid`` (NULL when SSN is NULL) are added.
    """
    age = number_before_underscore("Age")
    return attributes.select(
        "Customer_ID", "Name", age.alias("age_value"), "SSN", "Occupation",
        parse_date("snapshot_date").alias("snapshot_date"), "received_at",
        F.coalesce(age.between(AGE_VALID_MIN, AGE_VALID_MAX), F.lit(False)).alias("is_age_valid"),
        is_ssn("SSN").alias("is_ssn_valid"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each non-null value of each column, most frequent first."""
    long = unpivot_values(df, columns, name="flag")
    out = long.where(F.col("value").isNotNull()).groupBy("flag", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    return out.orderBy(F.desc("rows"), F.asc("value"), F.asc("flag"))
