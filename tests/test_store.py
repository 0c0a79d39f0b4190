"""Month-partitioned storage: replace, clear, read back, fail on unwritten months."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from ledgerlake.sources.raw import read_csv_text
from ledgerlake.sources.store import read_snapshot, read_store, write_snapshots

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("snapshot_date", T.DateType())])
JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="store-test-"), "t")


def _rows(df):
    return sorted((r["k"], r["snapshot_date"]) for r in df.collect())


def test_csv_months_are_compressed(spark):
    root = _root()
    write_snapshots(spark.createDataFrame([(f'a "{i % 7}",\n', JAN) for i in range(5_000)], SCHEMA), root, [JAN], "csv")
    files = [os.path.join(d, f) for d, _, found in os.walk(root) for f in found if f.startswith("part-")]
    assert sum(map(os.path.getsize, files)) < 5_000
    assert _rows(read_store(spark, root, SCHEMA, "csv")) == sorted((f'a "{i % 7}",\n', JAN) for i in range(5_000))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_rewrite_replaces_only_requested_months(spark, fmt):
    root = _root()
    first = spark.createDataFrame([("a", JAN), ("b", FEB), ("c", MAR)], SCHEMA)
    counts = write_snapshots(first, root, [JAN, FEB, MAR], fmt)
    assert counts == {JAN: 1, FEB: 1, MAR: 1}
    again = spark.createDataFrame([("b2", FEB), ("b3", FEB)], SCHEMA)
    write_snapshots(again, root, [FEB], fmt)
    assert _rows(read_store(spark, root, SCHEMA, fmt)) == [("a", JAN), ("b2", FEB), ("b3", FEB), ("c", MAR)]
    # A re-run that drops every row of a month leaves that month empty.
    counts = write_snapshots(spark.createDataFrame([], SCHEMA), root, [MAR], fmt)
    assert counts == {MAR: 0}
    assert _rows(read_store(spark, root, SCHEMA, fmt)) == [("a", JAN), ("b2", FEB), ("b3", FEB)]
    assert read_snapshot(spark, root, MAR, SCHEMA, fmt).count() == 0
    assert read_store(spark, root, SCHEMA, fmt).columns == ["k", "snapshot_date"]


def test_unwritten_month_is_an_error(spark):
    root = _root()
    write_snapshots(spark.createDataFrame([("a", JAN)], SCHEMA), root, [JAN])
    assert _rows(read_snapshot(spark, root, "2024-01-01", SCHEMA)) == [("a", JAN)]
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, root, "2025-01-01", SCHEMA).collect()


def test_empty_store_reads_as_no_rows(spark):
    assert read_store(spark, _root(), SCHEMA).count() == 0


def test_csv_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "raw.csv")
    # Made-up rows for the test.
    with open(path, "w") as f:
        f.write('Customer_ID,Type_of_Loan,Age\n')
        f.write('CUS_0x1,"Auto Loan, and ""Home"" Loan", 34_\n')
        f.write('CUS_0x2,,\n')
    df = read_csv_text(spark, path)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("CUS_0x1", 'Auto Loan, and "Home" Loan', " 34_"), ("CUS_0x2", None, None)]
    assert all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    header_only = os.path.join(folder, "empty.csv")
    with open(header_only, "w") as f:
        f.write("Customer_ID,Age\n")
    assert read_csv_text(spark, header_only).count() == 0


def test_rows_of_other_months_are_not_written(spark):
    root = _root()
    write_snapshots(spark.createDataFrame([("a", JAN), ("b", FEB)], SCHEMA), root, [JAN, FEB])
    counts = write_snapshots(spark.createDataFrame([("x", FEB), ("y", MAR)], SCHEMA), root, [FEB])
    assert counts == {FEB: 1}
    assert _rows(read_store(spark, root, SCHEMA)) == [("a", JAN), ("x", FEB)]


def test_csv_files_are_split_unless_values_hold_line_breaks(spark, tmp_path):
    folder = tmp_path / "a landing"
    folder.mkdir()
    (folder / "plain.csv").write_text("k,v\n" + "".join(f'{i},"a ""quoted"" one, {i}"\n' for i in range(5_000)))
    (folder / "broken.csv").write_text('k,v\nx,"one\n""two""\n"\ny,5\n')
    (folder / "stray.csv").write_text('k,v\nz,5" wide\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_csv_text(spark, str(folder))
        parts = df.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = dict(df.collect())
    assert len(got) == 5_003 and got["17"] == 'a "quoted" one, 17'
    assert (got["x"], got["y"], got["z"]) == ('one\n"two"\n', "5", '5" wide')
    assert parts > 5
