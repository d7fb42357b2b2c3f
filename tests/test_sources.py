"""Readers and writers: declared schemas, CSV round trips, NaN amounts as NULL."""

import os
import tempfile

from pyspark.sql import DataFrameWriter, functions as F

from riskloom.plans import features, ingest
from riskloom.plans.labeling import training_schema
from riskloom.sources import schemas, tables


def test_parquet_reader_turns_nan_into_null(spark, sf_mid):
    raw = tables.raw_transactions(spark, sf_mid)
    clean = tables.transactions(spark, sf_mid)
    nan = raw.filter(F.isnan("Amount")).count()
    assert nan > 0
    assert clean.filter(F.isnan("Amount")).count() == 0
    assert clean.filter(F.col("Amount").isNull()).count() == raw.filter(F.col("Amount").isNull()).count() + nan
    assert clean.schema == schemas.TRANSACTIONS


def test_transactions_csv_round_trip(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="riskloom-csv-"), "txn")
    src = tables.transactions(spark, sf_small)
    tables.write_table(src, out, fmt="csv")
    back = tables.read_transactions_csv(spark, out)
    assert back.schema == schemas.TRANSACTIONS
    cols = schemas.TRANSACTION_COLUMNS
    assert back.select(cols).exceptAll(src.select(cols)).count() == 0
    assert src.select(cols).exceptAll(back.select(cols)).count() == 0


def test_feature_table_csv_round_trip(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="riskloom-csv-"), "features")
    names = features.model_feature_names(spark, sf_small)
    cust = features.customer_features(spark, sf_small).withColumn("is_high_risk", F.lit(0))
    tables.write_table(cust, out, fmt="csv")
    back = tables.read_features(spark, out, training_schema(names), fmt="csv")
    assert back.columns[0] == "CustomerId"
    assert back.schema == training_schema(names)
    assert back.count() == cust.count()
    joined = back.alias("b").join(cust.alias("c"), "CustomerId")
    for n in names:
        diff = joined.filter(F.abs(F.col(f"b.{n}").cast("double") - F.col(f"c.{n}").cast("double"))
                             > 1e-9 * (1 + F.abs(F.col(f"c.{n}").cast("double")))).count()
        assert diff == 0, n


def test_csv_load_counts_what_it_cannot_read(spark):
    """Text survives exactly; an unreadable value costs neither its row nor the row's other values."""
    work = tempfile.mkdtemp(prefix="riskloom-csv-")
    header = "TransactionId,Amount,Value,TransactionStartTime,ProductCategory,Unknown\n"
    # Deliberately broken fields, made up for this test.
    lines = ['t1,1.5,2,2026-01-02T03:04:05.678901Z," a ""b"", c\r\nd ",x\n', "t2,n/a,12.5,2026-02-30 00:00:00,,\n", 't3,NaN,,,"",\n', "t4,-1e3,7,2026-03-01 00:00:00,\\n,\n"]
    for i, part in enumerate((lines[:2], lines[2:])):
        with open(os.path.join(work, f"feed{i}.csv"), "w", newline="") as f:
            f.write(header + "".join(part))
    report = {r["column"]: tuple(r)[1:] for r in tables.load_transactions_csv(spark, work + "/*.csv", work + "/out").collect()}
    assert list(report) == schemas.TRANSACTION_COLUMNS
    assert report["TransactionId"] == (4, 4, 0, 0) and report["AccountId"] == (4, 0, 4, 0)
    assert report["Amount"] == (4, 2, 0, 2) and report["Value"] == (4, 2, 1, 1)
    assert report["TransactionStartTime"] == (4, 2, 1, 1) and report["ProductCategory"] == (4, 2, 2, 0)
    loaded = spark.read.parquet(work + "/out")
    assert loaded.schema == schemas.TRANSACTIONS
    rows = {r["TransactionId"]: r for r in loaded.collect()}
    assert rows["t1"]["ProductCategory"] == ' a "b", c\r\nd ' and rows["t1"]["TransactionStartTime"].microsecond == 678901
    assert rows["t4"]["ProductCategory"] == "\\n" and (rows["t4"]["Amount"], rows["t4"]["Value"]) == (-1000.0, 7)


def test_csv_files_have_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 10)
    out = tables.write_table(spark.range(35).coalesce(1), str(tmp_path / "csv"), fmt="csv")
    files = [f.read_text().splitlines()[1:] for f in (tmp_path / "csv").glob("*.csv")]
    assert sorted(map(len, files)) == [5, 10, 10, 10]
    assert spark.read.csv(out, header=True).count() == 35


def test_ingest_writes_both_tables_without_sorting(spark, sf_small, tmp_path, monkeypatch):
    """A partitioned write would sort all rows of a task."""
    def refuse(*args):
        raise AssertionError("a partitioned write")

    monkeypatch.setattr(ingest, "output_path", lambda *args: str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    accepted = ingest.ingest_transactions(spark, sf_small)
    raw = tables.raw_transactions(spark, sf_small)
    held_back = ingest.quarantined_rows(spark, str(tmp_path))
    assert accepted.count() > 0 and held_back.where("reason is null").count() == 0
    both = accepted.select(raw.columns).unionAll(held_back.select(raw.columns))
    assert both.exceptAll(raw).count() == raw.exceptAll(both).count() == 0
