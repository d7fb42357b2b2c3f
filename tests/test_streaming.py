"""Streams equal their batch counterparts, also across a stop and restart."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.plans import ingest
from riskloom.plans.sql import reference_sql
from riskloom.sources import schemas, tables
from tests.oracle import compare


@pytest.mark.parametrize("name,key", [("ingest_transactions", None), ("dedupe_transactions", None)])
def test_ingest_matches_sql(spark, sf_mid, name, key):
    compare(getattr(ingest, name)(spark, sf_mid), sf_mid, reference_sql(name), key=key)


def test_quarantine_plus_accepted_is_input(spark, sf_mid):
    from riskloom.operators.ingest import split_usable
    raw = tables.raw_transactions(spark, sf_mid)
    acc, quar = split_usable(raw)
    assert acc.count() + quar.count() == raw.count()
    assert quar.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0


def _chunks(spark, src_dir, name, schema, parts):
    """Split a small table into ``parts`` arrival slices, in file order."""
    from pyspark.sql import Window
    df = spark.read.schema(schema).parquet(tables.table_path(src_dir, name))
    n = df.count()
    idx = df.withColumn("__i", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    step = (n + parts - 1) // parts
    return [idx.filter((F.col("__i") > i * step) & (F.col("__i") <= (i + 1) * step)).drop("__i")
            for i in range(parts)]


def _deliveries(spark, sf_small, parts):
    """An empty feed folder beside the other tables, and a function that adds the next part of the transactions to it."""
    data = tempfile.mkdtemp(prefix="riskloom-stream-test-")
    for name in ("request_fields", "model_weights"):
        shutil.copy(tables.table_path(sf_small, name), data)
    chunks = iter(_chunks(spark, sf_small, "transactions", schemas.TRANSACTIONS, parts))

    def deliver():
        next(chunks).coalesce(1).write.mode("append").parquet(tables.table_path(data, "transactions"))

    return data, deliver
