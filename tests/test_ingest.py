"""Removal of exact copies from a feed."""

import math

from pyspark.sql import functions as F

from riskloom.operators import ingest


def test_no_task_holds_many_rows_while_copies_are_removed(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    rows = spark.range(6000).select((F.col("id") % 3000).alias("n"), F.concat(F.lit("t"), F.col("id") % 3000).alias("name"))
    sizes = ingest.dedupe(rows).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 3000 and sizes.max() < 150


def test_nulls_nans_and_zeros_are_equal_to_their_like(spark):
    # made-up amounts for the test
    rows = [("a", None), ("a", None), ("b", math.nan), ("b", math.nan), ("c", 0.0), ("c", -0.0), (None, 1.0), (None, 1.0), ("d", 1.0)]
    got = ingest.dedupe(spark.createDataFrame(rows, "name string, amount double").repartition(5)).collect()
    assert sorted((str(r.name), str(r.amount)) for r in got) == [("None", "1.0"), ("a", "None"), ("b", "nan"), ("c", "0.0"), ("d", "1.0")]
