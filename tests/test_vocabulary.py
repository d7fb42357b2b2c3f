"""Count columns learned from the feed."""

import os

import pytest

from riskloom.operators import vocabulary as voc
from riskloom.plans import features
from riskloom.sources import tables
from tests.conftest import data_root

SCHEMA = "CustomerId string, ProductCategory string, ChannelId string"
ROWS = [("a", "tv", "C1"), ("a", "TV ", "C1"), ("b", "tv", None), ("b", "a.b `c`", "c1"), (None, "lost", "lost"), ("c", None, None), ("c", "", "C1")]


def test_a_new_value_gets_a_column_after_a_refit_only(spark, tmp_path):
    spark = voc.exact_names(spark)
    txn = spark.createDataFrame(ROWS, SCHEMA)
    before = voc.learn_columns(voc.column_usage(txn.where("CustomerId = 'a'")), str(tmp_path / "v1"))
    assert before == ["Cat_TV ", "Cat_tv", "Ch_C1"]
    old = voc.customer_counts(txn, voc.stored_columns(spark, str(tmp_path / "v1")))
    assert old.columns == ["CustomerId", *before]
    assert {tuple(r) for r in old.collect()} == {("a", 1, 1, 2), ("b", 0, 1, 0), ("c", 0, 0, 1)}
    after = voc.learn_columns(voc.column_usage(txn), str(tmp_path / "v2"))
    assert after == sorted([*before, "Cat_", "Cat_a.b `c`", "Ch_c1"])
    path = str(tmp_path / "table")
    voc.customer_counts(txn, after).write.parquet(path)
    assert spark.read.parquet(path).columns == ["CustomerId", *after]


def test_comparison_with_the_model(spark):
    usage = voc.column_usage(spark.createDataFrame(ROWS, SCHEMA))
    found = {r["column"]: tuple(r)[1:] for r in voc.compare_columns(usage, ["Cat_Tv", "Cat_tv", "Ch_C1", "Ch_C9"]).collect()}
    assert found == {
        "Cat_tv": (True, True, 2, 2, None), "Cat_TV ": (True, False, 1, 1, "Cat_Tv"), "Cat_a.b `c`": (True, False, 1, 1, None),
        "Cat_": (True, False, 1, 1, None), "Cat_Tv": (False, True, 0, 0, None), "Ch_C1": (True, True, 3, 2, None),
        "Ch_c1": (True, False, 1, 1, "Ch_C1"), "Ch_C9": (False, True, 0, 0, None)}


def test_too_many_values_are_refused(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(voc, "MOST_COLUMNS", 2)
    with pytest.raises(ValueError, match="distinct values"):
        voc.learn_columns(voc.column_usage(spark.createDataFrame(ROWS, SCHEMA)), str(tmp_path / "x"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_equal_pandas(spark, folder):
    data = os.path.join(data_root(), folder)
    found = {r["column"]: (r["n"], r["n_customers"]) for r in features.learned_feature_columns(spark, data).where("in_data").collect()}
    feed = tables.transactions(spark, data).toPandas().dropna(subset=["CustomerId"])
    want = {}
    for prefix, column in voc.SOURCES.items():
        for value, rows in feed.groupby(column):
            want[prefix + value] = (len(rows), rows["CustomerId"].nunique())
    assert found == want
