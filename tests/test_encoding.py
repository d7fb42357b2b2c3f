"""Weight of evidence and information value against reference SQL and a hand-worked case."""

import math

import pytest

from riskloom.operators import encoding as enc
from riskloom.plans import encoding as jobs
from riskloom.plans.sql import reference_sql
from tests.oracle import compare

CASES = {"woe_fit": ["feature", "value"], "woe_transform": None, "information_value": ["feature"]}


@pytest.mark.parametrize("name", sorted(CASES))
def test_encoding_job_matches_sql(spark, sf_mid, name):
    compare(getattr(jobs, name)(spark, sf_mid), sf_mid, reference_sql(name), key=CASES[name],
            rtol=1e-9, atol=1e-9)


def test_woe_small_case(spark):
    # made-up category/target rows for the test, including a null category
    rows = [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("b", 1), ("b", 1), ("c", 0), (None, 1)]
    df = spark.createDataFrame(rows, "k string, y int")
    got = {r.value: r for r in enc.woe_fit(df, ["k"], "y").collect()}
    assert (got["a"].good, got["a"].bad) == (2, 1)
    assert got["a"].woe == pytest.approx(0.405464, abs=1e-6)
    assert got["b"].woe == pytest.approx(-0.980827, abs=1e-6)
    assert got["c"].woe == pytest.approx(12.429220, abs=1e-6)
    iv = enc.information_value(df, ["k"], "y", amount=None).first().iv
    assert iv == pytest.approx(3.583560, abs=1e-6)
    mapping = enc.woe_fit(df, ["k"], "y")
    tx = spark.createDataFrame([("t1", "a"), ("t2", None), ("t3", "zzz")], "TransactionId string, k string")
    out = {r.TransactionId: r.k_woe for r in enc.woe_transform(tx, mapping, ["k"]).collect()}
    assert out["t1"] == pytest.approx(math.log((2 / 4 + 1e-6) / (1 / 3 + 1e-6)))
    assert out["t2"] == 0.0 and out["t3"] == 0.0
