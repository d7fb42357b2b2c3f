"""Properties over generated transaction sets (all rows are made up by the generator)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import scoring as sf
from riskloom.operators import features as feat, histogram
from riskloom.sources import schemas

NAMES = ["Recency", "Frequency", "Monetary", "Cat_a", "Cat_b", "Cat_c", "Ch_x", "Ch_y",
         "Avg_Tx_Hour", "Std_Tx_Hour", "Channel_Diversity", "Category_Diversity", "Engagement_Score"]
BASE = dt.datetime(2026, 1, 1)

row = st.tuples(
    st.sampled_from(["c1", "c2", "c3", "c4", None]),
    st.one_of(st.none(), st.integers(0, 400 * 24 * 60)),
    st.one_of(st.none(), st.floats(-5000, 5000, allow_nan=False), st.just(float("nan"))),
    st.sampled_from(["a", "b", "c", "A", "a ", None]),
    st.sampled_from(["x", "y", "z", None]),
)


def _frame(spark, rows):
    full = []
    for i, (cid, minutes, amt, cat, ch) in enumerate(rows):
        ts = None if minutes is None else BASE + dt.timedelta(minutes=minutes)
        full.append((f"T{i}", "B", "A", "S", cid, "UGX", 256, "P", "PR", cat, ch,
                     amt, None if amt is None or amt != amt else int(abs(amt)), ts, 0, i % 2))
    df = spark.createDataFrame(full, schemas.TRANSACTIONS)
    return df.withColumn("Amount", F.when(F.isnan("Amount"), None).otherwise(F.col("Amount")))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_features_hold_their_laws_and_ignore_partitioning(spark, rows):
    df = _frame(spark, rows)
    a = {r.CustomerId: r.asDict() for r in feat.customer_features(df, NAMES).collect()}
    b = {r.CustomerId: r.asDict() for r in feat.customer_features(df.repartition(5), NAMES).collect()}
    assert a.keys() == b.keys()
    for cid, r in a.items():
        for k, v in r.items():
            if isinstance(v, float):
                assert math.isclose(v, b[cid][k], rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert v == b[cid][k]
        timed = any(c == cid and m is not None for c, m, *_ in rows)
        assert (r["Recency"] >= 1) if timed else (r["Recency"] == 0)
        k_cat = sum(1 for c in ("Cat_a", "Cat_b", "Cat_c") if r[c] > 0)
        assert 0.0 <= r["Category_Diversity"] <= math.log(max(k_cat, 1)) + 1e-12
        assert math.copysign(1.0, r["Category_Diversity"]) == 1.0
        assert -1.0 - 1e-12 <= r["Engagement_Score"] <= 2.0 + 1e-12
        assert all(v is not None for v in r.values())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60))
def test_histogram_counts_add_up(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    h = histogram.equal_width_histogram(df, "x", 50).collect()
    n = sum(1 for x in xs if x is not None)
    assert sum(r.n for r in h) == n
    assert len(h) == (50 if n else 0)


def test_score_never_rises_with_probability(spark):
    ps = spark.range(0, 1001).select((F.col("id") / 1000.0).alias("p"))
    scores = [r.s for r in ps.select(sf.credit_score(F.col("p")).alias("s")).orderBy("p").collect()]
    assert all(a >= b for a, b in zip(scores, scores[1:]))
    assert scores[0] == 850 and scores[-1] == 300
