"""Small worked examples with hand-checked results, and edge cases of every feature rule.

All rows here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions import scoring as sf
from riskloom.operators import encoding, features as feat, histogram, labeling, profile
from riskloom.sources import schemas

NAMES = ["Recency", "Frequency", "Monetary", "Cat_airtime", "Cat_financial_services", "Cat_utility_bill",
         "Ch_Channel_1", "Ch_Channel_2", "Ch_Channel_3", "Avg_Tx_Hour", "Std_Tx_Hour",
         "Channel_Diversity", "Category_Diversity", "Engagement_Score"]


def _txn(spark, rows):
    full = []
    for tid, cid, ts, amt, cat, ch in rows:
        full.append((tid, "B", "A", "S", cid, "UGX", 256, "P1", "PR", cat, ch,
                     None if amt is None else float(amt), None if amt is None else abs(int(amt)),
                     ts, 2, 0))
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def t(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def four(spark):
    return _txn(spark, [
        ("T1", "C1", t("2023-12-01 10:00:00"), 1000, "airtime", "Channel_1"),
        ("T2", "C1", t("2023-12-05 10:00:00"), 500, "utility_bill", "Channel_1"),
        ("T3", "C2", t("2023-01-01 10:00:00"), 100, "airtime", "Channel_2"),
        ("T4", "C3", t("2023-12-05 12:00:00"), 5000, "financial_services", "Channel_3"),
    ])


def test_rfm_and_counts_of_four_rows(four):
    rows = {r.CustomerId: r for r in feat.customer_features(four, NAMES).collect()}
    assert (rows["C1"].Frequency, rows["C1"].Monetary) == (2, 1500)
    assert (rows["C2"].Frequency, rows["C2"].Monetary) == (1, 100)
    assert [rows[c].Recency for c in ("C1", "C2", "C3")] == [1, 339, 1]
    assert rows["C1"].Cat_airtime == 1 and rows["C2"].Ch_Channel_2 == 1
    assert rows["C1"].Category_Diversity == pytest.approx(math.log(2))
    assert rows["C1"].Engagement_Score == pytest.approx(1.285714, abs=1e-6)
    assert rows["C2"].Engagement_Score == pytest.approx(-1)
    assert rows["C3"].Engagement_Score == pytest.approx(1)


def test_zscores_of_four_rows(spark, four):
    rfm = feat.customer_rfm(four)
    logs = labeling.log_rfm(rfm)
    sc = labeling.fit_scaler(logs, list(labeling.LOG_COLS.values()))
    z = {r.CustomerId: r for r in logs.select("CustomerId", *sc.apply(
        {labeling.LOG_COLS[c]: labeling.Z_COLS[c] for c in labeling.RFM})).collect()}
    assert z["C2"].z_recency == pytest.approx(1.414214, abs=1e-6)
    assert z["C1"].z_monetary == pytest.approx(0.305477, abs=1e-6)
    assert z["C2"].z_monetary == pytest.approx(-1.348570, abs=1e-6)


def test_amount_summary_of_four_rows(four):
    d = profile.describe(four, ["Amount"]).first()
    assert (d.mean, d.q25, d.q50, d.q75) == (1650, 400, 750, 2000)
    assert d.std == pytest.approx(2263.478150, abs=1e-6)
    bins = [r.bin for r in histogram.equal_width_histogram(four, "Amount").collect() if r.n]
    assert bins == [0, 4, 9, 49]
    logbins = [r.bin for r in histogram.log_histogram(four, "Amount").collect() if r.n]
    assert logbins == [0, 20, 29, 49]


@pytest.fixture(scope="module")
def edges(spark):
    return _txn(spark, [
        ("X1", "A", t("2024-01-01 23:00:00"), 100, "airtime", "web"),
        ("X2", "A", t("2024-01-03 01:00:00"), -40, "tv", "app"),
        ("X3", "B", t("2024-01-02 12:00:00"), -10, "tv", "web"),
        ("X4", "C", t("2024-01-05 00:30:00"), 0, None, "web"),
        ("X5", None, t("2024-01-05 06:00:00"), 7, "airtime", "web"),
    ])


def test_edge_rows(edges):
    rfm = {r.CustomerId: r for r in feat.customer_rfm(edges).collect()}
    assert set(rfm) == {"A", "B", "C"}
    assert [rfm[c].Recency for c in "ABC"] == [3, 3, 1]
    assert (rfm["B"].Frequency, rfm["B"].Monetary) == (0, 0.0)
    hs = {r.CustomerId: r for r in feat.hour_stats(edges).collect()}
    assert hs["A"].Avg_Tx_Hour == 12 and hs["A"].Std_Tx_Hour == pytest.approx(15.556349, abs=1e-6)
    div = {r.CustomerId: r.Channel_Diversity for r in feat.diversity(edges, "ChannelId", "Channel_Diversity").collect()}
    assert div["A"] == pytest.approx(math.log(2)) and div["B"] == 0.0
    cat = {r.CustomerId: r.Category_Diversity
           for r in feat.diversity(edges, "ProductCategory", "Category_Diversity").collect()}
    assert cat["C"] == 0.0 and math.copysign(1.0, cat["B"]) == 1.0
    eng = {r.CustomerId: r.Engagement_Score for r in feat.with_engagement(feat.customer_rfm(edges)).collect()}
    assert eng == pytest.approx({"A": 1.0, "B": -1.0, "C": 0.0})
    days = [(r.day.isoformat(), r.n) for r in profile.daily_volume(edges).orderBy("day").collect()]
    assert days == [("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-03", 1), ("2024-01-04", 0), ("2024-01-05", 2)]


def test_constant_column_zeroes_engagement(spark, edges):
    two = edges.filter(F.col("TransactionId").isin("X3", "X4"))
    eng = [r.Engagement_Score for r in feat.with_engagement(feat.customer_rfm(two)).collect()]
    assert eng == [0.0, 0.0]


@pytest.mark.parametrize("p,risk,score,label,policy", [
    (0.00, 0, 850, "Low Risk", "Good (Low Risk)"), (0.15, 0, 767, "Low Risk", "Good (Low Risk)"),
    (0.20, 0, 740, "Low Risk", "Good (Low Risk)"), (0.21, 0, 734, "Low Risk", "High Risk"),
    (0.50, 0, 575, "Low Risk", "High Risk"), (0.51, 1, 569, "High Risk", "High Risk"),
    (1.00, 1, 300, "High Risk", "High Risk")])
def test_score_boundaries(spark, p, risk, score, label, policy):
    cols = sf.score_columns(F.col("p"))
    r = spark.createDataFrame([(p,)], "p double").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (r.risk, r.credit_score, r.label, r.policy_label) == (risk, score, label, policy)


def test_woe_is_zero_for_null_and_unseen(spark):
    rows = [("a", 0), ("a", 1), ("b", 0)]
    df = spark.createDataFrame(rows, "k string, y int")
    m = encoding.woe_fit(df, ["k"], "y")
    tx = spark.createDataFrame([("t", None)], "TransactionId string, k string")
    assert encoding.woe_transform(tx, m, ["k"]).first().k_woe == 0.0


def test_response_json_and_percent_text(spark):
    import json
    df = spark.createDataFrame([(0.15,)], "p double")
    cols = sf.score_columns(F.col("p"))
    r = df.select(sf.response_json(cols["risk"], cols["risk_probability"], cols["label"],
                                   cols["credit_score"]).alias("j"),
                  sf.percent_text(F.col("p")).alias("pct")).first()
    assert json.loads(r.j) == {"risk": 0, "risk_probability": 0.15, "label": "Low Risk", "credit_score": 767}
    assert r.pct == "15.00%"
