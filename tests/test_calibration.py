"""Calibrated probabilities and the monthly back-test against plain versions of their rules."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import calibration, history
from riskloom.operators import features as feat
from riskloom.operators import outcomes as oc
from riskloom.plans import defaults
from riskloom.sources import tables


def never_falling(p, y):
    """Level of each distinct p: the greatest mean from a start up to it, lowest over all ends (min-max formula)."""
    xs = np.unique(p)
    n = np.r_[0, np.cumsum([(p == x).sum() for x in xs])]
    total = np.r_[0, np.cumsum([y[p == x].sum() for x in xs])]
    start, end = np.triu_indices(len(xs))
    mean = np.full((len(xs), len(xs)), np.inf)
    mean[start, end] = (total[end + 1] - total[start]) / (n[end + 1] - n[start])
    lowest = np.minimum.accumulate(mean[:, ::-1], axis=1)[:, ::-1]
    return xs, np.where(np.tri(len(xs), dtype=bool).T, lowest, -np.inf).max(axis=0)


@pytest.mark.parametrize("parts", [1, 5])
def test_curve_is_the_best_never_falling_one(spark, parts):
    rng = np.random.default_rng(5)
    p = rng.integers(0, 40, 200) / 40
    y = (rng.random(200) < p ** 2).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"p": p, "y": y})).repartition(parts)
    curve = calibration.fit_curve(rows, "p", "y")
    asked = np.r_[-1.0, np.linspace(0, 1, 161), 2.0]
    got = calibration.calibrate(spark.createDataFrame(pd.DataFrame({"q": asked})), curve, "q", "g").toPandas().sort_values("q")
    assert np.allclose(got.g, np.interp(asked, *never_falling(p, y)))


def test_without_borrowers_there_is_no_curve(spark):
    none = spark.createDataFrame([], "p double, y int")
    assert calibration.fit_curve(none, "p", "y") is None
    assert calibration.calibrate(spark.createDataFrame([(0.5,)], "p double"), None, "p", "g").first().g is None


def test_customers_get_the_borrowers_default_rate(spark, sf_mid):
    got = defaults.calibrated_default_probabilities(spark, sf_mid).toPandas().sort_values("model_probability")
    w = pd.read_parquet(f"{sf_mid}/model_weights.parquet").query("model_id == 'risk_lr_a'").set_index("feature").weight
    b = defaults.default_training_table(spark, sf_mid).toPandas()
    p = (1 / (1 + np.exp(-(w["(intercept)"] + sum(w[f] * b[f] for f in w.index if f in b))))).round(9)
    xs, level = never_falling(p.to_numpy(), b.defaulted.to_numpy())
    assert got.CustomerId.is_unique and got.default_probability.is_monotonic_increasing
    assert np.allclose(got.default_probability, np.interp(got.model_probability, xs, level), atol=1e-6)
    assert np.interp(p, xs, level).mean() == pytest.approx(b.defaulted.mean())
    assert (got.credit_score == np.floor(850 - 550 * got.default_probability)).all()


def test_months_are_predicted_from_what_was_known(spark, sf_mid):
    got = {r.month: r for r in defaults.scorecard_monthly_backtest(spark, sf_mid).collect()}
    table = defaults.default_training_table(spark, sf_mid)
    granted = table.select(F.date_trunc("month", "granted_at").cast("date").alias("m"), "defaulted").toPandas()
    assert {m: r.n_test for m, r in got.items()} == granted.m.value_counts().to_dict()
    first = got[min(got)]
    assert (first.n_train, first.mean_probability, first.roc_auc) == (0, None, None)

    month, names = dt.date(2026, 9, 1), [f.name for f in tables.request_fields(spark, sf_mid)]
    known = tables.credit_outcomes(spark, sf_mid).where(F.col("observed_at") < F.lit(month))
    train = oc.features_at_grant(tables.transactions(spark, sf_mid), oc.latest_outcomes(known), names)
    test = table.where(F.date_trunc("month", "granted_at") == F.lit(month)).toPandas()
    ends = train.select("Recency", "Frequency", "Monetary").toPandas().agg(["min", "max"])
    r, f, m = ((test[c] - ends[c]["min"]) / (ends[c]["max"] - ends[c]["min"]) for c in ends)
    test["Engagement_Score"] = f + m - r
    z = defaults.fit_scorecard(train, names).transform(spark.createDataFrame(test)).select("defaulted", "log_odds").toPandas()
    odds = z.log_odds.round(6).to_numpy()
    bad, good = odds[z.defaulted == 1][:, None], odds[z.defaulted == 0]
    assert got[month].n_train == train.count()
    assert got[month].mean_probability == pytest.approx((1 / (1 + np.exp(-odds))).mean(), abs=1e-5)
    assert got[month].roc_auc == pytest.approx(((bad > good) + (bad == good) / 2).mean(), abs=1e-3)


def test_monthly_features_equal_those_of_a_feed_that_ends_there(spark, sf_small):
    names = [f.name for f in tables.request_fields(spark, sf_small)]
    txn, cut = tables.transactions(spark, sf_small), F.to_timestamp(F.lit("2026-07-01"))
    got = history.features_by_month(txn, names).where("month = '2026-07-01'").toPandas().set_index("CustomerId").sort_index()
    want = feat.customer_features(txn.where(F.col(feat.TS) < cut), names, as_of=cut).toPandas().set_index("CustomerId").sort_index()
    assert len(want) and (got.index == want.index).all()
    assert np.allclose(got[names].astype(float), want[names].astype(float))
