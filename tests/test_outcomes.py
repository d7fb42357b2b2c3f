"""Jobs on observed outcomes and customer summaries against plain pandas versions of their rules."""

import numpy as np
import pandas as pd
import pytest
from riskloom.operators import outcomes as oc
from riskloom.operators.joins import lookup_join
from riskloom.plans import defaults, features, profile, scoring


@pytest.fixture(scope="module")
def txn(sf_small):
    t = pd.read_parquet(f"{sf_small}/transactions.parquet")
    return t[t.CustomerId.notna()]


@pytest.fixture(scope="module")
def borrowers(spark, sf_small):
    return defaults.default_training_table(spark, sf_small).toPandas()


def test_features_at_grant_use_only_earlier_transactions(borrowers, txn, sf_small):
    o = pd.read_parquet(f"{sf_small}/credit_outcomes.parquet")
    o = o[o.CustomerId.notna() & o.defaulted.isin([0, 1])]
    o = o.sort_values(["observed_at", "granted_at", "defaulted"]).groupby("CustomerId").tail(1)
    both = txn.merge(o[["CustomerId", "granted_at", "defaulted"]], on="CustomerId")
    both = both[both.TransactionStartTime < both.granted_at]
    got = borrowers.set_index("CustomerId")
    assert len(got) and set(got.index) == set(both.CustomerId) and not borrowers.isna().any().any()
    for customer, rows in both.groupby("CustomerId"):
        r, debits = got.loc[customer], rows.Amount[rows.Amount > 0]
        assert r.Recency == (rows.granted_at.iloc[0] - rows.TransactionStartTime.max()).days
        assert (r.Frequency, r.defaulted) == (len(debits), rows.defaulted.iloc[0])
        assert r.Monetary == pytest.approx(debits.sum())
        assert r.Cat_airtime == (rows.ProductCategory == "airtime").sum()
        assert r.Avg_Tx_Hour == pytest.approx(rows.TransactionStartTime.dt.hour.mean())
    norm = (got[["Recency", "Frequency", "Monetary"]] - got[["Recency", "Frequency", "Monetary"]].min())
    norm = norm / norm.max()
    assert np.allclose(got.Engagement_Score, norm.Frequency + norm.Monetary - norm.Recency)


def test_latest_outcome_holds(spark):
    rows = [(1, "a", "2026-01-01", "2026-02-01", 0), (1, "a", "2026-01-01", "2026-03-01", 1),
            (2, "b", "2026-01-01", "2026-02-01", None), (3, None, "2026-01-01", "2026-02-01", 1)]
    df = spark.createDataFrame(rows, "outcome_id long, CustomerId string, g string, o string, defaulted int")
    df = df.selectExpr("outcome_id", "CustomerId", "timestamp(g) granted_at", "timestamp(o) observed_at", "defaulted")
    assert [(r.CustomerId, r.defaulted) for r in oc.latest_outcomes(df).collect()] == [("a", 1)]


def test_backtest_and_cutoffs_agree_with_the_training_table(spark, sf_small, borrowers):
    weights = pd.read_parquet(f"{sf_small}/model_weights.parquet")
    w = weights[weights.model_id == "risk_lr_a"].set_index("feature").weight
    z = w["(intercept)"] + sum(w[f] * borrowers[f] for f in w.index if f in borrowers)
    p, bad = 1 / (1 + np.exp(-z)), borrowers.defaulted
    report = {r.model_id: r for r in defaults.stored_model_backtest(spark, sf_small).collect()}
    assert set(report) == set(weights.model_id)
    assert (report["risk_lr_a"].n, report["risk_lr_a"].n_defaulted) == (len(p), bad.sum())
    assert report["risk_lr_a"].brier == pytest.approx(((p - bad) ** 2).mean(), abs=1e-8)
    curve = defaults.approval_cutoff_curve(spark, sf_small).orderBy("cutoff_pct").collect()
    assert [r.cutoff_pct for r in curve] == list(range(5, 100, 5))
    for r in curve:
        approved = p <= r.cutoff_pct / 100
        assert r.n_approved == approved.sum()
        for share, side in ((r.default_share_approved, approved), (r.default_share_declined, ~approved)):
            assert share == (pytest.approx(bad[side].mean()) if side.any() else None)


def test_customer_summaries(spark, sf_small, txn):
    n = txn.groupby("CustomerId").size()
    bins = np.minimum(50 * (n - n.min()) // (n.max() - n.min()), 49)
    hist = profile.tx_count_histogram(spark, sf_small).toPandas().set_index("bin").n
    assert hist.to_dict() == bins.value_counts().reindex(range(50), fill_value=0).to_dict()
    fraud = txn.groupby("CustomerId").FraudResult.sum()
    spend = txn.groupby("CustomerId").Amount.sum()
    got = profile.customer_stats_summary(spark, sf_small).toPandas().set_index("measure")
    for measure, x in (("Tx_Count", n), ("Fraud_Count", fraud), ("Total_Spend", spend)):
        want = x.describe()
        assert np.allclose(got.loc[measure].astype(float), want, rtol=1e-9), measure
    curves = profile.customer_density_curves(spark, sf_small).toPandas()
    for measure, x in (("Tx_Count", n), ("Total_Spend", spend)):
        c, h = curves[curves.measure == measure], x.std() * len(x) ** -0.2
        want = np.exp(-0.5 * ((c.x.to_numpy()[:, None] - x.to_numpy()) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
        assert len(c) == 200 and np.allclose(c.density, want, rtol=1e-6, atol=1e-30)


def test_conflicts_name_the_columns_that_differ(spark):
    rows = [("a", 1.0, "x"), ("a", 1.0, "x"), ("a", 2.0, None), ("b", 1.0, "x"), ("b", 1.0, "x"),
            ("c", float("nan"), "x"), ("c", None, "x"), ("d", float("nan"), "x"), ("d", float("nan"), "x")]
    df = spark.createDataFrame(rows, "id string, Amount double, t string")
    got = {tuple(r.asDict().values()) if not r.changed else (r.id, r.n_rows, r.n_versions, tuple(r.changed), r.min_amount, r.max_amount)
           for r in profile.prof.conflicting_versions(df, "id", "Amount").collect()}
    assert got == {("a", 3, 2, ("Amount", "t"), 1.0, 2.0), ("c", 2, 2, ("Amount",), None, None)}


def test_conflicts_compare_whole_rows_of_repeated_ids_only(spark, monkeypatch):
    """A null id counts as an id, also where the repeated ids are too many to broadcast."""
    seen = []

    def join(big, small, on, how):
        seen.append(lookup_join(big, small, on, how, max_rows))
        return seen[-1]

    monkeypatch.setattr(profile.prof, "lookup_join", join)
    monkeypatch.setattr(profile.prof, "HASHES_PER_TASK", 10)
    rows = [(f"single{i}", 1.0, "x") for i in range(50)] + [("copy", 1.0, "x")] * 3 + [("a", 1.0, "x"), ("a", 1.0, "y"), (None, 1.0, "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, "id string, Amount double, t string")
    for max_rows in (100, 0):
        got = {r.id: (r.n_rows, r.n_versions, r.changed) for r in profile.prof.conflicting_versions(df, "id", "Amount").collect()}
        assert got == {"a": (2, 2, ["t"]), None: (2, 2, ["Amount"])}
        assert seen[-1].count() == 7
    assert profile.prof.conflicting_versions(df.limit(0), "id", "Amount").count() == 0


def test_client_drift_sums_to_client_summary(spark, sf_small):
    weekly = scoring.score_drift_by_client(spark, sf_small).toPandas()
    whole = scoring.client_risk_summary(spark, sf_small).toPandas().set_index("client").sort_index()
    assert weekly.groupby("client").n_scored.sum().to_dict() == whole.n_scored.to_dict()
    assert {d.weekday() for d in weekly.week_start} == {0}
    total = (weekly.mean_probability * weekly.n_scored).groupby(weekly.client).sum() / whole.n_scored
    assert np.allclose(total, whole.mean_probability)


def test_explanations_sum_to_the_distance_from_the_mean_score(spark, sf_small):
    parts = scoring.score_explanations(spark, sf_small).toPandas()
    p = scoring.customer_credit_scores(spark, sf_small).toPandas().set_index("CustomerId").risk_probability
    f = features.customer_features(spark, sf_small).toPandas().set_index("CustomerId")
    w = pd.read_parquet(f"{sf_small}/model_weights.parquet").query("model_id == 'risk_lr_a'").set_index("feature").weight
    z = sum(w.get(c, 0.0) * f[c] for c in f.columns)
    assert len(parts) == 21 * len(p)
    assert np.allclose(parts.groupby("CustomerId").contribution.sum().sort_index(), (z - z.mean()).sort_index(), atol=1e-8)
    ordered = parts.sort_values(["CustomerId", "rank"])
    assert (ordered.groupby("CustomerId").contribution.diff().dropna() <= 1e-9).all()
