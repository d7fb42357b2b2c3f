"""Proxy label laws: stable 3-means partition, riskiest cluster, stored state reuse."""

import numpy as np
import pytest

from riskloom.plans import labeling as jobs
from riskloom.plans.sql import reference_sql
from tests.oracle import compare


@pytest.mark.parametrize("name", ["log_rfm", "standardized_log_rfm"])
def test_log_and_zscores_match_sql(spark, sf_mid, name):
    compare(getattr(jobs, name)(spark, sf_mid), sf_mid, reference_sql(name), key=["CustomerId"])


@pytest.fixture(scope="module")
def fitted(spark, sf_mid):
    return jobs.build_training_table(spark, sf_mid)


def test_partition_is_stable_and_non_empty(spark, sf_mid, fitted):
    z = jobs.standardized_log_rfm(spark, sf_mid).toPandas().set_index("CustomerId")
    cl = jobs.rfm_kmeans_clusters(spark, sf_mid).toPandas().set_index("CustomerId")
    assert len(cl) == len(z)
    pts = z.loc[cl.index, ["z_recency", "z_frequency", "z_monetary"]].to_numpy()
    lab = cl["Cluster"].to_numpy()
    assert set(lab) == {0, 1, 2}
    means = np.array([pts[lab == k].mean(axis=0) for k in range(3)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(lab)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_profile_riskiest_and_balance(spark, sf_mid, fitted):
    prof = jobs.cluster_profile(spark, sf_mid).toPandas()
    labels = jobs.proxy_risk_label(spark, sf_mid).toPandas()
    assert prof["n"].sum() == len(labels)
    score = prof["mean_recency"] - prof["mean_frequency"] - prof["mean_monetary"]
    risky = jobs.riskiest_cluster(spark, sf_mid).first()
    assert risky.risk_score == pytest.approx(score.max())
    assert risky.Cluster == int(prof.loc[score.idxmax(), "Cluster"])
    bal = {r.is_high_risk: r.n for r in jobs.label_balance(spark, sf_mid).collect()}
    assert bal[1] == risky.n and bal[0] + bal[1] == len(labels)
    assert int(labels["is_high_risk"].sum()) == risky.n


def test_training_table_columns_and_label(spark, sf_mid, fitted):
    t = jobs.customer_training_table(spark, sf_mid)
    assert t.columns[0] == "CustomerId" and t.columns[-1] == "is_high_risk" and len(t.columns) == 23
    from riskloom.plans import features
    want = features.customer_features(spark, sf_mid).toPandas().set_index("CustomerId").sort_index()
    got = t.toPandas().set_index("CustomerId").sort_index()
    assert list(got.index) == list(want.index)
    np.testing.assert_allclose(got[want.columns].to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-9)
    labels = jobs.proxy_risk_label(spark, sf_mid).toPandas().set_index("CustomerId").sort_index()
    assert (got["is_high_risk"] == labels["is_high_risk"]).all()


def test_stored_clusters_reassign_without_refit(spark, sf_mid, fitted):
    from riskloom.operators.labeling import ProxyLabelModel
    model = ProxyLabelModel.load(spark, fitted.model_path)
    out = jobs.assign_clusters_with_stored_model(spark, sf_mid).toPandas()
    from riskloom.plans import features
    rfm = features.customer_rfm_as_of(spark, sf_mid).toPandas().set_index("CustomerId")
    assert set(out["CustomerId"]) == set(rfm.index)
    x = np.log1p(rfm.loc[out["CustomerId"], ["Recency", "Frequency", "Monetary"]].to_numpy(float))
    mean = np.array([model.scaler.means[c] for c in ["log_recency", "log_frequency", "log_monetary"]])
    sd = np.array([model.scaler.stds[c] or 1.0 for c in ["log_recency", "log_frequency", "log_monetary"]])
    z = (x - mean) / sd
    d = ((z[:, None, :] - np.array(model.centroids)[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == out["Cluster"].to_numpy()).all()
    assert ((out["Cluster"] == model.riskiest).astype(int) == out["is_high_risk"]).all()


def test_label_drift_uses_stored_state(spark, sf_mid, fitted):
    drift = jobs.customer_label_drift(spark, sf_mid).toPandas().set_index("CustomerId").sort_index()
    now = jobs.assign_clusters_with_stored_model(spark, sf_mid).toPandas().set_index("CustomerId")
    from riskloom.plans import features
    rfm = features.customer_rfm(spark, sf_mid).toPandas().set_index("CustomerId").sort_index()
    assert list(drift.index) == list(rfm.index)
    assert (drift["Recency_now"] == rfm["Recency"]).all()
    then = drift.dropna(subset=["Cluster_then"])
    assert set(then.index) == set(now.index)
    assert (then["Cluster_then"].astype(int) == now.loc[then.index, "Cluster"]).all()
    changed = then["is_high_risk_then"].astype(int) != then["is_high_risk_now"]
    assert (changed == then["label_changed"]).all()
    assert not drift.loc[drift["Cluster_then"].isna(), "label_changed"].any()
