"""Order statistics and the drift report against plain versions."""

import math
import os

import numpy as np
import pytest

from riskloom.operators import quantiles
from riskloom.operators.drift import stability_report
from riskloom.plans import features, scoring
from tests.conftest import data_root


@pytest.mark.parametrize("digits", [2, 512])
def test_every_rank_of_hard_values(spark, monkeypatch, digits):
    """Heavy tails, repeats, neighbouring doubles, signed zeros and the largest doubles."""
    monkeypatch.setattr(quantiles, "DIGITS", digits)
    rng = np.random.default_rng(1)
    a = [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0), 5e-324, -5e-324, 0.0, -0.0, 1.7e308, -1.7e308, math.inf, -math.inf] + [7.5] * 9
    b = np.exp(rng.normal(0, 9, len(a))).tolist()
    rows = [(x, y, i % 3 if i % 4 else None) for i, (x, y) in enumerate(zip(a, b))] + [(None, float("nan"), None)]
    df = spark.createDataFrame(rows, "a double, b double, c int")
    found = quantiles.order_statistics(df, ["a", "b", "c"], range)
    for i, name in enumerate("abc"):
        values = sorted(r[i] for r in rows if r[i] is not None and r[i] == r[i])
        assert found[name] == (len(values), dict(enumerate(values)))


def test_few_passes_for_skewed_amounts(spark, sf_mid, monkeypatch):
    """All quartiles of all columns are found with a few scans, one job each."""
    amounts = spark.read.parquet(f"{sf_mid}/transactions.parquet").select("Amount", "Value")
    passes, collect = [], type(amounts).collect
    monkeypatch.setattr(type(amounts), "collect", lambda self: passes.append(1) or collect(self))
    found = quantiles.exact_quantiles(amounts, ["Amount", "Value"], [0.25, 0.5, 0.75])
    monkeypatch.undo()
    table = amounts.toPandas()
    for name, values in found.items():
        assert values == pytest.approx(table[name].quantile([0.25, 0.5, 0.75]).tolist(), rel=1e-12)
    assert len(passes) <= 6


def plain_report(baseline, current, names):
    out = {}
    for f in names:
        b, c = (np.round(t[f].to_numpy(float), 6) for t in (baseline, current))
        psi = None
        if len(b) and len(c):
            edges = [min(v for v in b if 10 * (b <= v).sum() >= k * len(b)) for k in range(1, 10)]
            shares = [np.bincount([sum(e < v for e in edges) for v in side], minlength=10) / len(side) for side in (b, c)]
            psi = sum((q - p) * math.log((q + 1e-6) / (p + 1e-6)) for p, q in zip(*shares))
        out[f] = (len(b), len(c), b.mean() if len(b) else None, c.mean() if len(c) else None, psi)
    return out


def check(report, want):
    got = {r["feature"]: tuple(r)[1:] for r in report.collect()}
    assert got.keys() == want.keys()
    for f, row in want.items():
        assert [v is None for v in got[f]] == [v is None for v in row], f
        assert [v or 0 for v in got[f]] == pytest.approx([v or 0 for v in row], rel=1e-9, abs=1e-9), f


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_drift_report_equals_a_plain_version(spark, folder):
    data = os.path.join(data_root(), folder)
    names = features.model_feature_names(spark, data)
    customers = features.customer_features(spark, data).toPandas()
    requests = scoring.request_validation(spark, data).where("valid").toPandas()
    check(scoring.feature_drift_report(spark, data), plain_report(customers, requests, names))


def test_drift_without_rows_on_a_side(spark):
    some, none = spark.createDataFrame([(1.0,), (2.0,)], "a double"), spark.createDataFrame([], "a double")
    check(stability_report(some, none, ["a"]), {"a": (2, 0, 1.5, None, None)})
    check(stability_report(none, some, ["a"]), {"a": (0, 2, None, 1.5, None)})
    assert stability_report(some, some, ["a"]).first().psi == 0
