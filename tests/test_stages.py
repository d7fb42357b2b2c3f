"""Pipeline stages: fitted, saved and loaded as one model."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.operators import encoding, stages
from riskloom.plans import defaults, features
from riskloom.sources import tables


def test_label_and_classifier_are_one_saved_pipeline(spark, sf_small, tmp_path):
    names = features.model_feature_names(spark, sf_small)
    customers = features.customer_features(spark, sf_small)
    forest = RandomForestClassifier(labelCol="is_high_risk", numTrees=3, maxDepth=3, seed=1)
    fitted = Pipeline(stages=[stages.RiskLabel(), VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(customers)
    fitted.save(str(tmp_path / "model"))
    columns = ["CustomerId", "Cluster", "is_high_risk", "prediction"]
    before = fitted.transform(customers).select(*columns)
    after = PipelineModel.load(str(tmp_path / "model")).transform(customers).select(*columns)
    assert before.exceptAll(after).count() == 0 and after.count() == customers.count()
    assert after.where("is_high_risk = 1").select("Cluster").distinct().count() == 1


def test_category_encoding_equals_the_functions(spark, sf_small, tmp_path):
    txn = tables.transactions(spark, sf_small)
    fitted = stages.CategoryEvidence(["ProductCategory", "PricingStrategy"], "FraudResult").fit(txn)
    fitted.save(str(tmp_path / "encoder"))
    loaded = stages.CategoryEvidenceModel.load(str(tmp_path / "encoder"))
    got = loaded.transform(txn.select("TransactionId", "ProductCategory", "PricingStrategy"))
    want = encoding.woe_transform(txn, encoding.woe_fit(txn), ["ProductCategory", "PricingStrategy"])
    assert got.select(*want.columns).exceptAll(want).count() == 0
    new = spark.createDataFrame([("never seen", None)], "ProductCategory string, PricingStrategy int")
    assert loaded.transform(new).select("ProductCategory_woe", "PricingStrategy_woe").first() == (0.0, 0.0)


@pytest.fixture(scope="module")
def card(spark, sf_mid):
    table = defaults.default_training_table(spark, sf_mid)
    return table.toPandas(), defaults.default_scorecard(spark, sf_mid).toPandas(), table


def test_scorecard_bins_equal_pandas(spark, sf_mid, card):
    borrowers, found, _ = card
    bad = borrowers["defaulted"] == 1
    for f in features.model_feature_names(spark, sf_mid):
        x = borrowers[f].astype(float).round(6)
        ordered = np.sort(x)
        edges = [ordered[-(-k * len(x) // 10) - 1] for k in range(1, 10)]
        number = sum((x > e).astype(int) for e in edges)
        want = pd.DataFrame({"x": x, "bad": bad}).groupby(number).agg(lo=("x", "min"), hi=("x", "max"), n=("x", "size"), n_defaulted=("bad", "sum"))
        want["woe"] = np.log(((want.n - want.n_defaulted) / (~bad).sum() + 1e-6) / (want.n_defaulted / bad.sum() + 1e-6))
        own = found[found.feature == f].sort_values("bin").set_index("bin")[list(want.columns)]
        assert own.index.tolist() == want.index.tolist() and np.allclose(own.astype(float), want.astype(float), rtol=1e-9), f


def test_odds_are_the_product_of_the_factors(spark, sf_mid, card):
    borrowers, found, table = card
    names = features.model_feature_names(spark, sf_mid)
    model = defaults.fit_scorecard(table, names)
    scored = model.transform(table).select("CustomerId", "log_odds").toPandas().set_index("CustomerId")["log_odds"]
    total = pd.Series(math.log(found[found.feature == "(intercept)"].odds_factor.iloc[0]), index=borrowers.index)
    for f in names:
        own = found[found.feature == f]
        x = borrowers[f].astype(float).round(6)
        total += sum(((x >= b.lo) & (x <= b.hi)) * math.log(b.odds_factor) for b in own.itertuples())
    assert np.allclose(total, scored.loc[borrowers["CustomerId"]], atol=1e-6)
    # At the optimum, the summed residuals vanish since the intercept isn't penalised.
    assert abs((1 / (1 + np.exp(-total)) - borrowers["defaulted"]).sum()) < 1e-3


def test_scorecard_without_both_classes(spark):
    table = spark.createDataFrame([(1.0, 0), (2.0, 0)], "a double, defaulted int")
    assert defaults.fit_scorecard(table, ["a"]) is None
    found = stages.BinEvidence(["a"], "defaulted").fit(table)
    assert [b.woe for b in found.bins()] == [None, None]
    assert found.transform(table).agg(F.sum("a_woe")).first()[0] == 0
