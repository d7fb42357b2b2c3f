"""Labels, encodings and the linear classifier as stages of MLlib pipelines.

Each estimator fits with the functions of this package and returns a model that
holds no more than its fitted numbers.  These are stored as parameters, so a
pipeline that mixes these stages with MLlib's own is saved and loaded as one
folder.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scoring import sigmoid
from riskloom.operators import encoding, labeling, scorecard
from riskloom.operators import linear_model as lm
from riskloom.operators.logistic import fit_l2_logistic
from riskloom.sources.schemas import LABEL

#: Values that a saved encoding holds, at most.
MOST_VALUES = 100_000


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Names of the columns that a stage reads and of its label; ``fitted`` is what a model has learned."""

    features = Param(Params._dummy(), "features", "columns to read", TypeConverters.toListString)
    label = Param(Params._dummy(), "label", "column that is 1 for the bad class", TypeConverters.toString)
    fitted = Param(Params._dummy(), "fitted", "fitted numbers", TypeConverters.identity)

    def __init__(self, features: list[str] | None = None, label: str | None = None, fitted=None):
        super().__init__()
        self._set(**{k: v for k, v in {"features": features, "label": label, "fitted": fitted}.items() if v is not None})

    def _of(self, name: str):
        return self.getOrDefault(name)


class RiskLabelModel(_Stage, Model):
    """Adds Cluster and is_high_risk from Recency, Frequency and Monetary; refits nothing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = labeling.ProxyLabelModel.from_json(self._of("fitted"))
        logs = dataset.select("*", *[F.log1p(F.col(c).cast("double")).alias(labeling.LOG_COLS[c]) for c in labeling.RFM])
        near = labeling.nearest(model.centroids, [labeling.Z_COLS[c] for c in labeling.RFM])
        placed = logs.select("*", *model.z_columns()).withColumn("Cluster", near)
        return placed.select(*dataset.columns, "Cluster", (F.col("Cluster") == model.riskiest).cast("int").alias(LABEL))


class RiskLabel(_Stage, Estimator):
    """Clusters customers and marks the riskiest cluster."""

    def _fit(self, dataset: DataFrame) -> RiskLabelModel:
        return RiskLabelModel(fitted=labeling.fit_proxy_label(dataset.select("CustomerId", *labeling.RFM)).model.to_json())


class CategoryEvidenceModel(_Stage, Model):
    """Adds ``<feature>_woe`` for each feature; an unknown or missing value has 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = dataset.sparkSession.createDataFrame(self._of("fitted"), "feature string, value string, woe double")
        return encoding.woe_transform(dataset, known, self._of("features"), keep=dataset.columns)


class CategoryEvidence(_Stage, Estimator):
    """Weight of evidence of categorical values against the label."""

    def _fit(self, dataset: DataFrame) -> CategoryEvidenceModel:
        table = encoding.woe_fit(dataset, self._of("features"), self._of("label")).where("woe is not null").select("feature", "value", "woe")
        rows = [list(r) for r in table.limit(MOST_VALUES + 1).collect()]
        if len(rows) > MOST_VALUES:
            raise ValueError(f"more than {MOST_VALUES} values are too many to encode")
        return CategoryEvidenceModel(self._of("features"), fitted=rows)


class BinEvidenceModel(_Stage, Model):
    """Adds ``<feature>_woe`` for each number; a value without a known bin has 0."""

    def bins(self) -> list[scorecard.Bin]:
        return [scorecard.Bin(*b) for b in self._of("fitted")]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", *[scorecard.evidence(f, self.bins()).alias(f"{f}_woe") for f in self._of("features")])


class BinEvidence(_Stage, Estimator):
    """Cuts numbers at their deciles and gives each bin its weight of evidence against the label."""

    def _fit(self, dataset: DataFrame) -> BinEvidenceModel:
        found = scorecard.fit_bins(dataset, self._of("features"), self._of("label"))
        return BinEvidenceModel(self._of("features"), fitted=[list(vars(b).values()) for b in found])


class LogisticRiskModel(_Stage, Model):
    """Adds ``log_odds`` and ``risk_probability`` of the bad class."""

    def weights(self) -> dict[str, float]:
        return self._of("fitted")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        odds: Column = lm.linear_predictor(self.weights(), dataset.columns)
        return dataset.withColumn("log_odds", odds).withColumn("risk_probability", sigmoid(F.col("log_odds")))


class LogisticRisk(_Stage, Estimator):
    """L2-regularised logistic regression of the label."""

    def _fit(self, dataset: DataFrame) -> LogisticRiskModel:
        fit = fit_l2_logistic(dataset, self._of("features"), self._of("label"), 1.0, 6000)
        return LogisticRiskModel(self._of("features"), fitted=fit.as_weights())
