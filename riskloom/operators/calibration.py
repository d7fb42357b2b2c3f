"""Calibration: turn a model's probability into the share of such cases that really went bad."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_curve(rows: DataFrame, probability: str, label: str) -> IsotonicRegressionModel | None:
    """The never-falling curve with the least squared distance to the 0/1 ``label``; None without rows.

    Rows of equal probability are one weighted point.  Each task levels out
    its own stretch of the curve, and only the steps that remain are put together.
    """
    points = rows.groupBy(F.col(probability).alias("p")).agg(F.avg(label).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p", labelCol="share", weightCol="n", predictionCol="calibrated").fit(points)


def calibrate(rows: DataFrame, curve: IsotonicRegressionModel | None, probability: str, out: str) -> DataFrame:
    """Add ``out``: the curve at ``probability``, linear between its points and constant beyond them; null without a curve."""
    if curve is None:
        return rows.withColumn(out, F.lit(None).cast("double"))
    return curve.setFeaturesCol(probability).setPredictionCol(out).transform(rows)
