"""Scoring with a stored linear (logistic) risk model.

A model is a small weight list, feature name to coefficient plus an
``(intercept)``; it is inlined as literals, so scoring is one projection
evaluated inside whole-stage code generation on every executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scoring import score_columns, sigmoid

INTERCEPT = "(intercept)"


def linear_predictor(weights: dict[str, float], available: list[str]) -> Column:
    """intercept + sum of weight * feature; a model feature not in ``available`` counts 0."""
    terms = [F.lit(weights.get(INTERCEPT, 0.0))]
    for name, w in sorted(weights.items()):
        if name == INTERCEPT or name not in available:
            continue
        terms.append(F.lit(w) * F.col(name).cast("double"))
    return reduce(lambda a, b: a + b, terms)


def probability(weights: dict[str, float], available: list[str]) -> Column:
    return sigmoid(linear_predictor(weights, available))


def score(df: DataFrame, weights: dict[str, float], features: list[str], keep: list[str],
          valid: Column | None = None) -> DataFrame:
    """``keep`` plus risk, risk_probability, label, credit_score and policy_label."""
    p = probability(weights, features)
    if valid is not None:
        p = F.when(valid, p)
    cols = score_columns(F.col("__p"))
    return df.withColumn("__p", p).select(*keep, *[c.alias(n) for n, c in cols.items()])


def aligned_long(cust: DataFrame, weights: dict[str, float], key: str = "CustomerId") -> DataFrame:
    """(key, feature, value) for every model feature; a column the table lacks is 0."""
    names = sorted(n for n in weights if n != INTERCEPT)
    present = set(cust.columns)
    structs = [F.struct(F.lit(n).alias("feature"),
                        (F.col(n).cast("double") if n in present else F.lit(0.0)).alias("value"))
               for n in names]
    return cust.select(key, F.inline(F.array(*structs)))


def contributions(cust: DataFrame, weights: dict[str, float], names: list[str], key: str = "CustomerId") -> DataFrame:
    """(key, feature, value, contribution, rank): weight times distance from the mean, greatest first."""
    mean = cust.agg(*[F.avg(n).alias(n) for n in names]).first()
    parts = [F.struct((F.lit(weights.get(n, 0.0)) * (F.col(n) - F.lit(mean[n]))).alias("contribution"),
                      F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]
    ranked = cust.select(key, F.posexplode(F.sort_array(F.array(*parts), asc=False)).alias("pos", "part"))
    return ranked.select(key, "part.feature", "part.value", "part.contribution", (F.col("pos") + 1).alias("rank"))
