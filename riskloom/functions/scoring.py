"""Score columns: probability to class, labels and the 300-850 credit score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH = "High Risk"
LOW = "Low Risk"
GOOD = "Good (Low Risk)"
POLICY_CUTOFF = 0.20


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def risk_class(p: Column) -> Column:
    """1 when the probability of high risk exceeds one half."""
    return F.when(p.isNull(), F.lit(None)).when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def credit_score(p: Column) -> Column:
    """850 - 550 p, truncated to a whole score; never rises with p."""
    return F.floor(F.lit(850.0) - F.lit(550.0) * p).cast("int")


def score_band(score: Column) -> Column:
    """Lower end of a score's 50-point band, 300 to 800; the last band includes 850."""
    return F.least(F.lit(300) + F.lit(50) * F.floor((score - 300) / 50), F.lit(800)).cast("int")


def risk_label(risk: Column) -> Column:
    """The service's label: follows the predicted class."""
    return F.when(risk.isNull(), F.lit(None)).when(risk == 1, F.lit(HIGH)).otherwise(F.lit(LOW))


def policy_label(p: Column, cutoff: float = POLICY_CUTOFF) -> Column:
    """The dashboard's label: good at or below the cutoff, high risk above; NULL stays NULL."""
    return F.when(p <= cutoff, F.lit(GOOD)).when(p > cutoff, F.lit(HIGH))


def percent_text(p: Column) -> Column:
    """A probability as text with two decimals and a percent sign."""
    return F.format_string("%.2f%%", p * 100)


def score_columns(p: Column) -> dict[str, Column]:
    """risk, risk_probability, label, credit_score and policy_label from one probability."""
    risk = risk_class(p)
    return {
        "risk": risk,
        "risk_probability": p,
        "label": risk_label(risk),
        "credit_score": credit_score(p),
        "policy_label": policy_label(p),
    }


def response_json(risk: Column, p: Column, label: Column, score: Column) -> Column:
    """The scoring response as a JSON object: risk, risk_probability, label, credit_score."""
    return F.to_json(F.struct(risk.alias("risk"), p.alias("risk_probability"),
                              label.alias("label"), score.alias("credit_score")))
