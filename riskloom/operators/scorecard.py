"""Bins of a scorecard: deciles of each feature with their weight of evidence.

The weight of evidence of a bin compares its share of good borrowers with its
share of bad ones, so it is positive where the risk is below average.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.drift import PLACES, bins, decile_edges
from riskloom.operators.encoding import EPS
from riskloom.operators.quantiles import long_values


@dataclass
class Bin:
    """Values of ``feature`` above ``above`` and up to ``upto`` (None: no limit), as the borrowers filled it."""
    feature: str
    number: int
    above: float | None
    upto: float | None
    lo: float
    hi: float
    n: int
    n_bad: int
    woe: float | None


def fit_bins(table: DataFrame, features: list[str], label: str) -> list[Bin]:
    """The bins of each feature that hold rows, at most ten; ``label`` is 1 for bad and 0 for good rows.

    Values are rounded to 6 decimals.  Without both classes no bin has a weight.
    """
    rows = table.select(F.col(label).cast("int").alias("__bad"), *[F.round(F.col(f).cast("double"), PLACES).alias(f) for f in features])
    cuts = bins(decile_edges(rows, features), features)
    known = rows.sparkSession.createDataFrame(cuts, "column int, bin int, above double, upto double")
    values = long_values(rows, features, keep=["__bad"])
    counts = (values.join(F.broadcast(known), (values["column"] == known["column"]) & F.expr("above < x and x <= upto"))
              .groupBy(known["column"], "bin").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"), F.sum("__bad").alias("bad"))
              .collect())
    ends = {(i, k): (None if math.isinf(lo) else lo, None if math.isinf(hi) else hi) for i, k, lo, hi in cuts}
    out = []
    for i, feature in enumerate(features):
        own = sorted((c for c in counts if c["column"] == i), key=lambda c: c["bin"])
        bad = sum(c["bad"] for c in own)
        good = sum(c["n"] for c in own) - bad
        for c in own:
            woe = math.log(((c["n"] - c["bad"]) / good + EPS) / (c["bad"] / bad + EPS)) if good and bad else None
            out.append(Bin(feature, c["bin"], *ends[i, c["bin"]], c["lo"], c["hi"], c["n"], c["bad"], woe))
    return out


def evidence(feature: str, known: list[Bin]) -> Column:
    """The weight of evidence of a feature's value; 0 where it has no known bin."""
    x = f"round(cast(`{feature}` as double), {PLACES})"
    cases = []
    for b in known:
        if b.feature == feature and b.woe is not None:
            limits = [f"{x} {sign} {end!r}D" for sign, end in ((">", b.above), ("<=", b.upto)) if end is not None]
            cases.append(f"when {' and '.join(limits) or f'{x} is not null'} then {b.woe!r}D")
    return F.expr(f"case {' '.join(cases)} else 0D end") if cases else F.lit(0.0)
