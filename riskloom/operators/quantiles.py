"""Exact and approximate quantiles that never gather a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a large table.  ``order_statistics`` instead
closes in on the wanted ranks digit by digit.  Each pass cuts the range in which
a rank lies into ``DIGITS`` equal steps and counts the values in each, for all
columns and ranks in one scan and one grouped count; the step that holds the rank
is the next range, from its smallest to its largest value.  A range that holds a
single value is the answer.

Only the counts of the steps reach the Spark driver, at most ``DIGITS`` for each
wanted rank.  Quantiles interpolate linearly: position q (n - 1) in sorted order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGITS = 512
APPROX_ACCURACY = 10_000


@dataclass
class _Range:
    """Values of a column from ``lo`` to ``hi``, after ``below`` smaller ones, and the ranks among them that are wanted."""
    column: int
    lo: float
    hi: float
    below: int
    ranks: list[int]


LARGEST = "1.7976931348623157e308D"


def long_values(df: DataFrame, columns: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, column and x: the values of each column by its place in ``columns``, as doubles.

    NULL and NaN are left out, and infinities become the largest doubles.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").cast("double").alias("x")) for i, c in enumerate(columns)])
    return (df.select(*keep, F.inline(cells)).where("x is not null and not isnan(x)")
            .withColumn("x", F.expr(f"greatest(least(x, {LARGEST}), -{LARGEST})")))


#: Number of the step of a range in which ``x`` lies; it never falls as x rises.
_STEP = f"""cast(least(floor({{digits}} * if(hi - lo <= {LARGEST}, (x - lo) / (hi - lo), (x / 2 - lo / 2) / (hi / 2 - lo / 2))), {{digits}} - 1) as int)"""


def order_statistics(df: DataFrame, columns: list[str], ranks_of: Callable[[int], Iterable[int]]) -> dict[str, tuple[int, dict[int, float]]]:
    """For each column the number of its values and those at the ranks (from 0) that ``ranks_of`` names for this number.

    NULL and NaN are no values.
    """
    values = long_values(df, columns)
    found: dict[str, tuple[int, dict[int, float]]] = {c: (0, {}) for c in columns}
    ranges = []
    for r in values.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect():
        found[columns[r["column"]]] = (r["n"], {})
        ranges.append(_Range(r["column"], r["lo"], r["hi"], 0, sorted(set(ranks_of(r["n"])))))
    while True:
        for r in ranges:
            if r.lo == r.hi:
                value = math.copysign(math.inf, r.lo) if abs(r.lo) == sys.float_info.max else r.lo
                found[columns[r.column]][1].update(dict.fromkeys(r.ranks, value))
        ranges = [r for r in ranges if r.lo < r.hi and r.ranks]
        if not ranges:
            return found
        # One row for each wanted rank at most.  Ranges of a column don't overlap, so a value meets one of them or none.
        wanted = df.sparkSession.createDataFrame([(r.column, i, r.lo, r.hi) for i, r in enumerate(ranges)], "column int, of int, lo double, hi double")
        counts = (values.join(F.broadcast(wanted), (values["column"] == wanted["column"]) & F.expr("x between lo and hi"))
                  .groupBy("of", F.expr(_STEP.format(digits=DIGITS)).alias("step"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect())
        steps: dict[int, list] = {}
        for row in sorted(counts, key=lambda row: (row["of"], row["step"])):
            steps.setdefault(row["of"], []).append(row)
        narrower = []
        for i, r in enumerate(ranges):
            below = r.below
            for row in steps[i]:
                inside = [k for k in r.ranks if below <= k < below + row["n"]]
                if inside:
                    narrower.append(_Range(r.column, row["lo"], row["hi"], below, inside))
                below += row["n"]
        ranges = narrower


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float]]:
    """Exact linearly interpolated quantiles of each column; a column without values is left out."""
    def ends(q: float, n: int) -> tuple[int, int]:
        return int(math.floor(q * (n - 1))), int(math.ceil(q * (n - 1)))

    out = {}
    for name, (n, at) in order_statistics(df, columns, lambda n: [k for q in probs for k in ends(q, n)]).items():
        if n:
            pairs = [(q * (n - 1), *ends(q, n)) for q in probs]
            out[name] = [at[lo] + (pos - lo) * (at[hi] - at[lo]) if hi > lo else at[lo] for pos, lo, hi in pairs]
    return out


QUANTILE_SCHEMA = T.StructType([T.StructField("q", T.DoubleType()), T.StructField("value", T.DoubleType())])


def approx_quantiles(df: DataFrame, value_col: str, probs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One bounded-memory pass: (q, value) with rank error at most n / accuracy."""
    vals = df.select(F.col(value_col).cast("double").alias("x")).where("x is not null and not isnan(x)")
    qs = vals.agg(F.percentile_approx("x", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("v"))
    return (qs.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("q"),
                    F.col("value")))
