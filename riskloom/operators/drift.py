"""How far the values of features have moved from a baseline: the population stability index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantiles import long_values, order_statistics

BINS = 10
PLACES = 6
EPS = 1e-6


def decile_edges(table: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """For k = 1 to 9 the smallest value of each feature that at least k tenths of its values don't exceed.

    Edges repeat where a value is frequent; a feature without values has none.
    """
    found = order_statistics(table, features, lambda n: [-(-k * n // BINS) - 1 for k in range(1, BINS)])
    return {f: [at[-(-k * n // BINS) - 1] for k in range(1, BINS)] if n else [] for f, (n, at) in found.items()}


def bins(edges: dict[str, list[float]], features: list[str]) -> list[tuple[int, int, float, float]]:
    """(column, bin, above, upto) of the bins that hold values; a value's bin is the number of edges strictly below it."""
    out = []
    for i, f in enumerate(features):
        ends = [-math.inf, *edges[f], math.inf]
        out += [(i, k, lo, hi) for k, (lo, hi) in enumerate(zip(ends, ends[1:])) if lo < hi]
    return out


def rounded(table: DataFrame, features: list[str]) -> DataFrame:
    return table.select(*[F.round(F.col(f).cast("double"), PLACES).alias(f) for f in features])


def stability_report(baseline: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """(feature, n_baseline, n_current, baseline_mean, current_mean, psi) over the baseline's decile bins.

    Values are compared to 6 decimals.  Both tables are read once, beside the
    passes that find the edges.  The index is null when a side has no rows.
    """
    baseline, current = rounded(baseline, features), rounded(current, features)
    edges = decile_edges(baseline, features)

    known = baseline.sparkSession.createDataFrame(bins(edges, features), "column int, bin int, above double, upto double")

    def long(table: DataFrame, side: int) -> DataFrame:
        values = long_values(table, features)
        return values.join(F.broadcast(known), (values["column"] == known["column"]) & F.expr("above < x and x <= upto")).select(
            F.lit(side).alias("side"), known["column"], "bin", "x")

    def of(side: int, k: int | None = None) -> Column:
        here = F.col("side") == side
        return F.count_if(here if k is None else here & (F.col("bin") == k))

    sums = long(baseline, 0).unionByName(long(current, 1)).groupBy("column").agg(
        of(0).alias("n_baseline"), of(1).alias("n_current"), F.avg(F.when(F.col("side") == 0, F.col("x"))).alias("baseline_mean"),
        F.avg(F.when(F.col("side") == 1, F.col("x"))).alias("current_mean"),
        F.array(*[F.struct(of(0, k).alias("b"), of(1, k).alias("c")) for k in range(BINS)]).alias("bins"))
    psi = F.expr(f"""aggregate(transform(bins, x -> named_struct('b', try_divide(x.b, n_baseline), 'c', try_divide(x.c, n_current))),
                     0D, (a, x) -> a + (x.c - x.b) * ln((x.c + {EPS}D) / (x.b + {EPS}D)))""")
    spine = baseline.sparkSession.createDataFrame(list(enumerate(features)), "column int, feature string")
    return (spine.join(F.broadcast(sums), "column", "left")
            .select("feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_baseline", "n_current")],
                    "baseline_mean", "current_mean", psi.alias("psi")))
