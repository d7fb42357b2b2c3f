"""Equal-width, log-scale and kernel-density summaries of one numeric column.

The chart data of exploratory profiling, as tables.  Each summary needs a
few global scalars (count, min, max, deviation), taken by one aggregate and
inlined as literals; the per-bin counts are then one partially aggregated
``groupBy`` whose shuffle carries at most one row per bin per task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIST_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

DENSITY_SCHEMA = T.StructType([
    T.StructField("point", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
])


def _clean(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan(F.col("x")))


def _binned(values: DataFrame, position, start: float, width: float, bins: int, edge) -> DataFrame:
    spark = values.sparkSession
    # Rounding may put the minimum just below the first edge and the maximum above the last.
    idx = F.greatest(F.lit(0), F.least(F.floor(position), F.lit(bins - 1))).cast("int")
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo_s = F.lit(start) + F.col("bin").cast("double") * F.lit(width)
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin", edge(lo_s).alias("lo"), edge(lo_s + F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 50, whole: bool = False) -> DataFrame:
    """``bins`` equal-width bins from min to max; the max falls in the last bin.

    A constant column spans min - 0.5 to max + 0.5.  Empty bins are kept; no
    rows when there are no values.  ``whole`` keeps whole numbers on a bin's
    edge in that bin, where dividing by a rounded width might not.
    """
    values = _clean(df, col)
    st = values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if not st.n:
        return df.sparkSession.createDataFrame([], HIST_SCHEMA)
    if st.lo == st.hi:
        start, width = st.lo - 0.5, 1.0 / bins
    else:
        start, width = st.lo, (st.hi - st.lo) / bins
        if whole:
            return _binned(values, (F.col("x") - st.lo) * bins / (st.hi - st.lo), start, width, bins, lambda c: c)
    return _binned(values, (F.col("x") - start) / width, start, width, bins, lambda c: c)


def log_histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """``bins`` bins of equal width in log10 over the positive values."""
    values = _clean(df, col).filter(F.col("x") > 0)
    st = values.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if not st.n:
        return df.sparkSession.createDataFrame([], HIST_SCHEMA)
    a, b = math.log10(st.lo), math.log10(st.hi)
    if st.lo == st.hi:
        start, width = a - 0.5, 1.0 / bins
    else:
        start, width = a, (b - a) / bins
    return _binned(values, (F.log10(F.col("x")) - start) / width, start, width, bins, lambda c: F.pow(F.lit(10.0), c))


def _kernel_sums(grid: list[float], h: float):
    """Per-task sums of exp(-((g - x) / h)^2 / 2) at every grid point g (NumPy)."""
    g = np.asarray(grid, dtype=float)

    def run(batches):
        import pandas as pd
        acc = np.zeros(len(g))
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            for start in range(0, len(x), 4096):
                chunk = x[start:start + 4096]
                acc += np.exp(-0.5 * ((g[:, None] - chunk[None, :]) / h) ** 2).sum(axis=1)
        yield pd.DataFrame({"s": [acc.tolist()]})

    return run


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max.

    Bandwidth h = s * n^(-1/5) with the sample deviation s.  Each task adds
    its rows' kernels at every grid point (vectorised, one small row per
    task); the per-task rows are summed point by point in one aggregate.
    The data is read once and never multiplied by the grid.
    """
    values = _clean(df, col)
    st = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                    F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    if st.n is None or st.n < 2 or not st.s:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    n, s, lo, hi = st.n, st.s, st.lo, st.hi
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = [lo + i * step for i in range(points)]
    norm = n * h * math.sqrt(2 * math.pi)
    partial = values.mapInPandas(_kernel_sums(grid, h), "s array<double>")
    per_point = (partial.select(F.posexplode("s").alias("point", "v"))
                 .groupBy("point").agg(F.sum("v").alias("v")))
    xs = spark.createDataFrame([(i, g) for i, g in enumerate(grid)], "point int, x double")
    return (xs.join(per_point, "point", "inner")
            .select(F.col("point").cast("int"), "x", (F.col("v") / F.lit(norm)).alias("density")))
