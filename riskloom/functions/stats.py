"""Numeric helpers written as built-in column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den, or NULL when den is 0 or NULL (safe under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def entropy_of_counts(counts: list[Column]) -> Column:
    """Shannon entropy sum(p * ln(1/p)) over the positive counts, natural log.

    Written with ln(1/p) so that a single value gives +0.0, never -0.0;
    0 when every count is 0.
    """
    if not counts:
        return F.lit(0.0)
    total = reduce(lambda a, b: a + b, [c.cast("double") for c in counts])
    terms = [F.when(c > 0, (c / total) * F.log(total / c)).otherwise(F.lit(0.0)) for c in counts]
    return reduce(lambda a, b: a + b, terms).cast("double")


def add_all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)
