"""Observed credit outcomes next to what was known of the borrower at the grant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import features as feat

#: Parts that each customer's transactions are dealt to while they meet the customer's outcome.
HISTORY_PARTS = 8


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """(CustomerId, granted_at, defaulted): the last record of each customer's closed credit.

    Open credits and records without a customer are left out.  Of equally late
    records the later grant holds, then the default.
    """
    closed = outcomes.where(F.col(feat.KEY).isNotNull() & F.col("defaulted").isin(0, 1))
    return (closed.groupBy(feat.KEY).agg(F.max(F.struct("observed_at", "granted_at", "defaulted")).alias("last"))
            .select(feat.KEY, "last.granted_at", "last.defaulted"))


def _before_grant(txn: DataFrame, grants: DataFrame) -> DataFrame:
    """The transactions before each ``granted_at`` of their customer.

    The feed is joined by customer and part, so a customer with a large share of
    all rows is spread over several tasks.
    """
    part = F.pmod(F.hash("TransactionId"), F.lit(HISTORY_PARTS))
    known = grants.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_PARTS - 1))))
    return (txn.where(F.col(feat.TS).isNotNull()).withColumn("part", part)
            .join(known, [feat.KEY, "part"]).where(F.col(feat.TS) < F.col("granted_at")))


def sums_at_grant(txn: DataFrame, outcomes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Running sums before every (CustomerId, granted_at) that occurs, from which features of any choice of outcomes follow."""
    grants = outcomes.where(F.col(feat.KEY).isNotNull()).select(feat.KEY, "granted_at").distinct()
    parts = feat.running_features(feature_names)
    return _before_grant(txn, grants).groupBy(feat.KEY, "granted_at").agg(*[total.alias(name) for name, (total, _) in parts.items()])


def features_from_grant_sums(sums: DataFrame, outcomes: DataFrame, feature_names: list[str]) -> DataFrame:
    """The table of :func:`features_at_grant` for ``outcomes``, from the sums at their grants."""
    rows = feat.features_from_sums(sums.join(outcomes, [feat.KEY, "granted_at"]), feature_names, as_of=F.col("granted_at"),
                                   keep=["granted_at", "defaulted"])
    return rows.select(feat.KEY, "granted_at", *feature_names, "defaulted")


def features_at_grant(txn: DataFrame, outcomes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Each borrower's features over the transactions before ``granted_at``, with the outcome.

    Transactions are summed up per customer, of whom only partial sums meet in one task.
    """
    history = _before_grant(txn, outcomes)
    rows = feat.customer_features(history, feature_names, as_of=F.col("granted_at"),
                                  extra=[F.max("granted_at").alias("granted_at"), F.max("defaulted").alias("defaulted")])
    return rows.select(feat.KEY, "granted_at", *feature_names, "defaulted")
