"""Customers' features as they stood at the start of each month.

The feed is summed up once per customer and month.  Running totals over a
customer's months then give every earlier state, so the work does not grow
with the number of cut-offs times the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import time as tf
from riskloom.operators import features as feat


def features_by_month(txn: DataFrame, feature_names: list[str]) -> DataFrame:
    """(CustomerId, features, month) for each first of a month up to the latest transaction.

    A customer has a row for every month that began after their first
    transaction.  Only transactions before the month count; recency is taken
    from its first instant, and engagement compares the customers of that month.
    """
    parts = feat.running_features(feature_names)
    last = txn.agg(tf.utc_month_start(F.max(feat.TS)).alias("last")).scalar()
    monthly = (txn.where(F.col(feat.KEY).isNotNull() & F.col(feat.TS).isNotNull())
               .groupBy(feat.KEY, tf.utc_month_start(feat.TS).alias("active"))
               .agg(*[total.alias(name) for name, (total, _) in parts.items()]))
    months = Window.partitionBy(feat.KEY).orderBy("active")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The totals after one active month hold until the next one begins to count.
    states = monthly.select(feat.KEY, F.add_months("active", 1).alias("since"), F.coalesce(F.lead("active").over(months), last).alias("until"),
                            *[merge(name).over(so_far).alias(name) for name, (_, merge) in parts.items()])
    at_months = states.where("since <= until").withColumn("month", F.explode(F.expr("sequence(since, until, interval 1 month)")))
    return feat.features_from_sums(at_months, feature_names, as_of=tf.day_start("month"), keep=["month"], within="month")
