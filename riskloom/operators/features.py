"""Per-customer behavioural features.

The whole feature table is one ``groupBy(CustomerId)`` over the feed: every
feature is a conditional aggregate in that single pass, so the transactions
are shuffled once (after map-side partial aggregation, which also absorbs a
customer holding a large share of all rows).  Global statistics (the
snapshot, min-max bounds) are scalar subqueries, each one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import materialize
from riskloom.functions import time as tf
from riskloom.functions.stats import entropy_of_counts, ratio

KEY = "CustomerId"
TS = "TransactionStartTime"
AMOUNT = "Amount"

RFM = ["Recency", "Frequency", "Monetary"]


def is_debit() -> Column:
    return F.col(AMOUNT) > 0


def is_credit() -> Column:
    return F.col(AMOUNT) < 0


def debit_amount() -> Column:
    return F.when(is_debit(), F.col(AMOUNT))


def snapshot_time(txn: DataFrame) -> DataFrame:
    """One row: the latest transaction time over all rows plus exactly 24 hours."""
    return txn.agg(tf.plus_hours(F.max(TS), 24).alias("snapshot"))


def snapshot_value(txn: DataFrame) -> Column:
    """The snapshot as a scalar subquery column (evaluated once per query)."""
    return snapshot_time(txn).scalar()


def recency_from(last_time: Column, snapshot: Column) -> Column:
    """Whole days from the last transaction to the snapshot, 0 with no time."""
    return F.coalesce(tf.whole_days_between(last_time, snapshot), F.lit(0)).cast("long")


def _keyed(txn: DataFrame) -> DataFrame:
    return txn.filter(F.col(KEY).isNotNull())


def rfm_aggregates() -> list[Column]:
    return [
        F.max(TS).alias("last_time"),
        F.count_if(is_debit()).alias("Frequency"),
        F.coalesce(F.sum(debit_amount()), F.lit(0.0)).alias("Monetary"),
    ]


def customer_rfm(txn: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Recency, Frequency and Monetary per customer.

    Frequency and Monetary count only debits; Recency uses rows of any sign.
    ``as_of`` replaces the snapshot (the feed's latest time plus one day).
    """
    snapshot = snapshot_value(txn) if as_of is None else as_of
    agg = _keyed(txn).groupBy(KEY).agg(*rfm_aggregates())
    return agg.select(
        KEY,
        recency_from(F.col("last_time"), snapshot).alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
    )


def customer_rfm_as_of(txn: DataFrame, as_of: str) -> DataFrame:
    """RFM as the customers stood at a past instant (rows strictly before it)."""
    cut = F.to_timestamp(F.lit(as_of))
    before = txn.filter(F.col(TS).isNotNull() & (F.col(TS) < cut))
    agg = _keyed(before).groupBy(KEY).agg(*rfm_aggregates(), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        KEY,
        recency_from(F.col("last_time"), cut).alias("Recency"),
        F.col("Frequency").cast("long"),
        F.col("Monetary").cast("double"),
        F.col("n_rows").cast("long"),
    )


def value_counts_per_customer(txn: DataFrame, column: str) -> DataFrame:
    """(CustomerId, value, n): rows per customer and exact value; nulls nowhere."""
    return (_keyed(txn).filter(F.col(column).isNotNull())
            .groupBy(KEY, column).agg(F.count(F.lit(1)).alias("n")))


def wide_counts(prefix: str, column: str, values: list[str]) -> list[Column]:
    """One count column per known value: ``<prefix><value>``; other values count nowhere."""
    return [F.count_if(F.col(column) == F.lit(v)).alias(f"{prefix}{v}") for v in values]


def hour_aggregates() -> list[Column]:
    hour = F.when(F.col(TS).isNotNull(), tf.utc_hour(TS))
    return [
        F.coalesce(F.avg(hour), F.lit(0.0)).alias("Avg_Tx_Hour"),
        F.coalesce(F.stddev_samp(hour), F.lit(0.0)).alias("Std_Tx_Hour"),
    ]


def hour_stats(txn: DataFrame) -> DataFrame:
    """Linear mean and sample deviation of the UTC hour; 0 when undefined."""
    return _keyed(txn).groupBy(KEY).agg(*hour_aggregates())


def diversity(txn: DataFrame, column: str, out: str) -> DataFrame:
    """Shannon entropy of each customer's spread over the exact values of ``column``.

    Two-level aggregation: counts per (customer, value) first, then per
    customer T = sum n and S = sum n ln n over the non-null values, so
    H = ln T - S / T.  No group holds more than one row per distinct value,
    whatever a customer's volume.  The null value is kept as a group in the
    first level so customers with only null values still get a row (0).
    """
    counts = _keyed(txn).groupBy(KEY, column).agg(F.count(F.lit(1)).alias("n"))
    present = F.col(column).isNotNull()
    per_customer = counts.groupBy(KEY).agg(
        F.sum(F.when(present, F.col("n"))).cast("double").alias("t"),
        F.sum(F.when(present, F.col("n") * F.log(F.col("n").cast("double")))).alias("s"),
        F.count(F.col(column)).alias("k"),
    )
    h = F.when(F.col("k") <= 1, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.log(F.col("t")) - F.col("s") / F.col("t")))
    return per_customer.select(KEY, h.cast("double").alias(out))


def minmax_bounds(cust: DataFrame, cols: list[str]) -> dict[str, tuple[Column, Column]]:
    """Min and max of each column over all rows of ``cust``, as literals.

    One aggregate returns a single row (2 values per column), which is brought
    to the driver and inlined, so later expressions are constant-folded.
    """
    row = cust.agg(*[F.min(c).alias(f"{c}__lo") for c in cols],
                   *[F.max(c).alias(f"{c}__hi") for c in cols]).first()

    def lit(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    return {c: (lit(row[f"{c}__lo"]), lit(row[f"{c}__hi"])) for c in cols}


def minmax_normalize(cust: DataFrame, cols: list[str], suffix: str = "_norm") -> DataFrame:
    """(x - min) / (max - min) over all rows; NULL for a constant column."""
    bounds = minmax_bounds(cust, cols)
    extra = [ratio(F.col(c) - bounds[c][0], bounds[c][1] - bounds[c][0]).alias(f"{c}{suffix}")
             for c in cols]
    return cust.select("*", *extra)


def engagement_expr(r_norm: Column, f_norm: Column, m_norm: Column) -> Column:
    """f_norm + m_norm - r_norm; one undefined term zeroes the whole score."""
    return F.coalesce(f_norm + m_norm - r_norm, F.lit(0.0))


def with_engagement(cust: DataFrame, bounds: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Append Engagement_Score from the Recency, Frequency and Monetary columns.

    ``bounds`` are their minima and maxima, by default those of ``cust``.
    """
    bounds = bounds or minmax_bounds(cust, RFM)

    def norm(c):
        lo, hi = bounds[c]
        return ratio(F.col(c) - lo, hi - lo)

    return cust.withColumn("Engagement_Score",
                           engagement_expr(norm("Recency"), norm("Frequency"), norm("Monetary")))


def with_engagement_within(cust: DataFrame, group: str) -> DataFrame:
    """Append Engagement_Score with the minima and maxima of each group; groups are few, such as months."""
    ends = cust.groupBy(group).agg(*[F.min(c).alias(f"__{c}_lo") for c in RFM], *[F.max(c).alias(f"__{c}_hi") for c in RFM])
    bounds = {c: (F.col(f"__{c}_lo"), F.col(f"__{c}_hi")) for c in RFM}
    return with_engagement(cust.join(F.broadcast(ends), group), bounds).drop(*[c for c in ends.columns if c != group])


def customer_spend_stats(txn: DataFrame) -> DataFrame:
    """Row count, net signed spend, its mean and sample deviation, fraud rows."""
    return _keyed(txn).groupBy(KEY).agg(
        F.count("TransactionId").alias("Tx_Count"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("Total_Spend"),
        F.avg(AMOUNT).alias("Avg_Spend"),
        F.stddev_samp(AMOUNT).alias("Std_Spend"),
        F.coalesce(F.sum("FraudResult"), F.lit(0)).cast("long").alias("Fraud_Count"),
    )


def transactions_per_customer(txn: DataFrame) -> DataFrame:
    return _keyed(txn).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))


def feature_vocabulary(feature_names: list[str]) -> tuple[list[str], list[str]]:
    """Category and channel values named by the model's ``Cat_`` and ``Ch_`` features."""
    cats = [f[len("Cat_"):] for f in feature_names if f.startswith("Cat_")]
    chans = [f[len("Ch_"):] for f in feature_names if f.startswith("Ch_")]
    return cats, chans


def customer_features(txn: DataFrame, feature_names: list[str], as_of: Column | None = None,
                      extra: list[Column] | None = None) -> DataFrame:
    """The full customer feature table, columns in ``feature_names`` order.

    One aggregate over the feed computes RFM, the category and channel count
    columns named by ``feature_names`` and the hour statistics; the entropies
    are row-level expressions over the count columns and the engagement score
    uses min and max bounds over the customer rows.  ``extra`` aggregates
    ride along in the same pass and follow the features in the output.
    """
    extra = extra or []
    cats, chans = feature_vocabulary(feature_names)
    snapshot = snapshot_value(txn) if as_of is None else as_of
    agg = _keyed(txn).groupBy(KEY).agg(
        *rfm_aggregates(),
        *wide_counts("Cat_", "ProductCategory", cats),
        *wide_counts("Ch_", "ChannelId", chans),
        *hour_aggregates(),
        *extra,
    )
    extra_names = agg.columns[len(agg.columns) - len(extra):] if extra else []
    return _finished(agg, feature_names, snapshot, extra_names)


def _finished(agg: DataFrame, feature_names: list[str], snapshot: Column, extra_names: list[str],
              within: str | None = None) -> DataFrame:
    """The feature table from each customer's aggregates; engagement compares all rows, or those equal in ``within``."""
    cats, chans = feature_vocabulary(feature_names)
    cat_cols = [f"Cat_{v}" for v in cats]
    ch_cols = [f"Ch_{v}" for v in chans]
    base = agg.select(
        KEY,
        recency_from(F.col("last_time"), snapshot).alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
        *[F.col(c).cast("long").alias(c) for c in cat_cols + ch_cols],
        F.col("Avg_Tx_Hour").cast("double"),
        F.col("Std_Tx_Hour").cast("double"),
        entropy_of_counts([F.col(c) for c in ch_cols]).alias("Channel_Diversity"),
        entropy_of_counts([F.col(c) for c in cat_cols]).alias("Category_Diversity"),
        *extra_names,
    )
    base = materialize(base)
    full = with_engagement_within(base, within) if within else with_engagement(base)
    known = set(full.columns)
    cols = [F.col(f) if f in known else F.lit(0.0).alias(f) for f in feature_names]
    return full.select(KEY, *cols, *extra_names)


def running_rfm() -> dict:
    """RFM and row count as sums that can be put together from parts: name to (aggregate, merge)."""
    last, frequency, monetary = rfm_aggregates()
    return {"last_time": (last, F.max), "Frequency": (frequency, F.sum), "Monetary": (monetary, F.sum),
            "n_rows": (F.count(F.lit(1)), F.sum)}


def running_features(feature_names: list[str]) -> dict:
    """Everything that :func:`features_from_sums` needs, as sums that can be put together from parts."""
    cats, chans = feature_vocabulary(feature_names)
    hour = F.when(F.col(TS).isNotNull(), tf.utc_hour(TS)).cast("long")
    counts = zip([f"Cat_{v}" for v in cats] + [f"Ch_{v}" for v in chans],
                 wide_counts("Cat_", "ProductCategory", cats) + wide_counts("Ch_", "ChannelId", chans))
    sums = {"hours": F.count(hour), "hour_sum": F.sum(hour), "hour_squares": F.sum(hour * hour)}
    return running_rfm() | {name: (c, F.sum) for name, c in counts} | {name: (c, F.sum) for name, c in sums.items()}


def features_from_sums(sums: DataFrame, feature_names: list[str], as_of: Column | None = None,
                       keep: list[str] | None = None, within: str | None = None) -> DataFrame:
    """The table of :func:`customer_features` from running sums, which include a row for the null key.

    Hours are whole numbers, so their mean and deviation follow exactly from the
    sums.  ``as_of`` replaces the snapshot, the columns ``keep`` follow the features,
    and engagement compares only rows equal in ``within``, which is one of them.
    """
    n, total = F.col("hours"), F.col("hour_sum")
    spread = (n * F.col("hour_squares") - total * total) / (n * (n - 1))
    agg = _keyed(sums).withColumn("Avg_Tx_Hour", F.when(n > 0, total / n).otherwise(0.0)).withColumn(
        "Std_Tx_Hour", F.when(n > 1, F.sqrt(spread)).otherwise(0.0))
    snapshot = sums.agg(tf.plus_hours(F.max("last_time"), 24).alias("snapshot")).scalar() if as_of is None else as_of
    return _finished(agg, feature_names, snapshot, keep or [], within)


def fill_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace missing feature values by 0."""
    return df.na.fill(0, cols)


def align_features(df: DataFrame, names: list[str], key: str = KEY) -> DataFrame:
    """Line a table up with a model's feature list: absent columns become 0,
    extra columns are dropped, and the features follow ``names`` order."""
    present = set(df.columns)
    cols = [F.col(n) if n in present else F.lit(0.0).alias(n) for n in names]
    return df.select(*([key] if key in present else []), *cols)
