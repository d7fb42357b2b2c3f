"""Weight of evidence and information value of categorical attributes.

All features are unpivoted into one long (feature, value, target) stream
and counted by a single ``groupBy(feature, value)``, so the feed is read and
shuffled once for every feature together (after map-side partial counts).
Per-feature totals are window sums over the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.operators.quantiles import exact_quantiles

EPS = 1e-6

#: Categorical attributes encoded against the fraud flag.
WOE_FEATURES = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy"]


def _long(df: DataFrame, features: list[str], target: str, extra: dict | None = None) -> DataFrame:
    cols = {f: F.col(f).cast("string") for f in features}
    cols.update(extra or {})
    structs = [F.struct(F.lit(name).alias("feature"), c.alias("value")) for name, c in cols.items()]
    return (df.select(F.col(target).cast("long").alias("__y"), F.inline(F.array(*structs)))
            .filter(F.col("value").isNotNull()))


def woe_table(long: DataFrame, eps: float = EPS) -> DataFrame:
    """(feature, value, total, bad, good, woe) from the long (feature, value, __y) rows."""
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("total"), F.coalesce(F.sum("__y"), F.lit(0)).cast("long").alias("bad"))
    counts = counts.withColumn("good", F.col("total") - F.col("bad"))
    w = Window.partitionBy("feature")
    with_tot = counts.withColumn("G", F.sum("good").over(w)).withColumn("B", F.sum("bad").over(w))
    share_g = F.try_divide(F.col("good").cast("double"), F.col("G").cast("double"))
    share_b = F.try_divide(F.col("bad").cast("double"), F.col("B").cast("double"))
    defined = (F.col("G") > 0) & (F.col("B") > 0)
    woe = F.when(defined, F.log((share_g + F.lit(eps)) / (share_b + F.lit(eps))))
    return with_tot.select("feature", "value", F.col("total").cast("long"), "bad", F.col("good").cast("long"),
                           woe.alias("woe"), F.when(defined, share_g - share_b).alias("__diff"))


def woe_fit(df: DataFrame, features: list[str] = WOE_FEATURES, target: str = "FraudResult",
            eps: float = EPS) -> DataFrame:
    """Weight of evidence of every non-null value of each feature (bad = target 1).

    Positive means safer than average; NULL when a feature has no good or no bad rows.
    """
    return woe_table(_long(df, features, target), eps).drop("__diff")


def woe_transform(df: DataFrame, mapping: DataFrame, features: list[str] = WOE_FEATURES,
                  keep: list[str] | None = None) -> DataFrame:
    """Replace each feature by its weight of evidence; NULL, unseen or undefined gives 0.

    Each feature's slice of the mapping is joined as a lookup table (broadcast
    after a size check).
    """
    keep = keep if keep is not None else ["TransactionId"]
    out = df.select(*keep, *[F.col(f).cast("string").alias(f"__v_{f}") for f in features])
    for f in features:
        m = mapping.filter(F.col("feature") == f).select(F.col("value").alias(f"__v_{f}"),
                                                          F.col("woe").alias(f"__w_{f}"))
        out = lookup_join(out, m, f"__v_{f}", "left")
    return out.select(*keep, *[F.coalesce(F.col(f"__w_{f}"), F.lit(0.0)).alias(f"{f}_woe") for f in features])


def information_value(df: DataFrame, features: list[str] = WOE_FEATURES, target: str = "FraudResult",
                      amount: str | None = "Amount", eps: float = EPS) -> DataFrame:
    """(feature, iv) = sum over values of (good share - bad share) * woe.

    ``amount`` is cut at its exact deciles (linear interpolation); its value
    is the number of deciles strictly below it.  NULL when a feature has no
    good or no bad rows.
    """
    extra = {}
    order = list(features)
    if amount:
        deciles = exact_quantiles(df, [amount], [i / 10 for i in range(1, 10)]).get(amount)
        x = F.col(amount).cast("double")
        if deciles:
            bucket = sum((F.lit(q) < x).cast("int") for q in deciles)
        else:
            bucket = F.lit(0)
        extra[amount] = F.when(x.isNotNull() & ~F.isnan(x), bucket.cast("string"))
        order.append(amount)
    table = woe_table(_long(df, features, target, extra), eps)
    iv = table.groupBy("feature").agg(
        F.when(F.count("__diff") == F.count(F.lit(1)), F.sum(F.col("__diff") * F.col("woe"))).alias("iv"))
    spine = df.sparkSession.createDataFrame([(f,) for f in order], "feature string")
    return spine.join(iv, "feature", "left")
