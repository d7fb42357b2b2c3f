"""Proxy risk label: log RFM, z-scores, a stable 3-means partition, riskiest cluster.

The customer table is small next to the feed, so it is materialised once
(reliable checkpoint) and cached for the iterative clustering.  Only fitted
state (per-column mean and deviation, k centroids, the riskiest cluster id)
reaches the Spark driver; it is stored with the model and reused for
scoring without refitting.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import materialize

RFM = ["Recency", "Frequency", "Monetary"]
LOG_COLS = {"Recency": "log_recency", "Frequency": "log_frequency", "Monetary": "log_monetary"}
Z_COLS = {"Recency": "z_recency", "Frequency": "z_frequency", "Monetary": "z_monetary"}
CENTROID_COLS = {"Recency": "c_recency", "Frequency": "c_frequency", "Monetary": "c_monetary"}


def log_rfm(rfm: DataFrame) -> DataFrame:
    """ln(1 + x) of Recency, Frequency and Monetary."""
    return rfm.select("CustomerId", *[F.log1p(F.col(c).cast("double")).alias(LOG_COLS[c]) for c in RFM])


@dataclass
class Scaler:
    """Per-column mean and population deviation (a zero deviation scales by 1)."""
    means: dict[str, float]
    stds: dict[str, float]

    def apply(self, cols: dict[str, str]) -> list[Column]:
        out = []
        for src, dst in cols.items():
            s = self.stds[src] if self.stds[src] else 1.0
            out.append(((F.col(src) - F.lit(self.means[src])) / F.lit(s)).alias(dst))
        return out


def fit_scaler(df: DataFrame, cols: list[str]) -> Scaler:
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return Scaler({c: float(row[f"m_{c}"] or 0.0) for c in cols},
                  {c: float(row[f"s_{c}"] or 0.0) for c in cols})


def nearest(centroids: list[list[float]], cols: list[str]) -> Column:
    """Index of the nearest centroid by squared Euclidean distance; ties to the lowest index."""
    dists = [reduce(lambda a, b: a + b, [F.pow(F.col(c) - F.lit(v), 2) for c, v in zip(cols, cen)])
             for cen in centroids]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return best.cast("int")


@dataclass
class KMeansResult:
    centroids: list[list[float]]
    sizes: list[int]
    rounds: int


#: Decimal places of centroids.  Sums differ in their last digits with the order of the rows.
PLACES = 12


def _distance(center: list[float], cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.pow(F.col(c) - F.lit(v), 2) for c, v in zip(cols, center)])


def starting_points(points: DataFrame, cols: list[str], k: int, seed: int) -> list[list[float]]:
    """Up to ``k`` distinct points, each drawn by its squared distance from those before.

    The draw uses a hash of the point's values, so it doesn't depend on how the
    rows are stored.
    """
    near = [F.round(F.col(c), 6) for c in cols]
    draw = (F.pmod(F.xxhash64(F.lit(seed), *near), F.lit(1 << 40)) + 1).cast("double") / float((1 << 40) + 1)
    chosen: list[list[float]] = []
    while len(chosen) < k:
        apart = F.least(*[_distance(c, cols) for c in chosen], F.lit(float("inf"))) if chosen else F.lit(1.0)
        best = (points.select(*cols, apart.alias("__d"), draw.alias("__u")).where("__d > 1e-12")
                .agg(F.max(F.struct((F.log("__u") / F.col("__d")).alias("p"), *cols)).alias("best")).first()["best"])
        if best is None:
            break
        chosen.append([float(best[c]) for c in cols])
    return chosen


def stable_kmeans(points: DataFrame, cols: list[str], k: int = 3, seed: int = 42,
                  max_rounds: int = 1000) -> KMeansResult:
    """A k-means partition in which every point is nearest to its own cluster's mean.

    Lloyd rounds run as DataFrame aggregates, one pass each, until the centroids
    stay.  The result depends on the values only, not on their order or
    partitions.  An emptied cluster starts again from the point that is farthest
    from its own centroid.  With fewer than ``k`` distinct points each is a
    cluster and the others are empty.
    """
    centroids = starting_points(points, cols, k, seed)
    if not centroids:
        return KMeansResult([[0.0] * len(cols)] * k, [0] * k, 0)
    for rounds in range(1, max_rounds + 1):
        found = {r["c"]: r for r in points.select(nearest(centroids, cols).alias("c"), *cols).groupBy("c").agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).collect()}
        means = [[round(float(found[i][c]), PLACES) for c in cols] if i in found else None for i in range(len(centroids))]
        if None in means:
            own = F.least(*[_distance(c, cols) for c in centroids]) if len(centroids) > 1 else _distance(centroids[0], cols)
            far = points.agg(F.max(F.struct(own.alias("d"), *cols)).alias("far")).first()["far"]
            means[means.index(None)] = [float(far[c]) for c in cols]
            means = [m if m is not None else centroids[i] for i, m in enumerate(means)]
        elif means == centroids:
            sizes = [int(found[i]["n"]) for i in range(len(centroids))]
            spare = k - len(centroids)
            return KMeansResult(centroids + [centroids[-1]] * spare, sizes + [0] * spare, rounds)
        centroids = means
    raise RuntimeError(f"k-means did not settle in {max_rounds} rounds")


def risk_score_expr() -> Column:
    return F.col("mean_recency") - F.col("mean_frequency") - F.col("mean_monetary")


@dataclass
class ProxyLabelModel:
    """Fitted state of the proxy label: scaler, centroids and the riskiest cluster."""
    scaler: Scaler
    centroids: list[list[float]]
    riskiest: int
    feature_names: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"means": self.scaler.means, "stds": self.scaler.stds,
                           "centroids": self.centroids, "riskiest": self.riskiest,
                           "feature_names": self.feature_names})

    @staticmethod
    def from_json(text: str) -> "ProxyLabelModel":
        d = json.loads(text)
        return ProxyLabelModel(Scaler(d["means"], d["stds"]), d["centroids"], d["riskiest"],
                               d.get("feature_names", []))

    def save(self, spark: SparkSession, path: str) -> None:
        """Stored as a one-row JSON table, so any shared file system holds it."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1) \
            .write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ProxyLabelModel":
        return ProxyLabelModel.from_json(spark.read.text(path).first()[0])

    def z_columns(self) -> list[Column]:
        logs = {LOG_COLS[c]: Z_COLS[c] for c in RFM}
        return self.scaler.apply(logs)

    def assign(self, rfm: DataFrame) -> DataFrame:
        """CustomerId, Cluster and is_high_risk of RFM rows, with nothing refitted."""
        z = log_rfm(rfm).select("CustomerId", *self.z_columns())
        cluster = nearest(self.centroids, [Z_COLS[c] for c in RFM])
        return z.select("CustomerId", cluster.alias("Cluster"),
                        (cluster == F.lit(self.riskiest)).cast("int").alias("is_high_risk"))


@dataclass
class ProxyLabelFit:
    model: ProxyLabelModel
    clustered: DataFrame      # CustomerId, raw RFM, z columns, Cluster (materialised)
    profile: DataFrame        # one row per cluster
    kmeans: KMeansResult


def fit_proxy_label(rfm: DataFrame, k: int = 3, seed: int = 42) -> ProxyLabelFit:
    """Fit scaler and clusters on customer RFM rows and pick the riskiest cluster.

    The risky cluster maximises mean raw Recency - Frequency - Monetary (raw
    units, so Monetary usually decides); a tie goes to the lowest id.  Without
    customers the profile is empty and the riskiest cluster is 0.
    """
    base = materialize(rfm.select("CustomerId", *[F.col(c).cast("double").alias(c) for c in RFM],
                                  *[F.log1p(F.col(c).cast("double")).alias(LOG_COLS[c]) for c in RFM]))
    scaler = fit_scaler(base, list(LOG_COLS.values()))
    zmap = {LOG_COLS[c]: Z_COLS[c] for c in RFM}
    points = base.select("CustomerId", *RFM, *scaler.apply(zmap)).cache()
    zcols = [Z_COLS[c] for c in RFM]
    km = stable_kmeans(points, zcols, k=k, seed=seed)
    clustered = points.withColumn("Cluster", nearest(km.centroids, zcols))
    profile = cluster_profile(clustered, km.centroids)
    prof_rows = profile.collect()
    riskiest = min(prof_rows, key=lambda r: (-(r.mean_recency - r.mean_frequency - r.mean_monetary), r.Cluster)).Cluster if prof_rows else 0
    model = ProxyLabelModel(scaler, km.centroids, int(riskiest))
    return ProxyLabelFit(model, clustered, profile, km)


def cluster_profile(clustered: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Size, centroid and mean raw R, F, M of each cluster."""
    spark = clustered.sparkSession
    agg = clustered.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{c.lower()}") for c in RFM])
    cents = spark.createDataFrame([(i, *c) for i, c in enumerate(centroids)],
                                  "Cluster int, c_recency double, c_frequency double, c_monetary double")
    return (cents.join(agg, "Cluster", "inner")
            .select("Cluster", F.col("n").cast("long"), "c_recency", "c_frequency", "c_monetary",
                    "mean_recency", "mean_frequency", "mean_monetary"))
