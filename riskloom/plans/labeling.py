"""Proxy-label jobs and the end-to-end training-table job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import materialize, output_path
from riskloom.operators import features as feat
from riskloom.operators import labeling as lab
from riskloom.sources import schemas, tables

DEFAULT_AS_OF = "2026-10-01 00:00:00+00:00"


def training_schema(feature_names: list[str]) -> T.StructType:
    """Declared schema of the written training table: key, features, label."""
    def dtype(name):
        if name in ("Recency", "Frequency") or name.startswith("Cat_") or name.startswith("Ch_"):
            return T.LongType()
        return T.DoubleType()
    return T.StructType([T.StructField(schemas.CUSTOMER_KEY, T.StringType())]
                        + [T.StructField(n, dtype(n)) for n in feature_names]
                        + [T.StructField(schemas.LABEL, T.IntegerType())])


@dataclass
class TrainingTable:
    table: DataFrame                 # read back from storage with the declared schema
    model: lab.ProxyLabelModel
    fit: lab.ProxyLabelFit
    feature_names: list[str]
    table_path: str
    model_path: str


_FITTED: dict[tuple, TrainingTable] = {}


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Names the stored files of the input, in whatever store they lie, with size and time of change."""
    stamp = []
    for name in ("transactions", "request_fields"):
        files = spark.read.parquet(tables.table_path(data_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        stamp.append(tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))
    return (spark.sparkContext.applicationId, data_dir, tuple(stamp))


def build_training_table(spark: SparkSession, data_dir: str) -> TrainingTable:
    """Raw feed to the written training table, with the fitted label state stored.

    1. read the feed with the declared schema (NaN amounts as NULL);
    2. one aggregate per customer gives the 21 features (materialised once);
    3. the proxy label is fitted on the features' R, F, M (scaler, stable
       3-means, riskiest cluster) and applied as a row-level expression, so
       no join is needed;
    4. the table is written, CustomerId first, with the fitted vocabulary,
       scaler and centroids beside it, and read back with a declared schema.

    Within one Spark application the result is reused for the same input files.
    """
    key = _fingerprint(spark, data_dir)
    if key in _FITTED:
        return _FITTED[key]
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    cust = feat.customer_features(tables.transactions(spark, data_dir), names)
    fit = lab.fit_proxy_label(cust.select("CustomerId", *lab.RFM))
    model = lab.ProxyLabelModel(fit.model.scaler, fit.model.centroids, fit.model.riskiest, names)
    z = model.z_columns()
    zcols = [lab.Z_COLS[c] for c in lab.RFM]
    logs = [F.log1p(F.col(c).cast("double")).alias(lab.LOG_COLS[c]) for c in lab.RFM]
    cluster = lab.nearest(model.centroids, zcols)
    labelled = (cust.select("*", *logs).select("*", *z)
                .select("CustomerId", *names, (cluster == F.lit(model.riskiest)).cast("int").alias(schemas.LABEL)))
    base = output_path(spark, "customer_training_table")
    table_path, model_path = f"{base}/table", f"{base}/label_model"
    labelled.write.mode("overwrite").parquet(table_path)
    model.save(spark, model_path)
    back = spark.read.schema(training_schema(names)).parquet(table_path)
    result = TrainingTable(back, lab.ProxyLabelModel.load(spark, model_path), fit, names, table_path, model_path)
    _FITTED[key] = result
    return result


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_rfm(tables.transactions(spark, data_dir))


def log_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.log_rfm(_rfm(spark, data_dir))


def standardized_log_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of log RFM; the fitted means and deviations are stored for scoring."""
    logs = materialize(lab.log_rfm(_rfm(spark, data_dir)))
    scaler = lab.fit_scaler(logs, list(lab.LOG_COLS.values()))
    state = lab.ProxyLabelModel(scaler, [], -1)
    state.save(spark, output_path(spark, "standardized_log_rfm") + "/scaler")
    zmap = {lab.LOG_COLS[c]: lab.Z_COLS[c] for c in lab.RFM}
    return logs.select("CustomerId", *scaler.apply(zmap))


def _fit(spark: SparkSession, data_dir: str) -> TrainingTable:
    return build_training_table(spark, data_dir)


def rfm_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every customer in a stable 3-means partition (centroids stored)."""
    return _fit(spark, data_dir).fit.clustered.select("CustomerId", "Cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir).fit.profile


def riskiest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = _fit(spark, data_dir).fit.profile
    risky = _fit(spark, data_dir).model.riskiest
    return prof.filter(F.col("Cluster") == risky).select(
        "Cluster", "n", lab.risk_score_expr().alias("risk_score"))


def proxy_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _fit(spark, data_dir)
    return t.fit.clustered.select(
        "CustomerId", F.col("Recency").cast("long"), F.col("Frequency").cast("long"),
        F.col("Monetary").cast("double"),
        (F.col("Cluster") == F.lit(t.model.riskiest)).cast("int").alias("is_high_risk"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = proxy_risk_label(spark, data_dir)
    counts = labels.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.createDataFrame([(0,), (1,)], "is_high_risk int")
    return (spine.join(F.broadcast(counts), "is_high_risk", "left")
            .select("is_high_risk", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def customer_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table read back: CustomerId, 21 features, is_high_risk."""
    return _fit(spark, data_dir).table


def assign_clusters_with_stored_model(spark: SparkSession, data_dir: str,
                                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers as of a cut-off placed into the stored clusters; nothing is refitted."""
    stored_path = _fit(spark, data_dir).model_path
    model = lab.ProxyLabelModel.load(spark, stored_path)
    rfm = feat.customer_rfm_as_of(tables.transactions(spark, data_dir), as_of)
    return model.assign(rfm)


def customer_label_drift(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's RFM, stored cluster and proxy label at a past cut-off next to today's.

    Back-tests label stability: both snapshots go through the same stored
    scaler and centroids (nothing refitted).  Customers with no row before
    the cut-off have NULL past values.  Both sides come out of aggregates
    hash-partitioned by CustomerId, so the join adds no further shuffle of
    the feed.
    """
    model = lab.ProxyLabelModel.load(spark, _fit(spark, data_dir).model_path)
    txn = tables.transactions(spark, data_dir)
    now = feat.customer_rfm(txn)
    then = feat.customer_rfm_as_of(txn, as_of).drop("n_rows")

    def labelled(rfm: DataFrame, suffix: str) -> DataFrame:
        logs = [F.log1p(F.col(c).cast("double")).alias(lab.LOG_COLS[c]) for c in lab.RFM]
        z = rfm.select("*", *logs).select("*", *model.z_columns())
        cluster = lab.nearest(model.centroids, [lab.Z_COLS[c] for c in lab.RFM])
        return z.select("CustomerId", *[F.col(c).alias(f"{c}_{suffix}") for c in lab.RFM],
                        cluster.alias(f"Cluster_{suffix}"),
                        (cluster == F.lit(model.riskiest)).cast("int").alias(f"is_high_risk_{suffix}"))

    joined = labelled(now, "now").join(labelled(then, "then"), "CustomerId", "left")
    return joined.select(
        "CustomerId",
        *[f"{c}_then" for c in lab.RFM + ["Cluster", "is_high_risk"]],
        *[f"{c}_now" for c in lab.RFM + ["Cluster", "is_high_risk"]],
        (F.col("is_high_risk_then").isNotNull()
         & (F.col("is_high_risk_then") != F.col("is_high_risk_now"))).alias("label_changed"))
