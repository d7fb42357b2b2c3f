"""Scoring jobs: request validation, batch request scoring and customer credit scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import materialize, output_path
from riskloom.functions import scoring as sf
from riskloom.functions import time as tf
from riskloom.operators import drift
from riskloom.operators import features as feat
from riskloom.operators import history
from riskloom.operators import linear_model as lm
from riskloom.operators.requests import validate_requests
from riskloom.sources import tables

DEFAULT_MODEL = "risk_lr_a"
ALIGN_MODEL = "risk_lr_b"
SCORE_COLUMNS = ["risk", "risk_probability", "label", "credit_score", "policy_label"]


def validated_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    fields = tables.request_fields(spark, data_dir)
    reqs = requests if requests is not None else tables.score_requests(spark, data_dir)
    return validate_requests(reqs, fields, keep=[c for c in reqs.columns if c != "body"])


def score_validated(validated: DataFrame, weights: dict[str, float], features: list[str],
                    keep: list[str]) -> DataFrame:
    scored = lm.score(validated, weights, features, keep=keep + ["error"], valid=F.col("valid"))
    return scored.select(*keep, "risk", "risk_probability", "label", "credit_score", "policy_label", "error")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate every received request; bad ones get a reason, never a failure."""
    return validated_requests(spark, data_dir).drop("client")


def _scored_requests(spark: SparkSession, data_dir: str, model_id: str,
                     requests: DataFrame | None = None) -> DataFrame:
    fields = [f.name for f in tables.request_fields(spark, data_dir)]
    weights = tables.model_weights(spark, data_dir, model_id)
    v = validated_requests(spark, data_dir, requests)
    return score_validated(v, weights, fields, keep=["request_id", "received_at", "client"])


def batch_request_scoring(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score every received request with a stored linear model.

    Accepted and rejected rows are written as two tables under the session's
    checkpoint folder; the result is read back from them (one row per request
    row, rejected rows with a reason and NULL results).
    """
    scored = _scored_requests(spark, data_dir, model_id)
    out = output_path(spark, "batch_request_scoring")
    marked = scored.withColumn("rejected", F.col("error").isNotNull())
    marked.write.mode("overwrite").partitionBy("rejected").parquet(out)
    back = spark.read.schema(marked.schema).parquet(out)
    return back.select("request_id", "received_at", *SCORE_COLUMNS, "error")


def latest_request_scores(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score only the latest version of each request id (retries ignored).

    The latest version is the greatest (received_at, body present, body);
    ``max`` of that struct is computed map-side first, so a request id with
    many retries never gathers its rows in one task.
    """
    reqs = tables.score_requests(spark, data_dir)
    latest = (reqs.groupBy("request_id")
              .agg(F.max(F.struct("received_at", F.col("body").isNotNull().alias("has_body"), "body", "client"))
                   .alias("m"))
              .select("request_id", "m.received_at", "m.client", "m.body"))
    scored = _scored_requests(spark, data_dir, model_id, requests=latest)
    return scored.select("request_id", "received_at", *SCORE_COLUMNS, "error")


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_requests(spark, data_dir)
    agg = v.groupBy("client").agg(F.count(F.lit(1)).alias("n_received"),
                                  F.count_if(~F.col("valid")).alias("n_rejected"))
    return agg.select("client", "n_received", "n_rejected",
                      (F.col("n_rejected") / F.col("n_received")).alias("reject_share"))


def client_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_requests(spark, data_dir, DEFAULT_MODEL).filter(F.col("error").isNull())
    return scored.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("risk_probability").alias("mean_probability"),
        F.avg((F.col("risk") == 1).cast("double")).alias("high_share"),
        F.avg((F.col("policy_label") == sf.HIGH).cast("double")).alias("policy_high_share"),
        F.avg(F.col("credit_score").cast("double")).alias("mean_credit_score"),
    )


def score_drift_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability and high-risk share of each client's accepted requests per week (from Monday, UTC)."""
    scored = _scored_requests(spark, data_dir, DEFAULT_MODEL).filter(F.col("error").isNull())
    return scored.groupBy("client", F.trunc(tf.utc_date("received_at"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("risk_probability").alias("mean_probability"),
        F.avg((F.col("risk") == 1).cast("double")).alias("high_share"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the accepted scoring requests has moved from the customers' features."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    customers = materialize(feat.customer_features(tables.transactions(spark, data_dir), names).select(*names))
    requests = validated_requests(spark, data_dir).where("valid").select(*names)
    return drift.stability_report(customers, requests, names)


def score_explanations(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """How much each feature raises or lowers a customer's linear score against the average customer."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    cust = feat.customer_features(tables.transactions(spark, data_dir), names)
    return lm.contributions(cust, tables.model_weights(spark, data_dir, model_id), names)


def _customer_scores(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    cust = feat.customer_features(tables.transactions(spark, data_dir), names)
    weights = tables.model_weights(spark, data_dir, model_id)
    return lm.score(cust, weights, names, keep=["CustomerId"])


def customer_credit_scores(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score every customer from raw transactions; the scored table is written and read back."""
    scored = _customer_scores(spark, data_dir, model_id).select(
        "CustomerId", "risk_probability", "risk", "label", "credit_score", "policy_label")
    out = output_path(spark, "customer_credit_scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def credit_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per 50-point score band and service label, all 22 cells."""
    scored = _customer_scores(spark, data_dir, DEFAULT_MODEL)
    band = sf.score_band(F.col("credit_score"))
    counts = scored.groupBy(band.alias("band_lo"), "label").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(lo, lab) for lo in range(300, 850, 50) for lab in (sf.LOW, sf.HIGH)],
                                 "band_lo int, label string")
    return (grid.join(F.broadcast(counts), ["band_lo", "label"], "left")
            .select("band_lo", (F.col("band_lo") + 50).alias("band_hi"), "label",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def score_migration_matrix(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Customers who moved from one credit-score band to another, month by month.

    Every customer is scored as they stood at the start of each month;
    ``from_band`` is 0 for those who were not customers a month earlier.
    """
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    monthly = history.features_by_month(tables.transactions(spark, data_dir), names)
    scored = lm.score(monthly, tables.model_weights(spark, data_dir, model_id), names, keep=["CustomerId", "month"])
    bands = scored.select("CustomerId", "month", sf.score_band(F.col("credit_score")).alias("to_band"))
    before = F.lag("to_band").over(Window.partitionBy("CustomerId").orderBy("month"))
    return (bands.select("month", F.coalesce(before, F.lit(0)).alias("from_band"), "to_band")
            .groupBy("month", "from_band", "to_band").agg(F.count(F.lit(1)).alias("n")))


def label_policy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (service label, dashboard policy label), all four pairs."""
    scored = _customer_scores(spark, data_dir, DEFAULT_MODEL)
    counts = scored.groupBy("label", "policy_label").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, b) for a in (sf.LOW, sf.HIGH) for b in (sf.GOOD, sf.HIGH)],
                                 "label string, policy_label string")
    return (grid.join(F.broadcast(counts), ["label", "policy_label"], "left")
            .select("label", "policy_label", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the two stored models' risk classes over all customers."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    cust = feat.customer_features(tables.transactions(spark, data_dir), names)
    wa = tables.model_weights(spark, data_dir, "risk_lr_a")
    wb = tables.model_weights(spark, data_dir, "risk_lr_b")
    pa, pb = lm.probability(wa, names), lm.probability(wb, names)
    both = cust.select(sf.risk_class(pa).alias("risk_a"), sf.risk_class(pb).alias("risk_b"),
                       F.abs(sf.credit_score(pa) - sf.credit_score(pb)).alias("gap"))
    counts = both.groupBy("risk_a", "risk_b").agg(F.count(F.lit(1)).alias("n"),
                                                  F.avg(F.col("gap").cast("double")).alias("g"))
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "risk_a int, risk_b int")
    return (grid.join(F.broadcast(counts), ["risk_a", "risk_b"], "left")
            .select("risk_a", "risk_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("g").alias("mean_abs_score_gap")))


def align_to_model_features(spark: SparkSession, data_dir: str, model_id: str = ALIGN_MODEL) -> DataFrame:
    """(CustomerId, feature, value) for each feature of a stored model; absent columns are 0."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    cust = feat.customer_features(tables.transactions(spark, data_dir), names)
    weights = tables.model_weights(spark, data_dir, model_id)
    return lm.aligned_long(cust, weights)


def fraud_rate_by_score_band(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Confirmed-fraud share of transactions per 50-point credit-score band of a stored model.

    Checks that the score ranks risk: lower bands should carry more fraud.
    Per customer, the transaction and fraud-row counts come from the same
    single pass that builds the features; all 11 bands are returned.
    """
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    extra = [F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("FraudResult"), F.lit(0)).alias("n_fraud")]
    cust = feat.customer_features(tables.transactions(spark, data_dir), names, extra=extra)
    weights = tables.model_weights(spark, data_dir, model_id)
    scored = lm.score(cust, weights, names, keep=["n_rows", "n_fraud"])
    band = sf.score_band(F.col("credit_score"))
    per_band = scored.groupBy(band.alias("band_lo")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("n_rows").alias("n_rows"), F.sum("n_fraud").alias("n_fraud"))
    spine = spark.range(300, 850, 50).select(F.col("id").cast("int").alias("band_lo"))
    return (spine.join(F.broadcast(per_band), "band_lo", "left")
            .select("band_lo", (F.col("band_lo") + 50).alias("band_hi"),
                    F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
                    F.try_divide(F.col("n_fraud").cast("double"), F.col("n_rows").cast("double")).alias("fraud_share")))
