"""Customer feature jobs: RFM, counts, hour statistics, diversity, engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import materialize, output_path
from riskloom.operators import features as feat
from riskloom.operators import vocabulary
from riskloom.sources import tables

DEFAULT_AS_OF = "2026-10-01 00:00:00+00:00"


def model_feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    return [f.name for f in tables.request_fields(spark, data_dir)]


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference instant for recency: latest transaction time plus 24 hours."""
    return feat.snapshot_time(tables.transactions(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, Frequency and Monetary per customer (F and M over debits only)."""
    return feat.customer_rfm(tables.transactions(spark, data_dir))


def customer_rfm_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM as it stood at a past cut-off, for back-testing."""
    return feat.customer_rfm_as_of(tables.transactions(spark, data_dir), as_of)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(CustomerId, ProductCategory, n), long form of the Cat_ columns."""
    return feat.value_counts_per_customer(tables.transactions(spark, data_dir), "ProductCategory")


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(CustomerId, ChannelId, n), long form of the Ch_ columns."""
    return feat.value_counts_per_customer(tables.transactions(spark, data_dir), "ChannelId")


def hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.hour_stats(tables.transactions(spark, data_dir))


def channel_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.diversity(tables.transactions(spark, data_dir), "ChannelId", "Channel_Diversity")


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.diversity(tables.transactions(spark, data_dir), "ProductCategory", "Category_Diversity")


def rfm_minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = materialize(feat.customer_rfm(tables.transactions(spark, data_dir)))
    norm = feat.minmax_normalize(rfm, feat.RFM)
    return norm.select("CustomerId", F.col("Recency_norm").alias("r_norm"),
                       F.col("Frequency_norm").alias("f_norm"), F.col("Monetary_norm").alias("m_norm"))


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = materialize(feat.customer_rfm(tables.transactions(spark, data_dir)))
    return feat.with_engagement(rfm).select("CustomerId", "Engagement_Score")


def customer_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_spend_stats(tables.transactions(spark, data_dir))


def transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.transactions_per_customer(tables.transactions(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = tables.transactions(spark, data_dir)
    return txn.agg(F.count_distinct("CustomerId").alias("n_customers"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column feature table, in the model's input order."""
    names = model_feature_names(spark, data_dir)
    return feat.customer_features(tables.transactions(spark, data_dir), names)


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's features as one ordered array<double>, the model input."""
    names = model_feature_names(spark, data_dir)
    cust = feat.customer_features(tables.transactions(spark, data_dir), names)
    return cust.select("CustomerId", F.array(*[F.col(n).cast("double") for n in names]).alias("features"))


def learned_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the category and channel count columns, and compare them with those of the current model inputs.

    The list and the customer table with these columns are written for the next
    model fit.
    """
    txn = tables.transactions(spark, data_dir)
    usage = materialize(vocabulary.column_usage(txn))
    base = output_path(spark, "learned_feature_columns")
    columns = vocabulary.learn_columns(usage, f"{base}/columns")
    vocabulary.customer_counts(tables.transactions(vocabulary.exact_names(spark), data_dir), columns).write.parquet(f"{base}/customers")
    own = [n for n in model_feature_names(spark, data_dir) if n.startswith(tuple(vocabulary.SOURCES))]
    return vocabulary.compare_columns(usage, own)
