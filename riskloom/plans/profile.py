"""Profiling jobs over the transaction feed (the exploratory analysis, as tables)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import materialize
from riskloom.functions import time as tf
from riskloom.operators import features as feat
from riskloom.operators import histogram as hist
from riskloom.operators import profile as prof
from riskloom.operators.quantiles import approx_quantiles
from riskloom.sources import schemas, tables

TS = "TransactionStartTime"


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transactions(spark, data_dir)


def transaction_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = prof.time_parts(_txn(spark, data_dir))
    return parts.select("TransactionId", TS, "TransactionHour", "TransactionMonth", "TransactionDay")


def debit_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.debit_credit_counts(_txn(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_overview(_txn(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_counts(_txn(spark, data_dir))


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of the columns that the stored table has, whatever schema readers declare."""
    return prof.column_kinds(spark.read.parquet(tables.table_path(data_dir, "transactions")))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe(_txn(spark, data_dir), schemas.NUMERIC_TRANSACTION_COLUMNS)


def channel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(_txn(spark, data_dir), "ChannelId")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(_txn(spark, data_dir), "ProductCategory")


def pricing_strategy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(_txn(spark, data_dir), "PricingStrategy")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(_txn(spark, data_dir), "ProductId", 10)


def transaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    order = [F.col(TS).asc_nulls_last(), F.col("TransactionId").asc_nulls_last(),
             F.col("Amount").asc_nulls_last()]
    return prof.preview(tables.raw_transactions(spark, data_dir), order, 5)


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.most_common(_txn(spark, data_dir), "ProductCategory", "ProductCategory")


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = _txn(spark, data_dir).filter(F.col(TS).isNotNull())
    top = prof.most_common(txn, tf.utc_hour(TS), "hour")
    return top.select(F.col("hour").cast("int"), "n")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.equal_width_histogram(_txn(spark, data_dir), "Amount", 50)


def customer_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = materialize(feat.customer_spend_stats(_txn(spark, data_dir)).select("Total_Spend"))
    return hist.equal_width_histogram(spend, "Total_Spend", 50)


def tx_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(feat.transactions_per_customer(_txn(spark, data_dir)).select("n"))
    return hist.equal_width_histogram(counts, "n", 50, whole=True)


def customer_stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and quartiles of each per-customer measure."""
    stats = materialize(feat.customer_spend_stats(_txn(spark, data_dir)).drop(feat.KEY))
    return prof.describe(stats, stats.columns).withColumnRenamed("column", "measure")


def customer_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed distribution over customers of transaction count and net spend."""
    measures = ["Tx_Count", "Total_Spend"]
    stats = materialize(feat.customer_spend_stats(_txn(spark, data_dir)).select(*measures))
    return reduce(DataFrame.unionByName, [
        hist.kernel_density(stats, m, 200).select(F.lit(m).alias("measure"), "point", "x", "density") for m in measures])


def transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered with differing contents, and the columns that differ."""
    return prof.conflicting_versions(tables.raw_transactions(spark, data_dir), "TransactionId", "Amount")


def tx_count_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = feat.transactions_per_customer(_txn(spark, data_dir))
    return hist.log_histogram(counts, "n", 50)


def debit_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.log_histogram(_txn(spark, data_dir), "Amount", 50)


def credit_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    credits = _txn(spark, data_dir).filter(F.col("Amount") < 0).select((-F.col("Amount")).alias("credit"))
    return hist.log_histogram(credits, "credit", 50)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.kernel_density(_txn(spark, data_dir), "Amount", 200)


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(_txn(spark, data_dir), "Amount")


def numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_txn(spark, data_dir), schemas.NUMERIC_TRANSACTION_COLUMNS)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.volume_by_hour(_txn(spark, data_dir))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.volume_by_weekday(_txn(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.daily_volume(_txn(spark, data_dir))


def negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.negative_share(_txn(spark, data_dir))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.key_insights(_txn(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of Amount in one bounded-memory pass (rank error within 1% of n)."""
    return approx_quantiles(_txn(spark, data_dir), "Amount", [i / 10 for i in range(1, 10)], accuracy=1000)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers (relative error about 1%)."""
    return _txn(spark, data_dir).agg(F.approx_count_distinct("CustomerId", 0.01).cast("long").alias("n_customers"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent products with approximate counts, in bounded memory.

    Spark's sketch tracks up to 10,000 products, which keeps each count within
    0.1 % of the number of rows.
    """
    top = (_txn(spark, data_dir).where(F.col("ProductId").isNotNull())
           .agg(F.expr("approx_top_k(ProductId, 10, 10000)").alias("top")))
    return (top.select(F.posexplode("top").alias("rank", "entry"))
            .select((F.col("rank") + 1).alias("rank"), F.col("entry.item").alias("ProductId"), F.col("entry.count").alias("n")))


def transaction_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile as one long table (section, item, metric, value).

    Sections: overview with missing values, numeric summaries and correlations,
    the distribution of amounts (histograms, density, box numbers), channel,
    category, pricing and product frequencies, hourly and weekday volume, the
    volume of each day that has rows, per-customer measures with their distribution, and the key insights.

    All frequencies and volumes come from one grouped count, and everything about
    customers from one table of their sums.
    """
    txn = _txn(spark, data_dir)

    def rows(section, df: DataFrame, item, metrics: list[str]) -> DataFrame:
        cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select((F.lit(section) if isinstance(section, str) else section).alias("section"),
                         (F.col(item) if isinstance(item, str) else item).cast("string").alias("item"), F.inline(F.array(*cells)))

    counts = materialize(prof.frequencies(txn, {
        "channel": F.col("ChannelId"), "category": F.col("ProductCategory"), "pricing": F.col("PricingStrategy"), "top_products": F.col("ProductId"),
        "hourly": tf.utc_hour(TS), "weekday": tf.utc_weekday_name(TS), "daily": tf.utc_date(TS),
    }, {"hourly": [str(h) for h in range(24)], "weekday": tf.WEEKDAYS}))
    customers = materialize(feat.customer_spend_stats(txn).drop(feat.KEY))
    overview = prof.table_overview(txn).withColumn("nulls", F.col("rows") - F.col("non_null"))
    summary = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    bins = ["lo", "hi", "n"]
    credits = txn.where(F.col("Amount") < 0).select((-F.col("Amount")).alias("credit"))
    first = counts.where("rank = 1 and n > 0")
    per_customer = customers.agg(F.count(F.lit(1)).alias("n_customers"), F.avg("Tx_Count").alias("mean_tx_per_customer"))
    parts = [
        rows("overview", overview, "column", ["non_null", "rows"]),
        rows("missing", overview, "column", ["nulls"]),
        rows("numeric", prof.describe(txn, schemas.NUMERIC_TRANSACTION_COLUMNS), "column", summary),
        rows("correlation", prof.correlation_matrix(txn, schemas.NUMERIC_TRANSACTION_COLUMNS), F.concat_ws(" ~ ", "a", "b"), ["r"]),
        rows("amount_histogram", hist.equal_width_histogram(txn, "Amount", 50), "bin", bins),
        rows("debit_log_histogram", hist.log_histogram(txn, "Amount", 50), "bin", bins),
        rows("credit_log_histogram", hist.log_histogram(credits, "credit", 50), "bin", bins),
        rows("amount_density", hist.kernel_density(txn, "Amount", 200), "point", ["x", "density"]),
        rows("amount_box", prof.box_stats(txn, "Amount"), F.lit("Amount"), ["n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers"]),
        rows(F.col("section"), counts.where("section in ('channel', 'category', 'pricing') or section = 'top_products' and rank <= 10"), "item", ["n", "rank"]),
        rows(F.col("section"), counts.where("section in ('hourly', 'weekday', 'daily')"), "item", ["n"]),
        rows("customers", prof.describe(customers, customers.columns), "column", summary),
        rows("customer_spend_histogram", hist.equal_width_histogram(customers, "Total_Spend", 50), "bin", bins),
        rows("tx_count_log_histogram", hist.log_histogram(customers, "Tx_Count", 50), "bin", bins),
        rows("insights", per_customer, F.lit("all"), ["n_customers", "mean_tx_per_customer"]),
        rows("insights", prof.negative_share(txn), F.lit("all"), ["negative_pct"]),
        first.where("section = 'category'").select(F.lit("insights").alias("section"), "item", F.lit("top_category").alias("metric"), F.col("n").cast("double").alias("value")),
        first.where("section = 'hourly'").select(F.lit("insights").alias("section"), "item", F.lit("peak_hour").alias("metric"), F.col("n").cast("double").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)
