"""Declared schemas of the tables this library reads.

Readers never infer types: every column is named and typed here, so a
malformed file fails at the scan instead of silently changing a type.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.LongType()),
    T.StructField("TransactionStartTime", T.TimestampType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

#: Numeric columns of the transaction table, in table order.
NUMERIC_TRANSACTION_COLUMNS = [
    f.name for f in TRANSACTIONS.fields
    if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
]

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

REQUEST_FIELDS = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("default_value", T.DoubleType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

CREDIT_OUTCOMES = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("granted_at", T.TimestampType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("defaulted", T.IntegerType()),
])

CUSTOMER_KEY = "CustomerId"
LABEL = "is_high_risk"
