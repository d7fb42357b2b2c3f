"""Weight-of-evidence jobs over the transaction feed, with the fraud flag as target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import output_path
from riskloom.operators import encoding as enc
from riskloom.sources import tables


def _fit_and_store(spark: SparkSession, data_dir: str) -> str:
    mapping = enc.woe_fit(tables.transactions(spark, data_dir))
    path = output_path(spark, "woe_fit") + "/mapping"
    mapping.write.mode("overwrite").parquet(path)
    return path


def woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping (feature, value, total, bad, good, woe), stored for later encoding."""
    return spark.read.parquet(_fit_and_store(spark, data_dir))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its categorical values replaced by their stored WoE."""
    mapping = spark.read.parquet(_fit_and_store(spark, data_dir))
    return enc.woe_transform(tables.transactions(spark, data_dir), mapping)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.information_value(tables.transactions(spark, data_dir))
