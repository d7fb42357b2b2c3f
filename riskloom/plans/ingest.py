"""Ingestion jobs: quarantine of unusable rows and removal of re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import output_path
from riskloom.operators import ingest as ing
from riskloom.sources import tables


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with its declared schema, add UTC time parts, quarantine unusable rows.

    The ``status=accepted`` folder is the accepted table (returned, read back)
    and ``status=quarantined`` holds the other rows with a reason each.  Each is
    written by a scan of its own, in which rows stream through: one write
    partitioned by status would sort all rows of a task first.
    """
    raw = tables.raw_transactions(spark, data_dir)
    tagged = ing.with_status(raw)
    base = output_path(spark, "ingest_transactions")
    for status in ("accepted", "quarantined"):
        tagged.where(F.col("status") == status).drop("status").write.mode("overwrite").parquet(f"{base}/feed/status={status}")
    accepted = spark.read.schema(tagged.schema).parquet(f"{base}/feed").where("status = 'accepted'")
    return accepted.select(*raw.columns, "TransactionHour", "TransactionMonth", "TransactionDay")


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of an ingest run: raw values plus the reason."""
    return spark.read.parquet(f"{path}/feed/status=quarantined")


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without exact re-deliveries, written and read back."""
    out = output_path(spark, "dedupe_transactions") + "/table"
    ing.dedupe(tables.raw_transactions(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
