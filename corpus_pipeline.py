"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir), works on all that the stage before it
kept and returns a table with the columns of ``documents``; the last one adds
where each document lies.  Other columns may have any name and pass through.
Null and empty texts are clean documents of no words, a null source or language is
one of its own, and an empty corpus gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, jaccard, mixing, sharding, toxicity
from riskloom.llm.common import filter_keys, read_table, stored

SHARDS = 16
#: Distinct five-word shingles of a benchmark item (8 words or more) from which on documents that hold it go.
#: Shorter items are everyday phrases, which clean documents hold too.
LEAST_ITEM_SHINGLES = 4


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    model, thresholds = toxicity.fit_classifier(docs, read_table(spark, data_dir, "labels"), ~toxicity.held_out())
    rows = docs.select("text", "lang", F.struct(*docs.columns).alias("row"))
    return toxicity.score_toxicity(rows, model, thresholds).where("not toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = jaccard.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(filter_keys(others, "doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item of at least ``LEAST_ITEM_SHINGLES``."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).where(F.col("n_shingles") >= LEAST_ITEM_SHINGLES)
    return docs.join(filter_keys(leaks, "doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; small sources are read more than once."""
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return mixing.mix_sources(rows).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into shards of equal size and number them there.

    Columns named ``shard``, ``slot`` or ``placed`` give way to the new ones.
    """
    docs = docs.drop("shard", "slot", "placed")
    return sharding.reshard(docs, SHARDS).select(*docs.columns, F.col("placed.shard"), F.col("placed.slot"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
