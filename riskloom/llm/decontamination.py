"""Find benchmark items inside documents by size-partitioned MinHash sketches.

A short item inside a long document has next to no Jaccard similarity with it,
so the search bounds containment instead.  Items are partitioned by their
number ``n`` of distinct shingles.  A document that holds the share ``t`` of an
item misses at most ``n - ceil(t * n)`` of its shingles; hence it holds one of
the ``n - ceil(t * n) + 1`` shingles with the smallest hashes.  These form the
item's MinHash sketch, whose size follows from the partition.  Looking up the
document's shingles in the sketches therefore finds every item that is there,
and the candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import read_table, stored

WIDTH = 5
CONTAINMENT_PERCENT = 75
#: Up to this many distinct shingles of all items (16 MB) are sent to every executor;
#: larger benchmarks are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def text_words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation only separates."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, width: int = WIDTH) -> Column:
    """Hashes of all runs of ``width`` words; of the whole text if shorter."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)]))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", width: int = WIDTH, percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """Every (document, item) of which the document holds at least ``percent`` % .

    Returns ``key``, ``item_key``, ``n_shingles`` (of the item), ``n_shared``
    and ``containment``.  Texts without words hold nothing and are held by
    nothing.  An item shorter than ``width`` words is found wherever a document
    has just these words in a row.  Equal items are each reported.  Rows with one
    key count as one document; rows without a key are left out.
    """
    wanted = F.expr(f"cast((n * {percent} + 99) div 100 as int)")
    known = stored(items.select(F.col(item_key), text_words(F.col(item_text)).alias("words"))
                   .select(item_key, F.array_sort(F.array_distinct(shingle_hashes(F.col("words"), width))).alias("shingles"))
                   .withColumn("n", F.size("shingles")).where("n > 0").dropDuplicates([item_key, "shingles"])
                   .withColumn("wanted", wanted), "benchmark-shingles")
    # Items shorter than a shingle have one hash of all their words, so runs of that length are looked up too.
    n_words = F.size(text_words(F.col(item_text)))
    short = [r.n for r in items.select(n_words.alias("n")).where(f"n > 0 and n < {width}").distinct().collect()]
    # A document is first reduced to those of its shingles that any item has, which loses no match.
    asked = known.select(F.explode("shingles").alias("hash")).distinct()
    if asked.count() <= BROADCAST_HASHES:
        asked = F.broadcast(asked)
    held = stored(docs.select(F.col(key).alias("doc"), text_words(F.col(text)).alias("words"))
                  .select("doc", F.explode(F.concat(*[shingle_hashes(F.col("words"), n) for n in (width, *short)])).alias("hash"))
                  .join(asked, "hash").groupBy("doc").agg(F.collect_set("hash").alias("held")), "benchmark-hits")
    sketches = known.select(item_key, F.explode(F.expr("slice(shingles, 1, n - wanted + 1)")).alias("hash"))
    candidates = held.select("doc", F.explode("held").alias("hash")).join(sketches, "hash").select("doc", item_key).distinct()
    return (candidates.join(known, item_key).join(held, "doc")
            .withColumn("n_shared", F.size(F.array_intersect("shingles", "held"))).where("n_shared >= wanted")
            .select(F.col("doc").alias(key), item_key, F.col("n").alias("n_shingles"), "n_shared",
                    (F.col("n_shared") / F.col("n")).alias("containment")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the corpus, with the share that each document holds."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
