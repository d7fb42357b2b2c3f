"""Near-duplicate documents by an exact n-gram Jaccard join.

Two sets with a Jaccard similarity of ``t`` share at least the part ``t`` of
either.  However the tokens are ordered, as long as it is one order for all
sets, similar sets therefore share ``m`` tokens among the first
``n - ceil(t * n) + m`` of each.  The join uses several orders one after another.
By hash, the prefixes are short random samples, and most documents share too
little there.  The others are ordered again by how many documents have a token,
rarest first, so that passages which many documents quote come last and pair up
nobody.  What passes both filters is verified on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import filter_keys, read_table, stored, window_hashes, words_joined
from riskloom.llm.components import components
from riskloom.llm.recurring import bucket_count, shared_keys

WIDTH = 5
PERCENT = 75
#: Sets verified together in one task; larger families are split into pairs of parts.
FAMILY_ROWS = 10_000


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of all words if there are fewer."""
    data = words_joined(text, lower=True)
    return np.unique(window_hashes(data, min(width, data.count(b" ") + 1)))


def least_shared(n: int) -> int:
    """Shared tokens that the first order asks for: one in twenty, at least one."""
    return (n + 19) // 20


def linked_roots(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the smallest id that links reach from it.

    Takes one set after another and counts its overlap with all.  The Jaccard
    distance is a metric: if no other set lies within twice the linking distance
    of this one, its neighbours can't have further links and need no look.
    """
    lengths = np.array([len(s) for s in sets])
    tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    root = np.arange(len(sets))
    done = np.zeros(len(sets), bool)
    mark = np.zeros(len(tokens), bool)
    wide = max(0, 2 * percent - 100)
    for i in range(len(sets)):
        if done[i]:
            continue
        mark[codes[starts[i]:starts[i + 1]]] = True
        shared = np.bincount(owner[mark[codes]], minlength=len(sets)).astype(np.int64)
        mark[codes[starts[i]:starts[i + 1]]] = False
        union = sizes + sizes[i] - shared
        near = 100 * shared >= percent * union
        near[i] = True
        joined = np.unique(root[near])
        root[np.isin(root, joined)] = joined[0]
        done[i] = True
        if not (~near & (100 * shared >= wide * union)).any():
            done |= near
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return least[root]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) of every document.

    Documents link when their shingle sets have a Jaccard similarity of at least
    ``percent`` %; ``component_id`` is the smallest key that links reach.  Null
    texts and texts without words have no shingles and link with nothing.  Keys
    must be unique and not null.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(
                [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())], ["id", "n", "digest"])

    facts = stored(named.mapInArrow(summarise, "id bigint, n bigint, digest binary"), "shingle-sets")
    # Documents with equal sets are one: the smallest key stands for them.
    classes = stored(facts.where("n > 0").groupBy("digest").agg(F.min("id").alias("rep"), F.min("n").alias("n")), "shingle-classes")
    buckets = bucket_count(named)

    def prefix(t: str | None) -> np.ndarray:
        found = shingles(t, width)
        n = len(found)
        return found[:n - (n * percent + 99) // 100 + least_shared(n)]

    first = shared_keys(named, prefix, buckets).groupBy("id").agg(F.count(F.lit(1)).alias("shared"))
    left = stored(first.join(classes.select(F.col("rep").alias("id"), "n"), "id")
                  .where(F.expr("shared >= (n + 19) div 20")).select("id", "n"), "first-order")
    tokens = shared_keys(named.join(filter_keys(left, "id"), "id", "left_semi"), lambda t: shingles(t, width), buckets)
    # Tokens that no other set has come first in the second order; a set with too many of them has no partner.
    unique = F.col("n") - F.size("found")
    ordered = (tokens.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n_docs", "key"))).alias("found")).join(left, "id")
               .withColumn("ahead", F.expr(f"n - (n * {percent} + 99) div 100 + 1") - unique).where("ahead > 0"))
    sets = stored(ordered.select("id", "n", F.col("found.key").alias("tokens"), F.expr("slice(found.key, 1, cast(ahead as int))").alias("prefix")), "second-order")
    pairs = sets.select("id", F.explode("prefix").alias("key"))
    heads = pairs.groupBy("key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("m")).where("m > 1")
    families = stored(components(pairs.join(heads, "key").select(F.col("id").alias("a"), "b")), "families")
    members = families.unionByName(families.select(F.col("root").alias("id"), "root").distinct())
    parts = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / FAMILY_ROWS).alias("parts"))
    # Every two parts of a family meet in one task; most families have one part.
    tasks = (members.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("id", "root", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))

    def verify(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        found = linked_roots(ids, table["n"].to_numpy(), [s.values.to_numpy(zero_copy_only=False) for s in table["tokens"]], percent)
        return pa.table({"a": ids, "b": found})

    links = tasks.join(sets.select("id", "n", "tokens"), "id").groupBy("root", "x", "y").applyInArrow(verify, "a bigint, b bigint")
    roots = components(links)
    joined = classes.select("digest", "rep").join(roots.withColumnRenamed("id", "rep"), "rep", "left").select(
        "digest", F.coalesce("root", "rep").alias("component_id"))
    return facts.join(joined, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus at 75 % shared five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
