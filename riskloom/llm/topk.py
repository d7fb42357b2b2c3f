"""Exact top-k inner products by block-at-a-time pruning.

Vectors are quantised to whole numbers and stored in blocks: a forward index
(the block's matrix) and, for each term (component), the block's largest and
smallest value.  A query's score in a block can't exceed the sum of its
weighted maxima.  Each query first scores its most promising blocks, which
gives a lower bound for its k-th best score; then only blocks whose bound still
reaches it are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import read_table, stored

#: Blocks, at most: their term maxima are sent to every executor.
BLOCKS = 4096
#: Vectors in a block, at least.
BLOCK_ROWS = 4096
#: Queries scored together.
QUERY_ROWS = 512
#: Groups of queries that meet a block in one task, at most.
PART_GROUPS = 64
#: Blocks that each query scores before its bound is known.
FIRST_BLOCKS = 2


def quantised(embedding: str, scale: int) -> F.Column:
    """Components as whole numbers, floor(scale * x); null if any is unusable."""
    return F.expr(f"""case when size({embedding}) > 0 and forall({embedding}, x -> x is not null and abs(cast(x as double)) < 1e300)
        then transform({embedding}, x -> cast(floor({scale} * cast(x as double)) as int)) end""")


def _packed(rows: DataFrame, group: str) -> DataFrame:
    """One row per group: its ids, its matrix and the matrix's column maxima and minima, as little-endian bytes."""

    def pack(table: pa.Table) -> pa.Table:
        matrix = table["vector"].combine_chunks().flatten().to_numpy().astype("<i4").reshape(len(table), -1)
        parts = [table["id"].to_numpy().astype("<i8"), matrix, matrix.max(0), matrix.min(0)]
        return pa.table([table[group][:1], *[pa.array([part.tobytes()], pa.binary()) for part in parts]], [group, "ids", "matrix", "high", "low"])

    return rows.groupBy(group).applyInArrow(pack, f"{group} bigint, ids binary, matrix binary, high binary, low binary")


def _scored(pairs: DataFrame, index: DataFrame, parts: int, k: int) -> DataFrame:
    """Best ``k`` candidates of each query in each block that it needs, where they reach the query's bound.

    Blocks and queries meet in a cogroup: a block goes once to all its queries of a part, and neither side is
    ever collected for a broadcast.
    """

    def score(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        for at in range(len(wanted) if len(blocks) else 0):
            queries, ids = np.frombuffer(wanted["query_ids"][at].as_buffer(), "<i8"), np.frombuffer(blocks["ids"][0].as_buffer(), "<i8")
            q = np.frombuffer(wanted["query_matrix"][at].as_buffer(), "<i4").reshape(len(queries), -1)
            v = np.frombuffer(blocks["matrix"][0].as_buffer(), "<i4").reshape(len(ids), -1)
            # Sums of whole numbers below 2**24 are exact in single precision, larger ones in double.
            largest = float(np.abs(q.astype(np.int64)).max()) * float(np.abs(v.astype(np.int64)).max()) * q.shape[1]
            kind = np.float32 if largest < 2 ** 24 else np.float64
            scores = q.astype(kind) @ v.T.astype(kind)
            own = np.flatnonzero(np.isin(ids, queries))
            scores[:, own] = np.where(queries[:, None] == ids[own], -np.inf, scores[:, own])
            bound = np.frombuffer(wanted["bounds"][at].as_buffer(), "<f8").astype(kind)
            reach = scores >= bound[:, None]
            many = np.flatnonzero(np.count_nonzero(reach, axis=1) > k)
            if len(many):
                kth = np.partition(scores[many], len(ids) - k, axis=1)[:, len(ids) - k]
                reach[many] = scores[many] >= np.maximum(bound[many], kth)[:, None]
            a, b = np.divmod(np.flatnonzero(reach), len(ids))
            a, b = a[scores[a, b] > -np.inf], b[scores[a, b] > -np.inf]
            order = np.lexsort((ids[b], -scores[a, b], a))
            a, b = a[order], b[order]
            keep = np.arange(len(a)) - np.searchsorted(a, a) < k
            a, b = a[keep], b[keep]
            found.append((queries[a], ids[b], scores[a, b].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "id", "score"])

    copies = index.select("block", "ids", "matrix", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"))
    return pairs.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInArrow(score, "query_id bigint, id bigint, score bigint")


def _plan(queries: DataFrame, summary, parts: int, first: bool) -> DataFrame:
    """For each query group and block one row with those of its queries that need the block."""
    blocks, high, low = summary.value

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], "<i8")
                matrix = np.frombuffer(row["query_matrix"], "<i4").reshape(len(ids), -1)
                known = {r["query_id"]: r["score"] for r in row["known"] or []}
                bounds = np.array([known.get(i, -np.inf) for i in ids.tolist()], "<f8")
                q = matrix.astype(np.float64)
                best = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
                ahead = np.zeros(best.shape, bool)
                np.put_along_axis(ahead, np.argsort(-best, axis=1, kind="stable")[:, :FIRST_BLOCKS], True, axis=1)
                need = ahead if first else ~ahead & (best >= bounds[:, None])
                for j in np.flatnonzero(need.any(0)):
                    own = need[:, j]
                    yield pa.RecordBatch.from_pylist([{"block": int(blocks[j]), "part": row["query_group"] % parts, "query_ids": ids[own].tobytes(),
                                                       "query_matrix": matrix[own].tobytes(), "bounds": bounds[own].tobytes()}])

    return queries.mapInArrow(choose, "block bigint, part bigint, query_ids binary, query_matrix binary, bounds binary")


def nearest(vectors: DataFrame, queries: F.Column, k: int = 20, scale: int = 64, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every query row with all other rows.

    Returns query_id, rank (from 1), ``key`` and score; ties go to the smaller
    key.  Rows with a null vector, or with null or non-finite components, take
    no part.  Vectors must have one length.  Fewer candidates than ``k`` are all
    returned.
    """
    spark = vectors.sparkSession
    # Neighbours in a coarse sign pattern share a block, which tightens its maxima.
    sign = F.expr("aggregate(slice(vector, 1, 16), 0, (a, x) -> a * 2 + if(x >= 0, 1, 0))")
    whole = stored(vectors.select(F.col(key).alias("id"), queries.alias("asks"), quantised(embedding, scale).alias("vector"))
                   .where("vector is not null and id is not null").withColumn("sign", sign), "vectors")
    count = whole.count()
    n_blocks = max(1, min(BLOCKS, count // BLOCK_ROWS))
    edges = []
    if n_blocks > 1:
        edges = sorted(set(whole.agg(F.percentile_approx("sign", [i / n_blocks for i in range(1, n_blocks)], 10 * BLOCKS)).first()[0]))
    # A frequent pattern leaves fewer edges than blocks; the blocks between two edges are then split by a hash.
    split = -(-n_blocks // (len(edges) + 1))

    @F.pandas_udf("bigint")
    def edges_below(signs: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, signs))

    block = edges_below("sign") * split + F.pmod(F.xxhash64("id"), F.lit(split))
    index = stored(_packed(whole.select(block.alias("block"), "id", "vector"), "block"), "vector-blocks")
    tops = index.select("block", "high", "low").collect()
    if not tops:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")
    summary = spark.sparkContext.broadcast((np.array([r["block"] for r in tops]),
                                            *[np.stack([np.frombuffer(r[side], "<i4") for r in tops]).astype(np.float64) for side in ("high", "low")]))
    groups = max(1, whole.where("asks").count() // QUERY_ROWS)
    parts = -(-groups // PART_GROUPS)

    def group(query: str) -> F.Column:
        return F.pmod(F.xxhash64(query), F.lit(groups))

    asked = stored(_packed(whole.where("asks").select(group("id").alias("query_group"), "id", "vector"), "query_group")
                   .select("query_group", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")), "queries")

    def search(bounded: DataFrame, first: bool) -> DataFrame:
        return stored(_scored(_plan(bounded, summary, parts, first), index, parts, k), "scores")

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    known = "array<struct<query_id: bigint, score: bigint>>"
    early = search(asked.withColumn("known", F.lit(None).cast(known)), True)
    kth = (early.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
           .groupBy(group("query_id").alias("query_group")).agg(F.collect_list(F.struct("query_id", "score")).alias("known")))
    late = search(asked.join(kth, "query_group", "left"), False)
    return (early.unionByName(late).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
