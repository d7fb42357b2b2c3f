"""Hard negatives for contrastive training: rows of another label that are almost as close as a positive.

Every search asks for the best rows of a window of scores: an anchor's positives
are its best rows of the same label, and each positive then opens a window just
below its own score for rows of other labels.

Windows are filled by threshold joins.  Both sides are cut into blocks, and a
block of rows is indexed only as far as a threshold needs: components whose
joint norm can't lift any pair to the threshold stay out of the inverted lists.
Scores add up list by list, and a pair is dropped as soon as the norms of what is
left can't bring it to its threshold.  The first thresholds come from a sample of
the rows.  Windows that stay short are searched again with a lower threshold, at
last with the window's own lower end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored

#: Rows whose scores give the first thresholds.
SAMPLE_ROWS = 2048
#: Rows and anchors that one task compares, about.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 4096
#: Anchors and components taken at once within a block.
TILE_ANCHORS = 256
LIST_STEP = 8

#: Ends of an open window, and the limits of scores that are returned.
LOWEST, HIGHEST = 1 - (1 << 63), (1 << 63) - 1


def scaled_vector(embedding: str, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x), held as doubles; null if there are none or any is null or not finite at that scale."""
    return F.expr(f"""case when size({embedding}) > 0 and forall({embedding}, x -> x is not null and abs({scale} * cast(x as double)) < double('infinity'))
        then transform(transform({embedding}, x -> {scale} * cast(x as double)), x -> if(abs(x) < 9e15, cast(floor(x) as double), x)) end""")


def _rest_norms(matrix: np.ndarray) -> np.ndarray:
    """For each row and component, the norm of the components from there on; the last column is 0."""
    sums = np.cumsum(matrix[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.pad(np.sqrt(sums), ((0, 0), (0, 1)))


def threshold_join(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of every pair whose inner product reaches the anchor's ``least``.

    Both matrices hold whole numbers.  Products too large for doubles to add up
    exactly are computed with Python's integers.
    """
    order = np.argsort(-(rows ** 2).sum(0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    ours, theirs = _rest_norms(anchors), _rest_norms(rows)
    if ours.max(initial=0) * theirs.max(initial=0) >= 1 << 52:
        scores = np.array([[int(v) for v in r] for r in anchors], object) @ np.array([[int(v) for v in r] for r in rows], object).T
        a, b = np.nonzero(scores >= least[:, None])
        return a, b, np.array([min(HIGHEST, max(LOWEST, s)) for s in scores[a, b]], np.int64)
    # Norms are rounded, so pairs are dropped only when they miss their threshold clearly.
    reach = least - 0.5 - 1e-12 * ours.max(initial=0) * theirs.max(initial=0)
    depth = (theirs[:, :-1] * ours[:, :-1].max(0, initial=0) >= reach.min(initial=0)).sum(1)
    live = np.flatnonzero((depth > 0) | (reach.min(initial=0) <= 0))
    sums, found = np.zeros((len(anchors), len(live))), []
    for at in range(0, rows.shape[1], LIST_STEP):
        hope = sums + ours[:, at:at + 1] * theirs[live, at] >= reach[:, None]
        ends = depth[live] <= at
        if ends.any():  # Not in the further lists: what these pairs still gain is looked up in the vectors.
            a, b = np.nonzero(hope & ends)
            found.append((a, live[b], sums[a, b] + np.einsum("ij,ij->i", anchors[a, at:], rows[live[b], at:])))
        on = ~ends & hope.any(0)
        live, sums = live[on], sums[:, on]
        sums += anchors[:, at:at + LIST_STEP] @ rows[live, at:at + LIST_STEP].T
    a, b = np.nonzero(sums >= reach[:, None])
    found.append((a, live[b], sums[a, b]))
    a, b, score = (np.concatenate(x) for x in zip(*found, strict=True))
    keep = score >= least[a]
    return a[keep], b[keep], score[keep].astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def _best_in_block(want: int, same_label: bool):
    """The best ``want`` rows of a block for each window of a group of anchors, at or above the window's threshold."""

    def search(rows: pa.Table, windows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 4]
        if len(rows) and len(windows):
            ids, labels, vectors = np.asarray(rows["id"]), np.asarray(rows["label"]), _matrix(rows["vector"])
            windows = windows.sort_by("anchor")
            _, starts = np.unique(np.asarray(windows["anchor"]), return_index=True)
            for first in np.split(starts, range(TILE_ANCHORS, len(starts), TILE_ANCHORS)):
                ends = np.append(starts, len(windows))[np.searchsorted(starts, first) + 1]
                tile = windows.slice(first[0], ends[-1] - first[0])
                anchor, slot, own, least, hi = (np.asarray(tile[c]) for c in ("anchor", "slot", "label", "least", "hi"))
                first = first - first[0]
                a, b, score = threshold_join(_matrix(tile["vector"].take(pa.array(first))), vectors, np.minimum.reduceat(least, first))
                keep = (ids[b] != anchor[first[a]]) & ((labels[b] == own[first[a]]) == same_label)
                a, b, score = a[keep], b[keep], score[keep]
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                bounds = np.searchsorted(a, np.arange(len(first) + 1))
                of = np.searchsorted(first, np.arange(len(anchor)), "right") - 1
                for w, i in enumerate(of):
                    # An anchor's scores fall, so each of its windows is one run of them.
                    falling = -score[bounds[i]:bounds[i + 1]]
                    top, end = np.searchsorted(falling, -hi[w]), np.searchsorted(falling, -least[w], "right")
                    at = np.arange(top, min(end, top + want)) + bounds[i]
                    out.append((np.full(len(at), anchor[w]), np.full(len(at), slot[w]), ids[b[at]], score[at]))
        return pa.table(dict(zip(("anchor", "slot", "id", "score"), (np.concatenate(c) for c in zip(*out, strict=True)), strict=True)))

    return search


def _fill(rows: DataFrame, n_rows: int, windows: DataFrame, want: int, same_label: bool) -> DataFrame:
    """(anchor, slot, id, score, rank) of the best ``want`` rows in each window (anchor, slot, label, vector, lo, hi)."""
    blocks = -(-n_rows // BLOCK_ROWS) or 1
    groups = -(-windows.select("anchor").distinct().count() // BLOCK_ANCHORS) or 1
    search, found = _best_in_block(want, same_label), "anchor bigint, slot bigint, id bigint, score bigint"
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")

    def join(rows: DataFrame, blocks: int, windows: DataFrame) -> DataFrame:
        """All blocks of rows meet all groups of anchors."""
        def spread(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

        left = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("group", spread(groups))
        right = windows.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups))).withColumn("block", spread(blocks))
        return (left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, found)
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= want))

    sample = stored(rows.orderBy(F.xxhash64("id", F.lit(1))).limit(SAMPLE_ROWS), "sample")
    seen = join(sample, 1, windows.withColumn("least", F.col("lo"))).groupBy("anchor", "slot").agg(
        F.max("score").alias("highest"), F.min(F.when(F.col("rank") == want, F.col("score"))).alias("enough"))
    pending, filled = stored(windows.join(seen, ["anchor", "slot"], "left"), "windows"), []
    for threshold in (F.coalesce("highest", "lo"), F.coalesce("enough", "lo"), F.col("lo")):
        asked = pending.withColumn("least", threshold)
        got = stored(join(rows, blocks, asked), "found")
        full = got.where(F.col("rank") == want).select("anchor", "slot").unionByName(asked.where("least = lo").select("anchor", "slot")).distinct()
        filled.append(got.join(full, ["anchor", "slot"]))
        pending = stored(pending.join(full, ["anchor", "slot"], "left_anti"), "windows")
        if pending.isEmpty():
            break
    out = filled[0]
    for more in filled[1:]:
        out = out.unionByName(more)
    return out


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, nearest_pct: int = 95, farthest_pct: int = 50,
                   scale: int = 256, key: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    A score is the inner product of the vectors as whole numbers, floor(scale * x).
    The window reaches from ``farthest_pct`` to ``nearest_pct`` per cent of the
    positive's score, both included; it is empty under a negative score.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; ties go to the smaller key.

    Rows with a null key, label or vector, or with an empty vector or null or
    non-finite components take no part.  Vectors must have one length and keys be
    unique.  Equal vectors are rows of their own.  Other columns are ignored, and an
    empty table gives an empty result.  Scores beyond 64 bits are held at their limit.
    """
    rows = stored(vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), anchors.alias("is_anchor"),
                                 scaled_vector(embedding, scale).alias("vector")).where("id is not null and label is not null and vector is not null"), "vectors")
    n_rows = rows.count()
    asked = rows.where("is_anchor").select(F.col("id").alias("anchor"), "label", "vector")
    whole = asked.withColumn("slot", F.lit(0).cast("long")).withColumn("lo", F.lit(LOWEST)).withColumn("hi", F.lit(HIGHEST))
    rows = rows.drop("is_anchor")
    close = stored(_fill(rows, n_rows, whole, positives, True).select("anchor", F.col("rank").cast("long").alias("slot"),
                                                                      F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wide = F.col("positive_score").cast("decimal(38,0)")
    lo, hi = F.ceil(wide * farthest_pct / 100), F.floor(wide * nearest_pct / 100)
    windows = (close.where("positive_score >= 0").join(asked, "anchor")
               .select("anchor", "slot", "label", "vector", lo.cast("long").alias("lo"), hi.cast("long").alias("hi")).where("lo <= hi"))
    return (_fill(rows, n_rows, stored(windows, "windows"), negatives, False).join(close, ["anchor", "slot"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
