"""Toxic documents by a small convolutional text classifier.

Words and their first letters are hashed into an embedding table, so that
inflected forms share what is learned; filters of several widths slide over
the whole text and each keeps its largest response, from which a logistic unit
makes the score.  All labelled documents are used.  Four fifths are dealt into
samples that train the network side by side; after each epoch Spark merges what
the samples learned.  The other fifth calibrates a threshold for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import BROADCAST_KEYS, read_table, stored, word_and_stem_hashes

#: Labelled documents in each of the samples that are learned from side by side, about.
SAMPLE_ROWS = 16_000
#: Texts whose words a task holds at a time while it learns.
TEXTS_AT_ONCE = 500
BUCKETS = 1 << 18
#: Documents learned from in which a word has to occur to get an embedding.
LEAST_DOCS = 8
#: Lengths in bytes of the word starts that are embedded besides the word.
STEMS = (4, 5, 6, 7)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 6
#: Documents whose score is closer to their label than this teach nothing more.
LEAST_ERROR = 1e-2
#: Numbers that are summed over the samples in one group.
CHUNK = 1 << 13
#: Threshold where a language has too few labelled documents of its own.
THRESHOLD = 0.3

#: Lower-cases ASCII letters and turns other ASCII signs but digits into spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def word_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of every word and its starts, one row per word, from 1 on.

    There are at least as many rows as the widest filter needs, filled up with 0.
    """
    words = b" ".join((text or "").encode("utf-8", "replace").translate(_PLAIN).split())
    found = (word_and_stem_hashes(words, STEMS) % np.uint64(BUCKETS)).astype(np.int32) + 1
    return np.pad(found, ((0, max(0, max(WIDTHS) - len(found))), (0, 0)))


class TextCNN:
    """Embeddings, filters and output weights; ``rows`` maps buckets to embeddings, 0 to none."""

    def __init__(self, rows: np.ndarray, rate: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rows = rows
        self.params = [rng.normal(0, 0.3, (int(rows.max(initial=0)) + 1, DIMENSIONS)).astype(np.float32),
                       *[rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
                       np.zeros((len(WIDTHS), FILTERS), np.float32), rng.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32),
                       np.array([np.log(rate / (1 - rate))], np.float32)]
        self.params[0][0] = 0
        self.steps = [np.full_like(p, 1e-6) for p in self.params]

    def pooled(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter, and where it is."""
        x = np.take(self.params[0], at[:, 0], axis=0)
        for stem in range(1, at.shape[1]):
            x += np.take(self.params[0], at[:, stem], axis=0)
        tops = np.empty((len(WIDTHS), FILTERS), np.float32)
        places = np.empty((len(WIDTHS), FILTERS), np.int64)
        for i, width in enumerate(WIDTHS):
            n = len(x) - width + 1
            out = x[:n] @ self.params[1 + i][0]
            for o in range(1, width):
                out += x[o:o + n] @ self.params[1 + i][o]
            places[i] = out.argmax(0)
            tops[i] = out[places[i], np.arange(FILTERS)]
        return np.maximum(tops + self.params[-3], 0), places

    def score(self, buckets: np.ndarray) -> float:
        tops, _ = self.pooled(self.rows[buckets])
        return float(1 / (1 + np.exp(-np.clip((tops * self.params[-2]).sum() + self.params[-1][0], -30, 30))))

    def learn(self, at: np.ndarray, label: int, rate: float = 0.05) -> None:
        """One gradient step for a text given by its embedding rows, with step sizes that adapt to each parameter."""
        tops, places = self.pooled(at)
        error = 1 / (1 + np.exp(-np.clip((tops * self.params[-2]).sum() + self.params[-1][0], -30, 30))) - label
        if abs(error) < LEAST_ERROR:
            return
        back = error * self.params[-2] * (tops > 0)
        self._step(-2, ..., error * tops, rate)
        self._step(-1, ..., np.array([error], np.float32), rate)
        self._step(-3, ..., back, rate)
        touched, grads = [], []
        for i, width in enumerate(WIDTHS):
            words = at[places[i][:, None] + np.arange(width)]  # filter, offset, word and starts
            weights = self.params[1 + i]
            touched.append(words.ravel())
            grads.append(np.repeat((back[i][:, None, None] * weights.transpose(2, 0, 1)).reshape(-1, DIMENSIONS), at.shape[1], axis=0))
            self._step(1 + i, ..., (self.params[0][words].sum(2) * back[i][:, None, None]).transpose(1, 2, 0), rate)
        rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        total = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(total, inverse, np.concatenate(grads))
        self._step(0, rows[rows > 0], total[rows > 0], rate)

    def copy(self) -> TextCNN:
        other = copy(self)
        other.params, other.steps = [p.copy() for p in self.params], [p.copy() for p in self.steps]
        return other

    @staticmethod
    def flat(arrays: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([a.ravel() for a in arrays])

    def move(self, by: np.ndarray, mass: np.ndarray) -> None:
        """Add ``by`` to the parameters and ``mass`` to their squared gradients; both are flat."""
        ends = np.cumsum([p.size for p in self.params])[:-1]
        for p, q, b, m in zip(self.params, self.steps, np.split(by, ends), np.split(mass, ends), strict=True):
            p += b.reshape(p.shape).astype(np.float32)
            q += m.reshape(q.shape).astype(np.float32)

    def _step(self, which: int, rows, grad: np.ndarray, rate: float) -> None:
        self.steps[which][rows] += grad ** 2
        self.params[which][rows] -= rate * grad / np.sqrt(self.steps[which][rows])


def unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<i4").reshape(-1, 1 + len(STEMS))


def summed(parts: RDD, size: int, vectors: int = 1, squares: bool = False) -> np.ndarray:
    """The sums of ``vectors`` vectors of ``size`` numbers each, one a row, that come in :func:`pieces`.

    With ``squares``, a last row has the sums of the first vector's squares, which
    are taken where its pieces meet.
    """
    each = -(-size // CHUNK)

    def add(group: pa.Table) -> pa.Table:
        found, chunk = [np.frombuffer(v, "<f4") for v in group["vector"].to_pylist()], group["chunk"][0].as_py()
        totals = {chunk: sum(v.astype(np.float64) for v in found)}
        if squares and chunk < each:
            totals[chunk + vectors * each] = sum((v * v).astype(np.float64) for v in found)
        return pa.table({"chunk": pa.array(totals, pa.int32()), "vector": pa.array([t.tobytes() for t in totals.values()], pa.binary())})

    out = np.zeros(((vectors + squares) * each, CHUNK))
    for row in parts.toDF("chunk int, vector binary").groupBy("chunk").applyInArrow(add, "chunk int, vector binary").collect():
        out[row.chunk] = np.frombuffer(row.vector, "<f8")
    return out.reshape(vectors + squares, -1)[:, :size]


def pieces(vector: np.ndarray, which: int = 0) -> Iterator[tuple[int, bytes]]:
    """Vector number ``which`` in the form that :func:`summed` takes, without pieces of zeros."""
    first = which * -(-len(vector) // CHUNK)
    for i in range(0, len(vector), CHUNK):
        piece = vector[i:i + CHUNK]
        if piece.any():
            yield first + i // CHUNK, np.pad(piece.astype("<f4"), (0, CHUNK - len(piece))).tobytes()


def frequent_buckets(texts: DataFrame) -> np.ndarray:
    """Embedding row of each bucket, 0 for those in fewer than ``LEAST_DOCS`` documents."""
    def count(rows: Iterable[Row]) -> Iterator[tuple[int, bytes]]:
        counts = np.zeros(BUCKETS + 1)
        for row in rows:
            counts[np.unique(word_buckets(row.text))] += 1
        yield from pieces(counts)

    often = summed(texts.select("text").rdd.mapPartitions(count), BUCKETS + 1)[0] >= LEAST_DOCS
    often[0] = False
    return np.where(often, np.cumsum(often), 0).astype(np.int32)


def train(texts: DataFrame, rate: float) -> TextCNN:
    """A network fitted to all ``texts`` (sample, label, text), of which a share of ``rate`` is toxic.

    In each epoch every sample starts from the same network.  A parameter then
    moves by the mean of its moves in the samples, weighted by the squared
    gradients behind them, so that samples without a word don't hold it back.  These
    squares are averaged in the same way: a sample's next steps are as long as if it were alone.
    """
    known = frequent_buckets(texts)
    model = TextCNN(known, float(np.clip(rate, 1e-4, 1 - 1e-4)))
    spark, size = texts.sparkSession, sum(p.size for p in model.params)
    lookup = spark.sparkContext.broadcast(known)

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            packed = [lookup.value[word_buckets(t)].astype("<i4").tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["sample"], batch["label"], pa.array(packed, pa.binary())], ["sample", "label", "words"])

    words = stored(texts.select("sample", "label", "text").mapInArrow(looked_up, "sample int, label int, words binary"), "labelled-words", long_rows=True)
    for epoch in range(EPOCHS if 0 < rate < 1 else 0):
        shared = spark.sparkContext.broadcast(model)

        def learn(rows: Iterable[Row], shared=shared, epoch=epoch) -> Iterator[tuple[int, bytes]]:
            for sample, group in groupby(rows, key=lambda row: row.sample):
                start, order = shared.value, np.random.default_rng([epoch, sample])
                own = start.copy()
                while texts := list(islice(group, TEXTS_AT_ONCE)):
                    for i in order.permutation(len(texts)):
                        own.learn(unpacked(texts[i].words), texts[i].label, 0.05 / (1 + epoch))
                moved = own.flat(own.params) - start.flat(start.params)
                # A small gradient may move a parameter without changing its rounded sum of squares.
                mass = np.where(moved, np.maximum(own.flat(own.steps) - start.flat(start.steps), np.float32(1e-9)), np.float32(0))
                yield from pieces(mass)
                yield from pieces(mass * moved, 1)

        # Rows of words are long: an RDD passes them on a few at a time, Arrow in batches of thousands.
        mass, moved, squares = summed(words.select("sample", "label", "words").rdd.mapPartitions(learn), size, 2, squares=True)
        shared.destroy()  # else every epoch's network stays on the disks
        model = model.copy()
        model.move(moved / np.maximum(mass, 1e-30), squares / np.maximum(mass, 1e-30))
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Middle of the cut with the best F1 over the documents that the scored ones stand for."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + (labels * weights).sum())
    f1[:-1][np.diff(scores[order]) == 0] = -1  # equal scores stay on one side
    i = int(f1.argmax())
    return float((scores[order[i]] + (scores[order[i + 1]] if i + 1 < len(scores) else 0)) / 2)


def fit_classifier(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                   lang: str = "lang", label: str = "toxic") -> tuple[TextCNN, dict[str, float]]:
    """The trained network and the threshold of each language.

    Uses all documents that the ``usable`` rows of ``labels`` mark 0 or 1.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    count = known.count()
    samples = -(-count * 4 // (5 * SAMPLE_ROWS)) or 1
    others = -(-samples // 4)  # parts of the documents that set the thresholds, numbered from -1 down

    dealt = F.xxhash64("id")
    texts = stored(
        docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.col(text).alias("text"))
        .join(F.broadcast(known) if count <= BROADCAST_KEYS else known, "id").select("id", "lang", "label", "text")
        .withColumn("sample", F.when(F.pmod(dealt, F.lit(5)) > 0, F.pmod(F.shiftright(dealt, 8), F.lit(samples)))
                    .otherwise(-1 - F.pmod(F.shiftright(dealt, 8), F.lit(others))).cast("int"))
        .repartition(samples + others, "sample").sortWithinPartitions("sample", dealt), "labelled-texts", long_rows=True)
    learned = texts.where("sample >= 0")
    model = train(learned, learned.agg(F.avg("label")).first()[0] or 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column):
        return column.map(lambda t: round(shared.value.score(word_buckets(t)), 4))

    found = (texts.where("sample < 0").select("lang", "label", score(F.coalesce("text", F.lit(""))).alias("score"))
             .groupBy("lang", "label", "score").agg(F.count("*").alias("weight")).toPandas())
    thresholds = {}
    for name, rows in found.groupby("lang"):
        if min(rows["weight"][rows["label"] == k].sum() for k in (0, 1)) >= 20:
            thresholds[name] = best_threshold(*(rows[c].to_numpy() for c in ("score", "label", "weight")))
    return model, thresholds


def score_toxicity(docs: DataFrame, model: TextCNN, thresholds: dict[str, float], text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, from the whole text) and ``toxic``, which applies the language's threshold.

    Null and empty texts are scored like a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts):
        return texts.map(lambda t: shared.value.score(word_buckets(t)))

    limits = F.lit(THRESHOLD)
    for name, value in thresholds.items():
        limits = F.when(F.col(lang) == name, F.lit(value)).otherwise(limits)
    return docs.withColumn("toxicity", toxicity(F.coalesce(F.col(text), F.lit("")))).withColumn(
        "toxic", F.col("toxicity") >= F.coalesce(limits, F.lit(THRESHOLD)))


def held_out(key: str = "doc_id") -> Column:
    """Documents set aside for measuring: a quarter, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    model, thresholds = fit_classifier(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return score_toxicity(docs, model, thresholds).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic")
