"""Good and bad documents by a linear classifier on weighted n-grams.

A text is described by the n-grams it has, not by how often: of its words, and
of their shapes (capitals, digits, signs), which also describe words never seen
before.  A word that repeats the one before it counts as a word of its own kind.
Each n-gram is scaled by the logarithm of how much more often good documents
have it than bad ones (naive Bayes), and a support vector machine is fitted to
the scaled indicators by dual coordinate descent.  Its margins are turned into
probabilities on documents that the fit hasn't seen.

The classifier learns from a bounded sample of labelled documents, all drawn at
one rate, so that it sees the true share of good ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import mixed, read_table, window_hashes

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 8000
#: N-grams of the sample, at most; they take 4 bytes each on the Spark driver.
SAMPLE_NGRAMS = 32_000_000
#: Hashed n-grams that the classifier tells apart.
BUCKETS = 1 << 20
#: Added to the number of documents that have an n-gram.
SMOOTHING = 1.0
#: Cost of a document on the wrong side of the margin.
COST = 1.0
EPOCHS = 10
#: Parts of the sample; the margins of each come from a fit to the others.
FOLDS = 4

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Letters become a or A, digits 0, other signs stay.
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs of ``width`` elements."""
    out = hashes[:max(0, len(hashes) - width + 1)]
    for i in range(1, width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(out) + i])
    return out


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of the distinct n-grams of a text: up to two words and up to three shapes."""
    data = b" ".join((text or "").encode("utf-8", "replace").split())
    words = window_hashes(data.translate(_LOWER), 1)
    words[1:][words[1:] == words[:-1]] = 1
    signs = np.frombuffer(data.translate(_SHAPE), np.uint8)
    # Runs of more than two equal signs are cut to two.
    short = np.ones(len(signs), bool)
    short[2:] = (signs[2:] != signs[1:-1]) | (signs[2:] != signs[:-2])
    shapes = window_hashes(signs[short].tobytes(), 1)
    kinds = [words, _joined(words, 2), shapes, _joined(shapes, 2), _joined(shapes, 3)]
    found = np.concatenate([(mixed(k + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int32) for i, k in enumerate(kinds)])
    found.sort()
    return found[np.diff(found, prepend=-1) > 0]


def _descend(texts: list[np.ndarray], labels: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss machine on scaled indicators of unit length, by dual coordinate descent."""
    weights, push = np.zeros(BUCKETS), np.zeros(len(texts))
    rows = [scales[t] / max(1e-12, float(np.sqrt((scales[t] ** 2).sum()))) for t in texts]
    rng = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            y, x, at = labels[i], rows[i], texts[i]
            new = min(COST, max(0.0, push[i] + 1 - y * float(weights[at] @ x)))
            if new != push[i]:
                weights[at] += (new - push[i]) * y * x
                push[i] = new
    return weights


def _scales(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's share among good documents to that among bad ones."""
    shares = []
    for label in (1, -1):
        counts = np.full(BUCKETS, SMOOTHING)
        for text, own in zip(texts, labels, strict=True):
            if own == label:
                counts[text] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


@dataclass
class NgramClassifier:
    """Scales and weights of the n-grams, and the line that turns margins into log odds."""
    scales: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, text: np.ndarray) -> float:
        x = self.scales[text]
        return float(self.weights[text] @ x) / max(1e-12, float(np.sqrt((x ** 2).sum())))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def _log_odds(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps with a small penalty."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.array([1.0, np.log((good.sum() + 1) / (len(good) - good.sum() + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - good) + 1e-2 * (line - [1, 0]))
        line = line - step
        if np.abs(step).max() < 1e-9:
            break
    return max(0.0, float(line[0])), float(line[1])


def train(texts: list[np.ndarray], good: np.ndarray) -> NgramClassifier:
    """A classifier fitted to the n-grams of texts and their labels (1 good, 0 bad).

    With labels of one kind only, or none, every score is the smoothed share of
    good documents.
    """
    offset = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    if len(set(good.tolist())) < 2:
        return NgramClassifier(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 0.0, offset)
    labels = np.where(good == 1, 1, -1)

    def fit(rows: np.ndarray) -> NgramClassifier:
        own = [texts[i] for i in rows]
        scales = _scales(own, labels[rows])
        return NgramClassifier(scales.astype(np.float32), _descend(own, labels[rows], scales).astype(np.float32), 1.0, 0.0)

    margins = np.zeros(len(texts))
    fold = np.arange(len(texts)) % FOLDS
    for k in range(FOLDS):
        part = fit(np.flatnonzero(fold != k))
        margins[fold == k] = [part.margin(texts[i]) for i in np.flatnonzero(fold == k)]
    model = fit(np.arange(len(texts)))
    model.slope, model.offset = _log_odds(margins, good)
    return model


def fit_classifier(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "quality") -> NgramClassifier:
    """A classifier of the documents that ``labels`` marks 1 (good) or 0 (bad), from its ``usable`` rows.

    Learns from the first ``SAMPLE_ROWS`` of them in the order of a hash of the
    key, and from fewer if these have more than ``SAMPLE_NGRAMS`` n-grams.
    """
    chosen = (labels.where(usable & F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(SAMPLE_ROWS))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [ngrams(t).astype("<i4").tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(packed, pa.binary())], ["id", "label", "ngrams"])

    found = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
             .select(F.col("id").cast("string").alias("id"), "label", "text").mapInArrow(described, "id string, label int, ngrams binary"))
    so_far = F.sum(F.octet_length("ngrams") / 4).over(Window.orderBy(F.xxhash64("id"), "label", "ngrams"))
    sample = found.withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_NGRAMS).select("label", "ngrams").toPandas()
    return train([np.frombuffer(n, "<i4") for n in sample["ngrams"]], sample["label"].to_numpy(np.int64))


def score_quality(docs: DataFrame, model: NgramClassifier, text: str = "text") -> Column:
    """Probability that a document is good, from its whole text; a column for use on ``docs``.

    A null text is scored like an empty one, by the share of good documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts):
        return texts.map(lambda t: shared.value.score(t))

    return quality(F.coalesce(F.col(text), F.lit("")))


def held_out(key: str = "doc_id") -> Column:
    """Documents set aside for measuring: a fifth, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_classifier(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return (docs.select("doc_id", held_out().alias("held_out"), score_quality(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
