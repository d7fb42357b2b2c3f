"""Quality classifier: held-out accuracy, n-grams and odd inputs."""

import zlib

import numpy as np
import pytest

from riskloom.llm import quality

GOOD = "the quick brown fox went over to a lazy dog and they had some tea in the old garden".split()


def texts(n, seed=0):
    """Made-up documents: sentences, or junk of repeated words and signs in every fifth."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        words = rng.choice(GOOD, 40).tolist()
        if i % 5 == 0:
            words = [f"{w}!!" for w in words] if i % 2 else [w for w in words[:8] for _ in range(5)]
        out.append((i, " ".join(words), int(i % 5 > 0)))
    return out


def test_finds_held_out_junk(spark):
    rows = texts(600)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t, _ in rows], "doc_id bigint, text string, quality int, score string").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(10_000, 1), (3, None)], "doc_id bigint, quality int")
    model = quality.fit_classifier(docs, labels, ~quality.held_out())
    found = docs.select("doc_id", quality.held_out().alias("out"), quality.score_quality(docs, model).alias("p")).collect()
    assert len(found) == 600
    assert all(r["out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    assert all((r["p"] >= 0.5) == (r["doc_id"] % 5 > 0) for r in found if r["out"])


def test_scores_are_probabilities_of_held_out_documents(spark, sf_mid):
    found = quality.quality_scores(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert found["score"].between(0, 1).all()
    bad = found["quality"] == 0
    assert bad.sum() >= 5 and (found["predicted"][bad] == 0).mean() >= 0.8 and (found["predicted"][~bad] == 1).mean() >= 0.95


@pytest.mark.parametrize("text", [None, "", " \n ", "word", "x" * 100_000, "a b " * 50_000, "é ü 猫", "\x00"])
def test_odd_texts_have_a_score(text):
    rows = texts(60)
    model = quality.train([quality.ngrams(t) for _, t, _ in rows], np.array([q for *_, q in rows]))
    assert 0 < model.score(text) < 1
    assert len(np.unique(quality.ngrams(text))) == len(quality.ngrams(text))


@pytest.mark.parametrize("marks", [[], [1], [1, 1], [0]])
def test_labels_of_one_kind_give_the_share(spark, marks):
    docs = spark.createDataFrame([(i, "some text") for i in range(3)], "doc_id bigint, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id bigint, quality int")
    model = quality.fit_classifier(docs, labels, quality.F.lit(True))
    want = (sum(marks) + 1) / (len(marks) + 2)
    assert [round(r[0], 6) for r in docs.select(quality.score_quality(docs, model)).collect()] == [round(want, 6)] * 3
