"""Every stage of the corpus pipeline on a small corpus with odd rows and clashing column names, made up here."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxic string, mix string, shard string, placed string, row string"
ITEM = "which river carries the most water to the sea in spring"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0-399 are clean but for every fourth, which has an abusive word; the last ones are odd."""
    rng = random.Random(8)
    texts = [sentence(rng, 30) + (" grobnik" if i % 4 == 0 else " the") for i in range(400)]
    texts += [texts[1], texts[1] + " end", f"{texts[2]} {ITEM} {sentence(rng, 30)}", None, "", sentence(rng, 20_000)]
    rows = [(i, t, None if i % 50 == 1 else "en", None if i % 40 == 1 else f"s{i % 3}", len(t or ""), "t", "m", "s", "p", "r") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "the"), (3, None), (4, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_should_and_keep_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    given = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in given if i >= 400 or i % 4}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), "test-stage")
        kept[name] = Counter(r.doc_id for r in docs.collect())
        if name != "sharding":
            assert docs.columns == list(given[0].asDict())
            assert all(r == given[r.doc_id] for r in docs.collect())
    seen = set(kept["toxicity"])
    assert len(seen ^ clean) <= 4
    assert set(kept["near duplicates"]) == seen - {400, 401}
    assert set(kept["benchmark decontamination"]) == seen - {400, 401, 402}
    assert set(kept["mixing to target weights"]) == seen - {400, 401, 402}
    assert kept["sharding"] == kept["mixing to target weights"]
    slots = docs.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.slots == r.last + 1 for r in slots)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_stages_take_an_empty_corpus(spark, corpus, name, stage):
    none = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    assert stage(spark, none, corpus).count() == 0
