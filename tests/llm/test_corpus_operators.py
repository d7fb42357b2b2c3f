"""Each corpus operator against a plain version of its rule, on small odd tables made up here."""

import os
import zlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.llm import common, decontamination, html_text, jaccard, licenses, mixing, sharding, substrings, token_files, topk, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, mix string, placed string"


def words(rng, n):
    return [rng.choice("abcdefghijklmnop") * rng.randint(1, 40) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, exact and near copies, a shared passage, null, empty, very short and very long ones."""
    rng = random.Random(5)
    base = [words(rng, rng.choice([3, 12, 40, 200])) for _ in range(60)]
    passage = words(rng, 30)
    out = [" ".join(b) for b in base]
    out += [out[10]] * 15 + [" ".join(base[7] + ["end"])] * 2
    out += [" ".join(base[i][:5] + passage + base[i][5:]) for i in range(20, 40)]
    for i in range(30):
        near = list(max(base, key=len))
        near[rng.randrange(len(near))] = f"x{i}"
        out.append(" ".join(near))
    return out + [None, None, "", " \t\n", "one", "One", " ".join(words(rng, 20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}", "m", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def grams(text, n):
    w = (text or "").split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [grams(t and t.lower(), 5) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeats_equal_brute_force(docs, texts):
    first = {}
    for i, t in enumerate(texts):
        for g in grams(t, 13):
            first.setdefault(g, i)
    got = {r.doc_id: r for r in substrings.drop_repeats(docs).collect()}
    for i, t in enumerate(texts):
        w = (t or "").split()
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_leaks_are_found_inside_long_texts(spark, docs, texts):
    inside = " ".join(texts[-1].split()[9000:9030])
    items = spark.createDataFrame([(1, inside.upper()), (2, inside), (3, None), (4, ""), (5, " ".join("zq" + str(i) for i in range(20)))],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(len(texts) - 1, 1), (len(texts) - 1, 2)}


def test_short_items_are_found_inside_longer_texts(spark):
    docs = spark.createDataFrame([(1, "they say the blue whale sings at night"), (2, "Blue whale"), (3, "a whale is blue"), (4, "whale"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Blue whale!"), (2, "whale"), (3, "the blue whale sings")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 2), (4, 2)]


def test_mix_stays_within_one_block_of_the_weights(spark, docs, texts):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.0), ("d", 0.5)], "source string, weight double")
    plan = sorted(mixing.period_schedule(weights, 97).collect(), key=lambda r: r.place)
    done = Counter()
    for slot, r in enumerate(plan):
        assert r.place == slot
        done[r.source] += 1
        assert all(abs(done[x.source] - (slot + 1) * x.share / x.period) < 1 for x in plan)
    mixed = mixing.mix_sources(docs, block_rows=4).select("doc_id", "mix.*").collect()
    assert {r.doc_id for r in mixed} == set(range(len(texts)))
    assert len({r.position for r in mixed}) == len(mixed)


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.reshard(docs, 4).select("doc_id", "text", "placed.*").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.text == texts[r.doc_id] for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.cheapest_flow([5, 4], [3, 6], [[0, 1], [1, 0]]) == {(0, 0): 3, (0, 1): 2, (1, 1): 4}


def test_token_files_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.TextEncoder(path)
    for text in ["a  b", " x", "x ", "a \n b", "don't. I'll, x", "a.. b", ", a", "é è. ü", "<|endoftext|>. a", "q  r", "\x1c a", *filter(None, texts)]:
        assert encoder.encode(text) == encoder.whole(text)
    odd = ["a b, c. d\n", "", "é", "a b", "x\u00a0 y", "½. a", "\t a"] * 3
    assert encoder.encode_all(odd) == [encoder.whole(t) for t in odd]
    rows = sorted(token_files.read_token_files(token_files.write_token_files(docs, path)).collect(), key=lambda r: r.doc_id)
    at = 0
    for r, text in zip(rows, texts, strict=True):
        ids = np.append(np.frombuffer(encoder.whole(text or ""), encoder.dtype), 0)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
        at += r.n_tokens
    values = np.sort(np.random.default_rng(1).integers(0, 10**6, 1500))
    packed = token_files.EliasFano.of(values)
    assert (packed.values() == values).all() and [packed.select(i) for i in range(0, 1500, 97)] == values[::97].tolist()


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (3000, 8)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(9000, None), (9020, [float("nan")] * 8)]
    got = topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * vectors)
    for q in range(0, 3000, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == [(i, scores[i]) for i in best]


def test_search_rows_are_never_broadcast(spark, monkeypatch):
    """Blocks and their queries outgrow any estimate, so the driver must not collect them; several blocks and parts give exact results."""
    plans = []

    def stored(df, name):
        if name == "scores":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return common.stored(df, name)

    monkeypatch.setattr(topk, "stored", stored)
    for name, value in [("BLOCK_ROWS", 200), ("QUERY_ROWS", 10), ("PART_GROUPS", 2)]:
        monkeypatch.setattr(topk, name, value)
    vectors = np.floor(64 * np.random.default_rng(4).normal(0, 0.3, (1500, 8)))
    rows = spark.createDataFrame([(i, [x / 64 for x in v]) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.nearest(rows, F.col("vec_id") % 20 == 0, k=7).collect()}
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:7]
        assert [got[q, n + 1] for n in range(7)] == [(i, scores[i]) for i in best]
    assert len(plans) == 2 and all("FlatMapCoGroups" in p and "BroadcastHashJoin [block" not in p for p in plans)


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div>Site name</div><article><h1>A &amp; B</h1><p>one\n two<p>three<br></article>"
            "<div class='comments'>first!</div><div>{}</div><footer>f</footer></body>")
    rows = [(1, "https://h.example/a/1", page.format("own line")), (2, "https://h.example/a/2", page.format("other")), (3, None, None), (4, "x", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[3] == got[4] == ""
    assert "A & B\none two\nthree" in got[1] and "first!" not in got[1] and "menu" not in got[1]
    assert html_text.shared_lines(list("axbyc"), list("abcz")) == {0, 2, 4}


def test_license_notices(spark):
    rows = [(1, "x\nReleased under the MIT License."), (2, "We need permission to land."), (3, None), (4, "")]
    got = [(r.doc_id, r.line, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert got == [(1, 1, "MIT")]


def test_copies_of_a_page_keep_their_text(spark):
    """Pages without semantic tags; every second one has a print view, and the hosts lie in several partitions."""
    page = "<div>Site {}</div><div>Top stories</div><p>{}</p><div>All about us</div>"
    texts = {(h, n): f"story {n} of host {h} " + "abc"[n] * 200 for h in range(6) for n in range(3)}
    rows = [(100 * h + 10 * n + copy, f"https://h{h}.example/{n}{'/print' * copy}", page.format(h, text))
            for (h, n), text in texts.items() for copy in range(1 + (n != 1))]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)).collect()
    assert {r.page_id: r.text for r in got} == {i: texts[i // 100, i // 10 % 10] for i, _, _ in rows}


def test_articles_keep_sections_named_like_furniture():
    page = ("<article><h1 class='entry-header'>Title</h1><section id='binary-search'>halves</section><section id='related-work'>others</section>"
            "<div class='cookie-notice'>we use cookies</div><p class='noticeable'>mind this</p><pre><span class='token comment'># why</span></pre><div class='ad'>buy</div>"
            "<ul class='comments list'><li>first!</li></ul><div role='navigation'>next</div></article>")
    assert [line for line, _ in html_text.page_lines(page)] == ["Title", "halves", "others", "mind this", "# why"]
    assert [line for line, _ in html_text.page_lines("<section id='binary-search'>halves</section><div id='search-box'>go</div>")] == ["halves"]


@pytest.mark.parametrize("page, lines", [
    ("<ul><li class='ad'>x<li>keep<ul><li>inner</ul>tail</ul>", ["keep", "inner", "tail"]),
    ("<table><tr><td class='share'>x<td>a<tr><th>b<td><table><tr><td class='ad'>y</table>c</table>", ["a", "b", "c"]),
    ("<dl><dt class='promo'>x<dd>a<dt>b</dl>", ["a", "b"]),
    ("<p class='ad'>x<div>a</div><p>b<p class='ad'>y<h2>c</h2>", ["a", "b", "c"]),
    ("<html><head><title>t</title><meta charset=utf-8><p>a", ["a"]),
    ("<head><style>s</style><body>a", ["a"]),
])
def test_end_tags_may_be_left_out(page, lines):
    assert [line for line, _ in html_text.page_lines(page)] == lines


def test_every_license_is_found_by_its_short_and_long_notice(spark):
    notices = [(name, n.strip()) for name, text in licenses.TEMPLATES.items() for n in re.split(r"(?<=[a-z0]\.) (?=Perm|This|Redis|Released|To the|CC0)", text)]
    notices += [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    rows = [(i, notice) for i, (_, notice) in enumerate(notices)]
    got = {r.doc_id: r.license for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(got.get(i), notice) for i, notice in rows] == notices


def test_licenses_inside_long_lines(spark):
    """The prose around the notices is made up for this test."""
    prose = "The survey of rivers took three summers and nobody in the village could say where the old bridge had been"
    mit = " ".join(licenses.full_texts()["MIT"].split())
    rows = [(1, mit[mit.index("Permission"):mit.index("conditions:") + 11]), (2, mit), (3, f"{prose}. Released under the MIT License. {prose}."),
            (4, f"{prose} {prose}, under the MIT License or under the Apache License, Version 2.0, {prose}"),
            (5, f"{prose} under the license of the state, with permission to use the water and to redistribute it. {prose}")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, "Apache-2.0"), (4, "MIT")]


def test_long_rows_are_read_in_small_parts_by_one_task_a_file(spark):
    rows = spark.range(3000).repartition(3, "id").withColumn("data", F.expr("unhex(array_join(transform(sequence(1, 400), i -> sha2(concat(id, ' ', i), 256)), ''))"))
    back = common.stored(rows, "long-rows", long_rows=True)
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in back.inputFiles()]
    assert max(f.metadata.num_row_groups for f in files) > 1
    assert max(f.metadata.row_group(i).total_byte_size for f in files for i in range(f.metadata.num_row_groups)) < 2 * common.LONG_ROWS_BYTES
    assert sorted(back.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) == sorted(f.metadata.num_rows for f in files)


def test_toxicity_on_held_out_rows(spark):
    """The abusive word is made up for this test."""
    rng = random.Random(3)
    rows = [(i, " ".join([*words(rng, 30), *(["grobnik"] if i % 4 == 0 else [])]), "en", int(i % 4 == 0)) for i in range(600)]
    data = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, lang string, toxic int").checkpoint()
    model, limits = toxicity.fit_classifier(data.drop("toxic"), data.select("doc_id", "toxic"), ~toxicity.held_out())
    got = toxicity.score_toxicity(data.withColumnRenamed("toxic", "label"), model, limits).where(toxicity.held_out()).collect()
    assert np.mean([(r.toxicity >= 0.3) == bool(r.label) for r in got if r.label is not None]) > 0.95


def test_toxicity_follows_the_true_share_when_the_sample_is_capped(spark, monkeypatch):
    """The doubtful word is made up for this test: a quarter of the documents with it are toxic."""
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 200)
    rng = random.Random(4)
    rows = [(i, " ".join([*words(rng, 10), *(["grobnik"] if i % 10 < 4 else [])]), "en", int(i % 10 == 0)) for i in range(4000)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").checkpoint()
    model, _ = toxicity.fit_classifier(data.drop("toxic"), data.select("doc_id", "toxic"), ~toxicity.held_out())
    got = toxicity.score_toxicity(data.drop("toxic"), model, {}).where(toxicity.held_out()).collect()
    assert abs(np.mean([r.toxicity for r in got]) - 0.1) < 0.06
    # Of 100 clean documents for each one drawn, the cut below the second toxic one takes in too many.
    scores, labels = np.array([0.9, 0.8, 0.7, 0.1]), np.array([1, 0, 1, 0])
    assert toxicity.best_threshold(scores, labels, np.ones(4)) == pytest.approx(0.4)
    assert toxicity.best_threshold(scores, labels, np.array([1, 100, 1, 100])) == pytest.approx(0.85)


def test_squares_are_summed_without_sending_them(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK", 4)
    vectors = np.random.default_rng(1).normal(0, 1, (3, 2, 10)).astype(np.float32)
    vectors[:, :, 4:8] = 0  # a piece that no one sends
    parts = [piece for pair in vectors for which, v in enumerate(pair) for piece in toxicity.pieces(v, which)]
    assert len(parts) == 3 * 2 * 2
    got = toxicity.summed(spark.sparkContext.parallelize(parts, 3), 10, 2, squares=True)
    want = np.vstack([vectors.astype(float).sum(0), (vectors[:, 0] ** 2).astype(float).sum(0)])
    assert got.shape == (3, 10) and np.allclose(got, want, rtol=1e-12, atol=1e-12)
    assert not toxicity.summed(spark.sparkContext.emptyRDD(), 10, 2, squares=True).any()


def test_toxicity_sends_two_vectors_a_sample(spark, monkeypatch):
    sent, summed = [], toxicity.summed

    def counted(parts, size, vectors=1, **kind):
        sent.append(1 + max(parts.keys().collect()) // -(-size // toxicity.CHUNK))
        return summed(parts, size, vectors, **kind)

    monkeypatch.setattr(toxicity, "summed", counted)
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    texts = spark.createDataFrame([(0, i % 2, "good words" if i % 2 else "other words") for i in range(40)], "sample int, label int, text string")
    toxicity.train(texts, 0.5)
    assert sent == [1, 2]  # word counts, then what the samples learned


def test_toxicity_learns_from_all_labelled_documents(spark, monkeypatch):
    """The abusive words are made up for this test: each is in 30 of 2,400 documents."""
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 100)
    rng = random.Random(6)
    bad = ["".join(rng.choices("qrstuvwxyz", k=8)) for _ in range(20)]
    rows = [(i, " ".join([*words(rng, 10), *([bad[i // 4 % 20]] if i % 4 == 0 else [])]), "en", int(i % 4 == 0)) for i in range(2400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").checkpoint()
    model, _ = toxicity.fit_classifier(data.drop("toxic"), data.select("doc_id", "toxic"), ~toxicity.held_out())
    assert all(model.rows[toxicity.word_buckets(word)[0]].all() for word in bad)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not jaccard.near_duplicates(none).collect() and not substrings.drop_repeats(none).collect()
    assert not mixing.mix_sources(none).collect() and not sharding.reshard(none, 4).collect()
