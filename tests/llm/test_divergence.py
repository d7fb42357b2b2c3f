"""Source divergence against a plain version of its rule."""

import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import divergence

UNIT = 10 ** 9


def plain(rows, least_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang in docs.keys() | {k for k, _ in counts}:
        terms = sorted((t for t, n in docs[lang].items() if n >= least_docs), key=lambda t: t.encode())
        sources = sorted((s for k, s in counts if k == lang), key=lambda s: s.encode())

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + UNIT * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in terms), o.encode(), o) for o in sources if o != s]
            favoured = [(-f(p[s][t], q[t]), t.encode(), t) for t in terms if counts[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", item, -v, i) for i, (v, _, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", item, -v, i) for i, (v, _, item) in enumerate(sorted(favoured)[:top], 1)}
    return out


ROWS = [
    ("en", "a", "The cat, the CAT and the dog."), ("en", "a", "the\tdog_barks élan Élan"), ("en", "b", "A cat sat; a dog ran"),
    ("en", "b", None), ("en", None, "dog dog dog"), ("en", "empty", " 123 -- "), ("en", "c", "cat " * 5000 + "the"),
    (None, "a", "cat cat"), ("", "b", "cat dog"), ("de", "a", "nur einmal"), ("de", "b", None), ("fr", "only", "seul seul"),
    ("en", "a", "The cat, the CAT and the dog."), ("zh", "x", "猫 猫，狗"), ("zh", "y", "猫 狗 猫"),
]


@pytest.mark.parametrize("least_docs", [1, 2])
@pytest.mark.parametrize("held", [5, 1 << 20])
def test_equals_the_plain_rule(spark, monkeypatch, least_docs, held):
    monkeypatch.setattr(divergence, "STRIPE_BYTES", held)
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(ROWS)], "doc_id int, lang string, source string, text string, value int").repartition(3)
    found = divergence.source_divergence(docs, least_docs=least_docs, top_terms=3).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(ROWS, least_docs, 3)


def test_many_sources_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "GROUP_CELLS", 20)
    rows = [("en", f"s{i % 9}", f"w{chr(97 + i % 7)} w{chr(97 + i % 5)} all") for i in range(60)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "lang string, source string, text string")).collect()
    assert {tuple(r) for r in found} == plain(rows, 10, 10)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(empty).count() == 0


def test_shares_stay_exact_for_large_counts():
    import numpy as np
    counts, weights = np.array([[7 * 10 ** 14, 3]]), np.array([9 * 10 ** 14 + 1, 10 ** 15 + 7])
    assert divergence._shares(counts, weights).tolist() == [[1 + UNIT * (c + 2) // w for c, w in zip([7 * 10 ** 14, 3], weights.tolist())]]
