"""Hard negatives against a plain version of their rule."""

import math

import numpy as np
import pytest

from riskloom.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, slot int"


def plain(rows, is_anchor, positives=5, negatives=3):
    usable = [(k, label, [math.floor(256 * x) for x in v]) for k, v, label, *_ in rows
              if k is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for k, label, v in usable:
        if not is_anchor(k):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), o, of) for o, of, w in usable if o != k)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            out |= {(k, positive, i, other, -score, -s) for i, (s, other, _) in enumerate(fit, 1)}
    return out


def rows_of(n, dims, seed, spread=0.8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dims))
    made = []
    for i in range(n):
        label = int(rng.integers(4))
        v = centres[(label + (i % 6 == 0)) % 4] + spread * rng.normal(size=dims)
        made.append((i * 3, (v / np.linalg.norm(v)).tolist(), label, "x", 1))
    return made


def mined(spark, rows):
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), hn.F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("sample", [16, 4096])
def test_equals_the_plain_rule(spark, monkeypatch, sample):
    for name, value in {"SAMPLE_ROWS": sample, "BLOCK_ROWS": 90, "BLOCK_ANCHORS": 20, "TILE_ANCHORS": 7}.items():
        monkeypatch.setattr(hn, name, value)
    rows = rows_of(300, 20, 1)
    vector = rows[5][1]
    rows += [(1000 + i, vector, i % 2, "copy", 0) for i in range(40)]
    rows += [(2000, None, 1, "", 0), (2005, vector, None, "", 0), (2010, [float("nan")] * 20, 1, "", 0), (2015, [None] * 20, 1, "", 0),
             (2020, [float("inf")] * 20, 1, "", 0), (2025, [], 1, "", 0), (2030, [0.0] * 20, 1, "", 0), (2035, [0.0] * 20, 2, "", 0),
             (2040, [-x for x in vector], 9, "", 0), (2045, [-1e-20] * 20, 1, "", 0), (None, vector, 1, "", 0)]
    expected = plain(rows, lambda k: k % 5 == 0)
    assert len(expected) > 200
    assert mined(spark, rows) == expected


def test_large_components_stay_exact(spark):
    rows = [(i, [1e6 * (1 + i % 3) + i / 256, 3e5 + i, -2.0 * i], i % 3, "", 0) for i in range(30)]
    expected = plain(rows, lambda k: k % 5 == 0)
    assert expected and mined(spark, rows) == expected


def test_no_rows_and_lonely_rows(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0, 2.0], 1, "", 0)]) == set()
    assert mined(spark, [(0, [1.0, 2.0], 1, "", 0), (5, [1.0, 2.0], 2, "", 0)]) == set()


def test_join_drops_pairs_before_their_scores_are_complete(monkeypatch):
    """Rows that can't reach the threshold leave the lists early, and no pair that reaches it is lost."""
    rng = np.random.default_rng(3)
    fall = 0.8 ** np.arange(64)
    anchors, rows = (np.floor(256 * rng.normal(size=(n, 64)) * fall) for n in (40, 2000))
    exact = (anchors @ rows.T).astype(np.int64)
    least = np.sort(exact, axis=1)[:, -5]
    read = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            read.append(other.shape[-1])
            return np.asarray(self) @ np.asarray(other)

    a, b, score = hn.threshold_join(anchors.view(Counted), rows, least)
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(exact >= least[:, None])), strict=True))
    assert (score == exact[a, b]).all()
    assert sum(read) < 0.6 * len(read) * len(rows)
