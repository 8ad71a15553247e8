from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from caudal.llm import hard_negatives as H
from caudal.llm.hard_negatives import length_buckets, mine_hard_negatives


def by_brute_force(rows, positives, negatives, low=50, high=95):
    good = [(i, np.floor(256 * np.array(v, dtype=float)), y) for i, v, y in rows if None not in (i, v, y) and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for i, q, label in good:
        if i % 5:
            continue
        scored = sorted((-int(q[: len(v)] @ v[: len(q)]), j, y) for j, v, y in good if j != i)
        for score, j in [(-s, j) for s, j, y in scored if y == label][:positives]:
            fit = [(n, -s) for s, n, y in scored if y != label and low * score <= -100 * s <= high * score][:negatives]
            result += [(i, j, rank, n, score, s) for rank, (n, s) in enumerate(fit, 1)]
    return sorted(result)


def test_matches_brute_force(spark, monkeypatch):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + dice.normal(size=12) * 0.3 * (i % 4)).round(2).tolist(), int(dice.integers(0, 4))) for i in range(300)]
    rows += [(300 + i, rows[i % 7][1], i % 3) for i in range(60)]  # ties
    rows += [(400, None, 1), (405, [1.0, None] * 6, 1), (410, [float("nan")] * 12, 1), (415, [float("inf")] * 12, 2), (None, [1.0] * 12, 1)]
    rows += [(420, [1.0, 2.0], 1), (425, [], 0), (430, [1.0] * 12, None), (435, [0.0] * 12, 9), (440, [5.0] * 12, 8)]
    monkeypatch.setattr(H, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 30)
    monkeypatch.setattr(H, "BUCKET", 16)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    for positives, negatives in ((5, 3), (400, 2)):
        found = mine_hard_negatives(vectors.union(vectors.limit(20)), F.col("vec_id") % 5 == 0, positives, negatives).collect()
        assert sorted(tuple(r) for r in found) == by_brute_force(rows, positives, negatives)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_focus_coordinates_drop_far_vectors_and_no_near_one():
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(20, 32)) * 50
    matrix = np.floor(centres[np.arange(2_000) % 20] + dice.normal(size=(2_000, 32)) * 5)
    scored = whole = 0
    for bucket in length_buckets(np.arange(2_000), matrix, np.zeros(2_000, int)):
        for anchor in matrix[:20]:
            wanted = np.sort(matrix @ anchor)[-50]
            rows = bucket.feasible(anchor, wanted)
            assert set(np.flatnonzero(bucket.matrix @ anchor >= wanted)) <= set(rows)
            scored, whole = scored + len(rows), whole + len(bucket.ids)
    assert scored < whole / 2
