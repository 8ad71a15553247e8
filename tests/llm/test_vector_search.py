import numpy as np
from pyspark.sql import functions as F

from caudal.llm import vector_search
from caudal.llm.vector_search import top_k_by_inner_product


def by_brute_force(rows, k):
    good = [(i, np.floor(64 * np.array(v))) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    result = {}
    for i, q in good:
        if i % 5 == 0:
            scored = sorted((-int(q[: len(v)] @ v[: len(q)]), j) for j, v in good if j != i)[:k]
            result[i] = [(j, -s) for s, j in scored]
    return result


def test_matches_brute_force(spark, monkeypatch):
    dice = np.random.default_rng(5)
    rows = [(i, dice.normal(size=24).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i % 7][1]) for i in range(60)]  # ties
    rows += [(400, None), (405, [1.0, None] * 12), (410, [float("nan")] * 24), (415, [float("inf")] * 24), (None, [1.0] * 24), (420, [1.0, 2.0]), (425, [])]
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    for k in (7, 1000):
        found = {}
        for r in sorted(top_k_by_inner_product(vectors, F.col("vec_id") % 5 == 0, k).collect()):
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
            assert r["rank"] == len(found[r.query_id])
        assert found == by_brute_force(rows, k)
    assert top_k_by_inner_product(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []
