"""Distributed rank, connected components and line deduplication against brute force."""

from __future__ import annotations

import math
import random

from caudal.operators.graph import connected_components
from caudal.operators.ranking import quantile_cuts, quantile_group, value_ranks, with_rank_share
from caudal.plans.delivery import first_arrival


def test_ranks_and_quantiles_match_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([1.5, 2.0, 2.0, 7.25]) if i % 5 == 0 else rng.uniform(-50, 50) for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    ranks, total = value_ranks(df, "v", range_values=30)
    assert total == len(values)
    assert {r.v: r.ate for r in ranks.collect()} == {v: sum(w <= v for w in values) for v in values}
    cuts = quantile_cuts(df, "v")
    rows = with_rank_share(df, "v", "share").withColumn("q", quantile_group(df["v"], cuts)).collect()
    assert len(rows) == len(values)
    for row in rows:
        at_most, equal = sum(w <= row.v for w in values), values.count(row.v)
        assert row.q == math.ceil(4 * at_most / total)
        assert abs(row.share - (at_most - equal / 2) / total) < 1e-12


def test_quantiles_with_few_or_no_rows(spark):
    assert quantile_cuts(spark.createDataFrame([], "v double"), "v") == [None, None, None]
    one = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    assert one.select(quantile_group(one["v"], quantile_cuts(one, "v"))).first()[0] == 4


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [("n001", "n002"), ("n002", "n003"), ("n003", "n004"), ("n004", "n005")]  # a chain
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    expected = _union_find(nodes, edges)
    assert {r.node: (r.component, r.size) for r in got.collect()} == expected


def test_first_arrival_is_idempotent(spark):
    # Made-up delivered lines: copies loaded twice and delivered again later.
    rows = [
        ("a.csv", 2, "2024-01-05 10:00:00", "x"),
        ("a.csv", 2, "2024-01-05 10:00:00", "x"),
        ("a.csv", 2, "2024-03-01 08:00:00", "x"),
        ("a.csv", 3, "2024-01-05 10:00:00", "x"),
        ("b.csv", 2, "2024-02-01 09:00:00", "y"),
    ]
    df = spark.createDataFrame(rows, "arquivo string, linha long, recebido_em string, v string").selectExpr(
        "arquivo", "linha", "cast(recebido_em as timestamp_ntz) as recebido_em", "v"
    )
    once = first_arrival(df)
    got = sorted((r.arquivo, r.linha, str(r.recebido_em)) for r in once.collect())
    assert got == [("a.csv", 2, "2024-01-05 10:00:00"), ("a.csv", 3, "2024-01-05 10:00:00"), ("b.csv", 2, "2024-02-01 09:00:00")]
    assert sorted(map(tuple, first_arrival(once).collect())) == sorted(map(tuple, once.collect()))
