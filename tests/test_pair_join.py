"""The skew-splitting pair join against a plain join, with hot keys forced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caudal.operators.lookup import flag_key_match
from caudal.operators.pair_join import hot_keys, pair_join
from tests.conftest import assert_same_rows

# Small thresholds so that keys with a handful of rows count as hot.
TINY = {"split_rows": 2, "split_pairs": 3, "max_hot_keys": 5}


@pytest.fixture(scope="module")
def sides(spark):
    left = [
        # a hot key on both sides, with repeated identical rows
        *[("a", "x", i % 3) for i in range(9)],
        ("a", "x", 0),
        # hot on the left only, no partner
        *[("b", "y", i) for i in range(6)],
        # ordinary keys, one with a partner
        ("c", "z", 1),
        ("d", "w", 2),
        # NULL keys never match
        (None, "x", 3),
        ("a", None, 4),
        (None, None, 5),
    ]
    right = [
        *[("a", "x", 100 + i) for i in range(5)],
        ("a", "x", 100),
        ("c", "z", 200),
        # hot on the right only
        *[("e", "v", 300 + i) for i in range(7)],
        (None, "x", 400),
        ("a", None, 401),
    ]
    l = spark.createDataFrame(left, "lk1 string, lk2 string, lv int")
    r = spark.createDataFrame(right, "rk1 string, rk2 string, rv int")
    return l, r


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_matches_plain_join(spark, sides, how):
    l, r = sides
    cond = (l.lk1 == r.rk1) & (l.lk2 == r.rk2)
    plain = l.join(r, cond, {"full": "full_outer", "left": "left_outer", "inner": "inner"}[how])
    salted = pair_join(l, r, ["lk1", "lk2"], ["rk1", "rk2"], how, **TINY)
    assert salted.columns == ["lk1", "lk2", "lv", "rk1", "rk2", "rv"]
    assert_same_rows(salted.collect(), plain.select(*salted.columns).collect())


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_null_safe_matches_eq_null_safe(spark, sides, how):
    l, r = sides
    cond = l.lk1.eqNullSafe(r.rk1) & l.lk2.eqNullSafe(r.rk2)
    plain = l.join(r, cond, {"full": "full_outer", "left": "left_outer", "inner": "inner"}[how])
    salted = pair_join(l, r, ["lk1", "lk2"], ["rk1", "rk2"], how, null_safe=True, **TINY)
    assert_same_rows(salted.collect(), plain.select(*salted.columns).collect())


def test_hot_keys_are_split(spark, sides):
    l, r = sides
    keys = ["k1", "k2"]
    lk = l.select(F.col("lk1").alias("k1"), F.col("lk2").alias("k2")).dropna()
    rk = r.select(F.col("rk1").alias("k1"), F.col("rk2").alias("k2")).dropna()
    hot = {(row["k1"], row["k2"]): (row["__pj_s1"], row["__pj_s2"]) for row in hot_keys(lk, rk, keys, **TINY).collect()}
    assert set(hot) == {("a", "x"), ("b", "y"), ("e", "v")}
    s1, s2 = hot[("a", "x")]
    assert s1 * s2 > 1
    assert hot[("b", "y")][1] == 1  # no right rows: nothing to copy
    assert hot[("e", "v")][0] == 1  # no left rows


def test_hot_key_table_is_bounded(spark, sides):
    l, r = sides
    lk = l.select(F.col("lk1").alias("k1"), F.col("lk2").alias("k2")).dropna()
    rk = r.select(F.col("rk1").alias("k1"), F.col("rk2").alias("k2")).dropna()
    assert hot_keys(lk, rk, ["k1", "k2"], split_rows=1, split_pairs=1, max_hot_keys=2).count() == 2


def test_flag_key_match(spark, sides):
    l, r = sides
    flagged = flag_key_match(l, ["lk1", "lk2"], r, ["rk1", "rk2"], "hit", **TINY)
    rows = flagged.collect()
    assert len(rows) == l.count()
    assert {(x.lk1, x.lk2) for x in rows if x.hit} == {("a", "x"), ("c", "z")}


def test_no_cartesian_product_in_plan(spark, sides):
    l, r = sides
    plan = pair_join(l, r, ["lk1", "lk2"], ["rk1", "rk2"], "full")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
