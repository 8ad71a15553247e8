"""Gold and the name-only join with the hot customer keys split across tasks.

Small thresholds make the condominium (a tenth of all bills under one name)
and other frequent keys hot, so these runs take the salted path on real
tables; the results must still equal the equivalent SQL.
"""

from __future__ import annotations

from caudal.operators.pair_join import hot_keys
from caudal.plans import explore as X
from caudal.plans import layers as L
from caudal.sources import feeds
from tests.conftest import assert_same_rows, data_dir, duck_rows

SPLIT = {"split_rows": 200, "split_pairs": 500, "max_hot_keys": 50}


def _silver(spark, source):
    bills = L.silver_consumption(feeds.consumption_feed(spark, source))
    cuts = L.silver_cutoffs(feeds.cutoff_feed(spark, source))
    return bills, cuts


def test_hot_keys_exist_on_real_tables(spark):
    bills, cuts = _silver(spark, data_dir("sf0.01"))
    left = bills.selectExpr("nome_cliente AS k0", "cidade AS k1", "bairro AS k2").dropna()
    right = cuts.selectExpr("nome_cliente AS k0", "cidade_corte_derivada AS k1", "bairro_corte_derivado AS k2").dropna()
    hot = hot_keys(left, right, ["k0", "k1", "k2"], **SPLIT).collect()
    assert any(r["__pj_s1"] > 1 for r in hot)


def test_gold_with_split_hot_keys_matches_sql(spark):
    source = data_dir("sf0.01")
    bills, cuts = _silver(spark, source)
    for symmetric, sql in ((False, L.GOLD_CUSTOMERS_SQL), (True, L.GOLD_CUSTOMERS_SYMMETRIC_SQL)):
        got = L.gold_customers(bills, cuts, symmetric, **SPLIT).collect()
        assert_same_rows(got, duck_rows(sql, source))


def test_name_join_with_split_hot_keys_matches_sql(spark):
    source = data_dir("sf0.01")
    got = X.explore_joined_by_name(feeds.consumption_feed(spark, source), feeds.cutoff_feed(spark, source), **SPLIT)
    assert_same_rows(got.collect(), duck_rows(X.EXPLORE_JOINED_BY_NAME_SQL, source))
