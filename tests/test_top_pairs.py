"""Top lists and previews that don't build all bill-cutoff pairs."""

from __future__ import annotations

from collections import Counter

from caudal.plans import explore as X
from caudal.plans import layers as L
from caudal.plans import matched_totals as MT
from caudal.plans import reports as R
from caudal.sources import feeds
from tests.conftest import data_dir


def test_top_lists_from_the_best_rows_per_key_equal_those_over_all_pairs(spark):
    source = data_dir("sf0.001")
    bills_feed, cutoffs_feed = feeds.consumption_feed(spark, source), feeds.cutoff_feed(spark, source)
    bills, cutoffs = L.silver_consumption(bills_feed), L.silver_cutoffs(cutoffs_feed)
    for k in (3, 10, 200):
        assert MT.top_late_heavy_consumers(bills, cutoffs, k).collect() == R.top_late_heavy_consumers(L.gold_customers(bills, cutoffs), k).collect()
        joined = X.explore_joined_by_name(bills_feed, cutoffs_feed)
        assert MT.explore_top_consumers(bills_feed, cutoffs_feed, k).collect() == X.explore_top_consumers(joined, k).collect()


def test_rows_are_sorted_with_each_column_once(spark, monkeypatch):
    sorted_columns, best = [], MT._best_per_key
    monkeypatch.setattr(MT, "_best_per_key", lambda rows, *args: sorted_columns.append(rows.columns) or best(rows, *args))
    source = data_dir("sf0.001")
    top = MT.top_late_heavy_consumers(L.silver_consumption(feeds.consumption_feed(spark, source)), L.silver_cutoffs(feeds.cutoff_feed(spark, source)))
    assert sorted_columns[0] == ["__nome", "__cidade", "__bairro", "consumo_m3"]
    assert top.columns == ["nome_cliente", "cidade", "bairro", "consumo_m3", "tempo_atraso_dias", "status_corte"]


def test_preview_shows_gold_rows(spark):
    source = data_dir("sf0.001")
    bills, cutoffs = L.silver_consumption(feeds.consumption_feed(spark, source)), L.silver_cutoffs(feeds.cutoff_feed(spark, source))
    gold = Counter(tuple(r) for r in L.gold_customers(bills, cutoffs).collect())
    shown = Counter(tuple(r) for r in L.some_gold_rows(bills, cutoffs, 10).collect())
    assert shown.total() == 10 and shown <= gold
    assert L.some_gold_rows(bills.limit(2), cutoffs.limit(3), 50).count() >= 3
