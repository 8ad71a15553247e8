"""Customer history and yearly summaries, merged load by load, against the tables built from everything received."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from caudal.plans import customer_history as CH
from caudal.plans import layers as L
from caudal.plans import load_summaries as LS
from caudal.plans import matched_totals as MT
from caudal.sources import feeds
from tests.conftest import assert_same_rows, data_dir


def test_history_holds_the_customer_table_of_any_time(spark):
    source = data_dir("sf0.001")
    bills, cutoffs = feeds.consumption_feed(spark, source), feeds.cutoff_feed(spark, source)
    # Few regions are missing in the feed, so more are taken away for the test.
    bills = bills.withColumn("regiao", F.when(F.col("linha") % 3 > 0, F.col("regiao"))).cache()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for end in ("2024-01-01", "2030-01-01", "2030-01-01"):
        CH.merge_history(spark, *(f.where(f"recebido_em < '{end}'") for f in (bills, cutoffs)), root, f"{root}/ids", "year", buckets=4)
    history = CH.customer_history(spark, root, f"{root}/ids").cache()
    assert history.count() > history.select("id_cliente").distinct().count() == history.select("nome", "cidade", "bairro").distinct().count()
    for moment in (dt.datetime(2023, 3, 9), dt.datetime(2023, 12, 31), dt.datetime(2024, 8, 1), dt.datetime(2029, 1, 1)):
        known = [f.where(F.col("recebido_em") <= F.lit(moment)) for f in (bills, cutoffs)]
        keys = MT.customer_keys(L.silver_consumption(known[0]), L.silver_cutoffs(known[1])).where("nome_cliente is not null")
        expected = keys.groupBy(*L.BILL_KEY).agg(F.max("regiao"))
        assert_same_rows(CH.customers_at(history, moment).drop("id_cliente").collect(), expected.collect())


def test_summaries_give_yearly_figures_within_their_bounds(spark):
    feed = feeds.consumption_feed(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    LS.summarize_loads(spark, feed.where("recebido_em < '2023-09-01'"), root, "year")
    for _ in range(2):
        LS.summarize_loads(spark, feed, root, "year")
    cities = defaultdict(list)
    for r in L.silver_consumption(feed, "recebido_em").where("cidade is not null").select("recebido_em", "cidade", "nome_cliente", "consumo_m3").collect():
        cities[r.recebido_em.year, r.cidade].append((r.nome_cliente, r.consumo_m3))
    found = LS.yearly_city_figures(spark, root).collect()
    assert {(r.ano, r.cidade) for r in found} == set(cities) and len(found) == len(cities)
    for r in found:
        rows = cities[r.ano, r.cidade]
        values, customers = sorted(float(v) for _, v in rows if v is not None), {n for n, _ in rows if n is not None}
        assert r.contas == len(rows) and abs(r.clientes_aprox - len(customers)) <= 0.05 * len(customers)
        for name, q in LS.PERCENTILES.items():
            if not values:
                assert r[name] is None
                continue
            wanted = math.ceil(round(q * len(values), 9))
            first, last = values.index(r[name]) + 1, len(values) - values[::-1].index(r[name])
            assert max(first - wanted, wanted - last, 0) <= 0.01 * len(values)
