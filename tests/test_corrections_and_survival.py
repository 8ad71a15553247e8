from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from caudal.plans import layers as L
from caudal.plans.cutoff_survival import time_to_first_cutoff
from caudal.plans.name_corrections import customer_name_corrections
from caudal.sources import feeds
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_match_a_comparison_of_all_names(spark):
    # The names are made up for the test.
    names = ["ana lima", "ana limas", "anna lima", "joão sá", "joao sa", "bia", "bi", "b", "", "zoé 𝒳", "maria de souza", "maria souza"]
    typed = ["an lima", "ana lina", "joão s", "baa", "b", "x", "", "zoé", "mria de suza", "maria", "ana lima", "ana  lima s"]
    places = [("vila nova", "centro"), ("anil", "alto da sé")]
    bills = [(n, *p) for i, n in enumerate(names) for p in places[i % 2 :]] + [(None, *places[0]), ("ana", None, "centro")]
    cuts = [(n, *(x.replace(" ", "") for x in p)) for n in typed for p in places] * 2 + [("ana", None, None)]
    expected = {}
    billed = {(n, *(x.replace(" ", "") for x in p)) for n, *p in bills if None not in (n, *p)}
    for name, *place in {c for c in cuts if None not in c} - billed:
        near = sorted((edits(name, n), n) for n, *p in billed if p == place and edits(name, n) <= 2)
        if near:
            expected[name, *place] = (near[0][1], near[0][0], sum(d == near[0][0] for d, _ in near))
    found = customer_name_corrections(
        spark.createDataFrame(bills, "nome_cliente string, cidade string, bairro string"),
        spark.createDataFrame(cuts, "nome_cliente string, cidade_corte_derivada string, bairro_corte_derivado string"),
    )
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected and len(expected) > 8


def test_shortened_names_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("ana lima", "anil", "centro")], "nome_cliente string, cidade string, bairro string").write.parquet(f"{tmp_path}/bills")
    bills = spark.read.parquet(f"{tmp_path}/bills")
    cuts = bills.withColumnsRenamed({"cidade": "cidade_corte_derivada", "bairro": "bairro_corte_derivado"})
    plan = customer_name_corrections(bills, cuts)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Join" in line and "forma#" in line and "SortMergeJoin" not in line] == []


def test_survival_counts_customers_not_cut_so_far(spark):
    source, last = data_dir("sf0.001"), dt.date(2024, 12, 31)
    bills, cutoffs = L.silver_consumption(feeds.consumption_feed(spark, source)), L.silver_cutoffs(feeds.cutoff_feed(spark, source))
    starts, regions, cut = {}, defaultdict(set), defaultdict(list)
    for r in bills.collect():
        if None not in (r.nome_cliente, r.cidade, r.bairro, r.data_vencimento) and 2023 <= r.data_vencimento.year <= 2024:
            key = (r.nome_cliente, r.cidade.replace(" ", ""), r.bairro.replace(" ", ""))
            starts[key] = min(starts.get(key, last), r.data_vencimento)
            regions[key] |= {r.regiao} - {None}
    for r in cutoffs.collect():
        if r.status_corte == "efetivado" and r.data_corte and r.data_corte <= last:
            cut[r.nome_cliente, r.cidade_corte_derivada, r.bairro_corte_derivado].append(r.data_corte)
    lengths = defaultdict(list)
    for key, start in starts.items():
        end = min((d for d in cut[key] if d >= start), default=None)
        lengths[max(regions[key], default=None)].append((((end or last) - start).days // 30, end is not None))
    expected = {}
    for region, ends in lengths.items():
        share = 1.0
        for period in range(max(ends)[0] + 1):
            at_risk, now = sum(n >= period for n, _ in ends), ends.count((period, True))
            share *= 1 - now / at_risk
            expected[region, period] = (at_risk, now, pytest.approx(share, abs=1e-12))
    assert {(r.regiao, r.periodo): tuple(r[2:]) for r in time_to_first_cutoff(bills, cutoffs).collect()} == expected
