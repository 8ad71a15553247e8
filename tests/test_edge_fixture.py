"""The eight-row edge feeds: cleaning, joins and the five Gold reports.

The rows are made up for the test; each exercises a cleaning or matching
rule (case and padding, accents, junk numbers, impossible dates, NULL keys,
multi-word places, repeated keys).
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from caudal.plans import layers as L
from caudal.plans import quality as Q
from caudal.plans import reports as R

CONSUMPTION = [
    ("Nordeste", "Recife", "Centro", "10.5", "100.00", "10.00", " Ana Lima ", " 09/2024", "19/10/2024dd"),
    ("Nordeste", "Recife", "Centro", "20.0005", "200.005", "30.00", "ANA LIMA", "10/2024", "19/11/2024"),
    ("Sudeste", "São Paulo", "Vila Nova", "30", "300.00", "60.00", "Bruno Sá", "10/2024", "10/11/2024dd"),
    ("Sul", "Curitiba", "Batel", "5", "0.00", "0.00", "Carla Reis", "10/2024", "31/02/2024"),
    ("Sul", "Curitiba", None, "7", "70.00", None, "Davi Melo", "10/2024", "2024-11-05"),
    ("Norte", "Belém", "Centro", "n/d", "12,50", "1.00", "Eva Luz", "Outubro", "5/11/2024"),
    (None, "Natal", "Tirol", "40", "400.00", "20.00", "Gil Paz", "10/2024", None),
    ("Norte", "Manaus", "Centro", "15", "150.00", "15.00", None, "10/2024", "01/11/2024"),
]
CUTOFFS = [
    ("ana lima", "30", "20/11/2024", "Efetivado", "Recife - Centro"),
    ("Ana Lima", "45.7", "20/12/2024", "Pendente", "Recife - Centro - Setor 2"),
    ("Bruno Sá", "60", "15/01/2025", "Efetivado", "São Paulo - Vila Nova"),
    ("Carla Reis", "n/d", "15/01/25", "EFETIVADO", "Curitiba - Batel"),
    ("Davi Melo", "10", None, "Cancelado", "Curitiba"),
    ("Gil Paz", "90", "01/02/2025", None, "Natal - Tirol"),
    ("Hugo Vaz", "120", "03/02/2025", "Efetivado", None),
    (None, "5", "04/02/2025", "Pendente", "Manaus - Centro"),
]


@pytest.fixture(params=["false", "true"], ids=["ansi_off", "ansi_on"])
def silver(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    bills = L.silver_consumption(spark.createDataFrame(CONSUMPTION, ", ".join(f"{c} string" for c in L.CONSUMPTION_COLUMNS)))
    cuts = L.silver_cutoffs(spark.createDataFrame(CUTOFFS, ", ".join(f"{c} string" for c in L.CUTOFF_COLUMNS)))
    yield bills, cuts
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_audits(silver):
    bills, cuts = silver
    assert tuple(Q.audit_cutoff_nulls(cuts).first()) == (2, 1)
    assert tuple(Q.audit_consumption_nulls(bills).first()) == (1, 1, 4)


def test_cleaned_values(silver):
    bills, cuts = silver
    ana = bills.where("nome_cliente = 'ana lima'").orderBy("consumo_m3").collect()
    assert [r.consumo_m3 for r in ana] == [Decimal("10.500"), Decimal("20.001")]
    assert [r.valor_conta for r in ana] == [Decimal("100.00"), Decimal("200.01")]
    assert ana[0].mes_referencia == "09/2024"
    assert str(ana[0].data_vencimento) == "2024-10-19"
    late = {r.nome_cliente: r.tempo_atraso_dias for r in cuts.collect()}
    assert late["ana lima"] in (30, 45) and late["carla reis"] is None
    places = {(r.nome_cliente, r.tempo_atraso_dias): (r.cidade_corte_derivada, r.bairro_corte_derivado) for r in cuts.collect()}
    assert places[("ana lima", 45)] == ("recife", "centro")
    assert places[("bruno sá", 60)] == ("sãopaulo", "vilanova")
    assert places[("davi melo", 10)] == ("curitiba", None)
    assert places[("hugo vaz", 120)] == (None, None)


def test_join_sizes(silver):
    bills, cuts = silver
    assert L.matched_bills_cutoffs(bills, cuts).count() == 6
    assert L.matched_bills_cutoffs(bills, cuts, symmetric=True).count() == 7
    assert L.gold_customers(bills, cuts).count() == 14


def test_gold_reports(silver):
    bills, cuts = silver
    gold = L.gold_customers(bills, cuts)
    top = [(r.nome_cliente, str(r.consumo_m3), r.tempo_atraso_dias) for r in R.top_late_heavy_consumers(gold).collect()]
    assert top == [
        ("gil paz", "40.000", 90),
        ("ana lima", "20.001", 45),
        ("ana lima", "20.001", 30),
        ("ana lima", "10.500", 45),
        ("ana lima", "10.500", 30),
    ]
    by_place = {r.bairro: r.media_consumo_m3 for r in R.avg_consumption_by_neighborhood(gold).collect()}
    assert by_place == {
        "tirol": Decimal("40.0000000"),
        "vila nova": Decimal("30.0000000"),
        "centro": Decimal("15.2004000"),
        "batel": Decimal("5.0000000"),
        "vilanova": None,
    }
    status = [(r.status_corte, str(r.media_valor_conta), r.quantidade_registros) for r in R.avg_bill_by_cutoff_status(gold).collect()]
    assert status == [("pendente", "150.005000", 2), ("efetivado", "100.003333", 3)]
    assert round(R.avg_tax_percent(gold).first()[0], 6) == 12.142643
    assert [tuple(r) for r in R.cutoffs_by_region(gold).collect()] == [("nordeste", 4)]


def test_unmatched_causes(silver):
    bills, cuts = silver
    causes = sorted((r.nome_cliente or "", r.causa) for r in Q.unmatched_cutoffs(bills, cuts).collect())
    assert causes == [
        ("", "nome_nulo"),
        ("bruno sá", "espacos"),
        ("davi melo", "local_nulo"),
        ("hugo vaz", "local_nulo"),
    ]
