"""Forecast and risk model on held-out months, customer groups, identity folding."""

from __future__ import annotations

import datetime as dt
import unicodedata
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from caudal import jobs
from caudal.plans import customer_groups as CG
from caudal.plans import forecast as FC
from caudal.plans import identity as ID
from tests.conftest import data_dir

BILLS = "nome_cliente string, cidade string, bairro string, mes_referencia string, data_vencimento date, consumo_m3 decimal(18,3), valor_conta decimal(18,2)"
CUTOFFS = "nome_cliente string, tempo_atraso_dias int, data_corte date, status_corte string, cidade_corte_derivada string, bairro_corte_derivado string"


def _bill(month, consumption, name="ana", city="rio claro", year=2024):
    return (name, city, "alto", f"{month:02d}/{year}", dt.date(year, month, 10), Decimal(consumption), Decimal("50.00"))


def _area_under_curve(rows, score):
    """Chance that a cut row scores above one without a cut, ties counting half."""
    ordered = sorted(getattr(r, score) for r in rows)
    ranks = {v: (bisect_left(ordered, v), bisect_right(ordered, v) - bisect_left(ordered, v)) for v in set(ordered)}
    cut = [ranks[getattr(r, score)] for r in rows if r.cortado]
    n, m = len(cut), len(rows) - len(cut)
    return (sum(b + (e + 1) / 2 for b, e in cut) - n * (n + 1) / 2) / (n * m)


def test_forecast_ignores_one_wrong_month_and_later_months(spark):
    # Made-up bills: 10 m³ a month, then 16, with one absurd reading.
    history = [_bill(m, "10", year=2023) for m in range(7, 13)] + [_bill(m, "9999" if m == 3 else "16") for m in range(1, 7)]
    later = [_bill(7, "20"), _bill(8, "500")]
    rows = spark.createDataFrame(history + later, BILLS)
    got = FC.consumption_forecast_backtest(rows).orderBy("mes").collect()
    # Half of a trend of 1 m³ a month, from the middle of the last half year on.
    assert [round(r.previsto, 6) for r in got] == [17.75, 18.25, 18.75, 19.25, 19.75, 20.25]
    assert [(r.real, r.ultimo) for r in got[:3]] == [(20, 16), (500, 16), (0, 16)]


def test_forecast_beats_no_change(spark):
    rows = jobs.consumption_forecast_backtest(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r.cidade for r in rows}) * FC.BACKTEST_MONTHS
    assert sum(abs(r.previsto - float(r.real)) for r in rows) < sum(abs(float(r.ultimo - r.real)) for r in rows)


def test_risk_model_beats_earlier_cuts_on_later_months(spark):
    rows = jobs.cutoff_risk_model_evaluation(spark, data_dir("sf0.01")).collect()
    assert all(0.0 <= r.risco <= 1.0 for r in rows)
    assert _area_under_curve(rows, "risco") > _area_under_curve(rows, "cortes_anteriores")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_customer_groups_are_balanced_and_tighter_than_quartiles(spark, scale):
    rows = jobs.customer_clusters_profile(spark, data_dir(scale)).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    groups = np.array([r.grupo for r in rows])
    assert np.bincount(groups, minlength=4).min() >= 0.01 * len(rows)

    def share(values):
        order = np.sort(values)
        return (np.searchsorted(order, values) + np.searchsorted(order, values, side="right")) / 2 / len(values)

    ranks = np.array([share(np.array([r[m] for r in rows], dtype=float)) for m in CG.MEASURES]).T
    use = np.array([r.consumo_medio for r in rows])
    quartile = np.ceil(4 * np.searchsorted(np.sort(use), use, side="right") / len(use))

    def within(labels):
        return sum(((ranks[labels == g] - ranks[labels == g].mean(axis=0)) ** 2).sum() for g in set(labels))

    assert within(groups) < within(quartile)


def test_identity_folding_unifies_unicode_forms_and_spacing(spark):
    # Made-up spellings of one name and one place.
    composed = "  José  Araújo "
    decomposed = unicodedata.normalize("NFD", "JOSÉ ARAÚJO")
    df = spark.createDataFrame([(composed, "São Paulo"), (decomposed, "sao  paulo")], "n string, c string")
    rows = df.select(ID.fold_text("n").alias("n"), ID.fold_place("c").alias("c")).collect()
    assert {(r.n, r.c) for r in rows} == {("jose araujo", "saopaulo")}
    assert len(ID.ACCENTED) == len(ID.PLAIN)
    assert [unicodedata.normalize("NFD", a)[0] for a in ID.ACCENTED] == list(ID.PLAIN)


def test_localities_split_however_the_hyphen_is_spaced(spark):
    texts = ["Anil - Alto Sul", "Anil-Alto Sul", "Anil -  Alto Sul - Setor 7", "Anil -", "Anil", "Ji-Anil - Alto Sul", None]
    df = spark.createDataFrame([(t,) for t in texts], "localidade string")
    city, place = ID.locality_places("localidade")
    got = [tuple(r) for r in df.select(ID.fold_place(city), ID.fold_place(place)).collect()]
    assert got == [("anil", "altosul")] * 3 + [("anil", None)] * 2 + [("ji-anil", "altosul"), (None, None)]


def test_identity_covers_all_sources(spark):
    # Made-up spellings of one customer.
    bills = spark.createDataFrame([("José  Lima", "Rio Claro", "Alto"), ("", "x", "y"), (None, "x", "y")], "nome_cliente string, cidade string, bairro string")
    cutoffs = spark.createDataFrame([("JOSE LIMA", "rioclaro-alto"), ("Rui", None)], "nome_cliente string, localidade string")
    registry = spark.createDataFrame([(7, "jose lima", "Rio  Claro", "ALTO"), (9, "joselima", "rio claro", "alto")], "id_cliente long, nome string, cidade string, bairro string")
    got = {r.identidade: tuple(r)[4:] for r in ID.customer_identity_resolution(bills, cutoffs, registry).collect()}
    assert got == {"joselima|rioclaro|alto": (7, 2, 1, 1), "rui||": (None, 0, 0, 1)}


def test_identities_agree_with_registry_numbers(spark):
    rows = jobs.identity_resolution_evaluation(spark, data_dir("sf0.01")).collect()
    assert len({r.id_ordem for r in rows}) == len(rows) > 0
    assert sum(r.corte_certo and r.conta_certa for r in rows) > 0.8 * len(rows)
